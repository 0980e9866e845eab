import os

import pytest

from clickpulse.llm import quality
from clickpulse.sources.tables import read_table
from tests.conftest import data_root
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame

LABELS = "doc_id long, quality int, toxic int"


def test_statistics_have_a_value_for_every_name():
    for text in ODD_TEXTS:
        assert len(quality.statistics((text or "").encode())) == len(quality.FEATURES)


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scores = quality.document_quality(spark, folder).cache()
    assert scores.count() == 1000
    labels = read_table(spark, folder, "labels")
    judged = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(judged) > 50
    assert sum(r["predicted"] == r["quality"] for r in judged) / len(judged) > 0.9


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)], [(1, None, None)]])
def test_without_two_labels_every_document_gets_the_same_score(spark, labels):
    docs = frame(spark, ODD_TEXTS)
    rows = quality.quality_scores(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert len(rows) == len(ODD_TEXTS) and len({r["score"] for r in rows}) == 1
    assert quality.quality_scores(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame(labels, LABELS)).count() == 0
