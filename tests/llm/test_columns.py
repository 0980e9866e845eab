"""Steps that return rows of their documents take further columns of any name."""

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import exact_dedup, mixing, quality, sanitisation, simhash
from tests.llm.helpers import frame, made_up

STEPS = [exact_dedup.without_copies, simhash.without_near_copies, mixing.mix_documents, sanitisation.sanitised, quality.accepted]


@pytest.mark.parametrize("step", STEPS)
def test_clashing_columns(spark, step):
    texts = made_up(40)
    docs = frame(spark, texts + texts[:5])
    more = docs.select("doc_id", "text", "lang", "source", F.lit(1).alias("_text_key"), F.lit(2).alias("_row"), F.lit(3).alias("extra"),
                       F.lit("again").alias("extra"), F.lit("other").alias("TEXT"))
    options = ()
    if step is quality.accepted:
        options = (spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"),)
    found = step(more, *options)
    assert found.columns == more.columns
    rows = [tuple(r) for r in found.collect()]
    assert rows and {r[4:] for r in rows} == {(1, 2, 3, "again", "other")}
    assert sorted(r[:2] for r in rows) == sorted(tuple(r)[:2] for r in step(docs, *options).select("doc_id", "text").collect())
