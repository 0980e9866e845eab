"""The corpus pipeline stage by stage."""

import pytest

import corpus_pipeline
from clickpulse.llm.common import documents, stored


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_each_stage_works_on_what_the_one_before_kept(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = documents(spark, folder)
    columns, ids, sizes = docs.columns, {r[0] for r in docs.select("doc_id").collect()}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left <= ids, name
        ids = left
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.where("piece = 0").count() == docs.count()
    assert corpus_pipeline.run(spark, folder).count() == pieces.count()
