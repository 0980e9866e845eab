from collections import defaultdict

import pytest

from clickpulse.llm import mixing
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def targets_by_hand(sizes, weights=(3, 1, 2), amount=1.5, most=2.0):
    """Share, cap what is above, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, capped = amount * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in capped]
        if not open_:
            return capped
        level = (total - sum(capped.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not over:
            return capped | {s: weight[s] * level for s in open_}
        capped |= {s: most * sizes[s] for s in over}


def mixed(df, **options):
    return mixing.take_counts(mixing.with_size(df), **options).collect()


def test_targets_and_taken_words(spark):
    docs = frame(spark, made_up(900) + ODD_TEXTS, sources=("a", "a", "a", "a", "b", "c", None, "", "é"))
    rows = mixed(docs, block=64)
    assert sorted(r["doc_id"] for r in rows) == list(range(900 + len(ODD_TEXTS)))
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert target == pytest.approx(targets_by_hand(dict(size)))
    longest = {s: max(r["size"] for r in rows if r["source"] == s) for s in size}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in size)
    assert sorted(map(tuple, mixed(docs.repartition(5), block=64)), key=str) == sorted(map(tuple, rows), key=str)


def test_documents_are_balanced_too(spark):
    rows = mixed(frame(spark, made_up(800), sources=("a", "b")), block=64)
    for source in "ab":
        own = [r for r in rows if r["source"] == source]
        expected = len(own) * own[0]["target"] / own[0]["source_size"]
        assert abs(sum(r["copies"] for r in own) - expected) <= 2


def test_small_sources_land_alike_beside_a_large_one(spark):
    docs = frame(spark, made_up(600), sources=("large",) * 9 + ("small", "tiny", None))
    in_blocks, at_once = ({r["doc_id"]: r["copies"] for r in mixed(docs, block=block) if r["source"] != "large"}
                          for block in (64, 4096))
    assert len(in_blocks) == 150 and in_blocks == at_once


def test_empty_table_and_texts_without_words(spark):
    assert mixed(spark.createDataFrame([], DOCUMENTS)) == []
    assert [r["copies"] * r["size"] for r in mixed(frame(spark, [None, "", " "]))] == [0, 0, 0]


def test_mixed_rows_keep_columns_and_repeats(spark):
    docs = frame(spark, made_up(50)).withColumnRenamed("n_chars", "size")
    docs = docs.union(docs.where("doc_id < 5"))
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert max(counts[k] for k in counts if k >= 5) <= 2 and max(counts.values()) <= 4
    words = sum(len(r["text"].split()) for r in docs.collect())
    assert abs(sum(len(r["text"].split()) for r in out.collect()) - 1.5 * words) < 200
