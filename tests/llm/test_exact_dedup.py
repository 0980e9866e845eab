import hashlib
from collections import defaultdict

import numpy as np

from clickpulse.llm import exact_dedup
from clickpulse.session import new_work_dir
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def test_filter_holds_all_its_keys_and_few_others():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 10, 1000, 50_000):
        keys = rng.integers(-2**63, 2**63 - 1, n)
        built = exact_dedup.build_filter(keys)
        assert exact_dedup.may_hold(built, keys).all()
        others = rng.integers(-2**63, 2**63 - 1, 20_000)
        assert exact_dedup.may_hold(built, others).mean() < 0.01
    assert len(built["cells"]) < 1.4 * n


def ascii_lower(text):
    return (text or "").encode().lower()


def test_groups_match_a_plain_count(spark):
    texts = made_up(300, vocabulary=5, longest=3) + ODD_TEXTS + ["Ärger A", "ärger a", "Ärger a"]
    docs = frame(spark, texts)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[ascii_lower(t)].append(i)
    found = {r["doc_id"]: r for r in exact_dedup.find_copies(docs, per_filter=40).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        own, r = groups[ascii_lower(t)], found[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(own), len(own), i == max(own))
        assert r["text_sha256"] == hashlib.sha256(ascii_lower(t)).hexdigest()
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(map(max, groups.values()))


def test_repeated_rows_and_empty_table(spark):
    docs = frame(spark, ["a", "A", "b"])
    assert exact_dedup.without_copies(docs.union(docs)).count() == 2
    assert exact_dedup.find_copies(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_repeated_and_missing_ids_lose_no_other_text(spark):
    rows = [(i, t, None, None, None) for i, t in [(1, "a"), (1, "b"), (1, "A"), (2, "c"), (None, "b"), (None, "d"), (None, "D")]]
    left = exact_dedup.without_copies(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(r["text"].lower() for r in left) == ["a", "b", "c", "d"]


def test_later_batches_are_screened_by_stored_snapshots(spark, monkeypatch):
    first, second = made_up(80, vocabulary=5, longest=3) + ODD_TEXTS, made_up(60, seed=2, vocabulary=9, longest=2) + ["B a"]
    snapshots = {}
    for texts in (first, second):
        path = new_work_dir(spark, "index-test")
        snapshots[path] = frame(spark, texts)
        exact_dedup.index_snapshot(snapshots[path], path, per_filter=20)
    # From here on the filters are only read.
    monkeypatch.setattr(exact_dedup, "build_filter", None)
    batch = [first[3].upper(), "new text", None, second[5], "New Text", "b A", "", "another"]
    left = exact_dedup.new_documents(frame(spark, batch), snapshots)
    assert left.columns == frame(spark, batch).columns
    known = set(map(ascii_lower, first + second))
    newest = {ascii_lower(t): i for i, t in enumerate(batch) if ascii_lower(t) not in known}
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(newest.values()) == [4, 7]
    assert exact_dedup.new_documents(frame(spark, first), snapshots).count() == 0


def test_an_empty_snapshot_knows_nothing(spark):
    path, nothing = new_work_dir(spark, "index-test"), spark.createDataFrame([], DOCUMENTS)
    exact_dedup.index_snapshot(nothing, path)
    assert exact_dedup.new_documents(frame(spark, ["a", "A", None, ""]), {path: nothing}).count() == 2
    assert exact_dedup.new_documents(nothing, {path: nothing}).count() == 0
