from clickpulse.llm import substring_dedup
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def kept_by_hand(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen, kept = set(), []
    for own in words:
        windows = [tuple(own[i:i + window]) for i in range(len(own) - window + 1)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(window)}
        kept.append(b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
        seen.update(windows)
    return kept


def test_kept_words_match_a_plain_search(spark):
    parts = made_up(30, longest=30)
    texts = [" \n".join(parts[(i * k) % 30] for k in range(1, 5)) for i in range(60)] + ODD_TEXTS + parts
    docs = frame(spark, texts).repartition(3)
    for window, chars in ((13, 2000), (13, 10**9), (4, 500)):
        rows = substring_dedup.remove_repeats(docs, window, chars).collect()
        want = kept_by_hand(texts, window)
        assert len(rows) == len(texts)
        for r in rows:
            kept = want[r["doc_id"]]
            assert r["kept_text"] == kept
            assert r["n_words"] - r["n_removed"] == len(kept.encode().split())
            assert sum(r["spans"][1::2]) - sum(r["spans"][::2]) == r["n_removed"]


def test_repeated_rows_and_empty_table(spark):
    docs = frame(spark, ["one two three four"])
    assert [r["n_removed"] for r in substring_dedup.remove_repeats(docs.union(docs), 3).collect()] == [0, 0]
    assert substring_dedup.remove_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0
