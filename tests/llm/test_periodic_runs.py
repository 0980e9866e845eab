import random

import numpy as np
import pytest

from clickpulse.llm import periodic_runs
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def runs_by_hand(words, shortest):
    """Every maximal stretch of each period, kept where no smaller period holds for all of it."""
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(shortest, 2 * q):
                stretch = words[start:end]
                if not any(all(stretch[k] == stretch[k - p] for k in range(p, len(stretch))) for p in range(1, q)):
                    found.append((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 6))[:rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("span", [7, periodic_runs.SPAN])
def test_runs_equal_those_found_by_trying_every_stretch(monkeypatch, span):
    monkeypatch.setattr(periodic_runs, "SPAN", span)
    rng = random.Random(span)
    for _ in range(250):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 5))] + [[]]
        found = periodic_runs.runs_of([np.array(t, dtype=np.int64) for t in texts],
                                      periodic_runs.grid(1, 1 + periodic_runs.SPAN))
        assert [list(map(tuple, f.tolist())) for f in found] == [runs_by_hand(t, 12) for t in texts], texts


def test_agreement_of_any_two_places():
    rng = random.Random(3)
    for _ in range(60):
        words = np.array(repetitive(rng) + repetitive(rng))
        a, b = map(np.ravel, np.meshgrid(np.arange(len(words)), np.arange(len(words))))
        a, b = a[a != b], b[a != b]
        want = []
        for x, y in zip(a.tolist(), b.tolist()):
            n = 0
            while max(x, y) + n < len(words) and words[x + n] == words[y + n]:
                n += 1
            want.append(n)
        assert periodic_runs.Grammar(words).agreement(a, b).tolist() == want


def test_collapsed_texts(spark):
    texts = ["so it goes on and on " * 5 + "until the end", "a " * 30 + "b", *ODD_TEXTS, *made_up(30)]
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(frame(spark, texts)).collect()}
    assert rows[0]["collapsed"] == "so it goes on and on until the end" and [tuple(r) for r in rows[0]["runs"]] == [(0, 30, 6)]
    assert rows[1]["collapsed"] == "a b" and [tuple(r) for r in rows[1]["runs"]] == [(0, 30, 1)]
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        assert [tuple(r) for r in rows[k]["runs"]] == (runs_by_hand(words, 12) if len(words) < 500 else [(0, len(words), 1)])
    assert periodic_runs.run_report(frame(spark, texts)).where("n_runs = 0 and start is null").count() == len(
        [r for r in rows.values() if not r["runs"]])


def test_empty_table(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], DOCUMENTS)).count() == 0
