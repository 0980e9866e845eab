import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickpulse.llm import source_divergence
from clickpulse.llm.common import documents
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def report_by_hand(rows, least, most_terms):
    """The same report with plain dictionaries and whole numbers."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r["lang"] or "", r["source"] or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r["text"] or "")]
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        sources = [s for known, s in counts if known == lang]

        def chances(n):
            below = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // below for t in kept}

        p = {s: chances(counts[lang, s]) for s in sources}
        q = chances(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("least, most_terms", [(1, 3), (4, 50), (10_000, 50)])
def test_report_equals_plain_counting(spark, least, most_terms):
    docs = frame(spark, made_up(120) + ODD_TEXTS + ["Öl ÖL öl A1b"] * 5, sources=("b", None, "", "a", "é"))
    docs = docs.union(docs.where("doc_id < 9"))
    rows = source_divergence.source_divergence(docs, least, most_terms).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == report_by_hand(docs.collect(), least, most_terms)


def test_small_blocks_give_the_same_sums(monkeypatch):
    rng = np.random.default_rng(5)
    prices = rng.integers(1, 1_000_000_000, (300, 9)) // rng.choice([1, 10**8], (300, 1))
    want = np.abs(prices[:, :, None] - prices[:, None, :]).sum(axis=0)
    for columns in (2, 30, 5000):
        monkeypatch.setattr(source_divergence, "COLUMNS", columns)
        assert (source_divergence.divergences(prices) == want).all()


def test_report_of_a_folder(spark, odd_dir):
    rows = source_divergence.divergence_report(spark, odd_dir).collect()
    assert set(map(tuple, rows)) == report_by_hand(documents(spark, odd_dir).collect(), 30, 50)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0
