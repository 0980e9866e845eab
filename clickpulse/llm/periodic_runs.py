"""Find periodic runs of words: stretches that repeat themselves at least once.

Every run of period q holds two places q words apart, the first at a multiple of
q, with the same word. These places form a harmonic grid, n log n of them for n
words. How far the words around two places agree is answered by a run-length
grammar of the text, made by recompression: blocks of one symbol and then pairs
of symbols are replaced by new symbols, in turn, until little is left. Equal
stretches get the same symbols, so two places are compared in a few steps on
each level of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import small_batches, text_bytes

#: Words of the shortest run.
SHORTEST = 12
#: Words of a text whose grid is looked at together.
SPAN = 1 << 16
#: A run has at least this many equal pairs of words in a row, a period apart.
_IN_A_ROW = 6

_RUN = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Grammar:
    """A run-length grammar of a sequence, level by level, for comparing its places."""

    def __init__(self, sequence: np.ndarray):
        # The last symbol occurs once, so that no comparison runs past the end.
        symbols = np.unique(np.append(sequence, sequence.max(initial=0) + 1), return_inverse=True)[1]
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []
        rng, pairs = np.random.default_rng(1), False
        while len(symbols) > 1:
            starts = np.ones(len(symbols), dtype=bool)
            if pairs:
                # A symbol of the left half and one of the right half behind it become one.
                left = rng.integers(0, 2, symbols.max() + 1).astype(bool)[symbols]
                starts[1:] = ~(left[:-1] & ~left[1:])
            else:
                starts[1:] = symbols[1:] != symbols[:-1]
            pairs = not pairs
            if starts.all():
                continue
            first = np.append(np.flatnonzero(starts), len(symbols))
            size = np.diff(first)
            second = symbols[np.minimum(first[:-1] + 1, len(symbols) - 1)] + 1 if not pairs else size
            second = np.where(size > 1, second, 0)
            # In a pair the parts differ, in a block they do not.
            self.levels.append((symbols, np.cumsum(starts) - 1, first, 1 if not pairs else len(symbols)))
            symbols = np.unique(symbols[first[:-1]] * (second.max() + 1) + second, return_inverse=True)[1]
        self.top = symbols

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` on equal those from ``b`` on; no place is its own partner."""
        at = np.stack([a, b])
        reached = np.full(len(a), len(self.levels))
        open_ = np.arange(len(a))
        for level, (symbols, parent, first, _) in enumerate(self.levels):
            # Both places start a symbol of this level. Where they are inside one of the next, they move to its end.
            x, y = at[:, open_]
            same = symbols[x] == symbols[y]
            inside = same & ((first[parent[x]] != x) | (first[parent[y]] != y))
            step = np.where(inside, np.minimum(first[parent[x] + 1] - x, first[parent[y] + 1] - y), 0)
            x, y = x + step, y + step
            up = same & (first[parent[x]] == x) & (first[parent[y]] == y)
            at[:, open_] = np.where(up, parent[x], x), np.where(up, parent[y], y)
            reached[open_[~up]] = level
            open_ = open_[up]
            if not len(open_):
                break
        for level in range(len(self.levels) - 1, -1, -1):
            # Different symbols are opened; their parts agree in the first one or in the shorter block.
            down = np.flatnonzero(reached > level)
            if len(down):
                symbols, _, first, most = self.levels[level]
                over = at[:, down]
                x, y = first[over]
                common = np.minimum(np.minimum(*(first[over + 1] - first[over])), most)
                at[:, down] = np.stack([x, y]) + np.where(symbols[x] == symbols[y], common, 0)
        return at[0] - a


def grid(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``place, period`` with the place a multiple of the period in ``low <= place < high``, by place."""
    periods = np.arange(1, high)
    before = (low - 1) // periods
    counts = (high - 1) // periods - before
    period = np.repeat(periods, counts)
    nth = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    place = (np.repeat(before, counts) + nth) * period
    order = np.argsort(place, kind="stable")
    return place[order], period[order]


def _equal_on_grid(words: np.ndarray, first_grid: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Grid places ``i`` and periods ``q`` of a text where word ``i`` equals word ``i + q``."""
    found = []
    for low in range(1, len(words), SPAN):
        place, period = first_grid if low == 1 else grid(low, low + SPAN)
        if low + SPAN > len(words):
            end = np.searchsorted(place, len(words))
            place, period = place[:end], period[:end]
        hit = words[place] == words[place - period]
        found.append((place[hit] - period[hit], period[hit]))
    places, periods = zip(*found) if found else ([np.empty(0, int)], [np.empty(0, int)])
    return np.concatenate(places), np.concatenate(periods)


def _long_enough(sequence: np.ndarray, i: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Which places are among enough equal pairs in a row to belong to a run."""
    row, last = np.ones(len(i), int), len(sequence) - 1
    for way in (1, -1):
        going = np.ones(len(i), bool)
        for step in range(1, _IN_A_ROW):
            a = i + way * step
            going &= (a >= 0) & (a + q <= last)
            going[going] = sequence[a[going]] == sequence[a[going] + q[going]]
            row += going
    return row >= _IN_A_ROW


def runs_of(texts: list[np.ndarray], first_grid: tuple[np.ndarray, np.ndarray],
            shortest: int = SHORTEST) -> list[np.ndarray]:
    """The runs of each text, given as word numbers from 0: rows of ``start, length, period``, ascending.

    ``first_grid``, the grid of places below ``SPAN``, serves all texts.
    """
    none = np.empty((0, 3), dtype=np.int64)
    candidates = []
    for words in texts:
        i, q = _equal_on_grid(words, first_grid)
        fits = _long_enough(words, i, q)
        candidates.append((i[fits], q[fits]))
    holders = [k for k, (i, _) in enumerate(candidates) if len(i)]
    out = [none] * len(texts)
    if not holders:
        return out
    # One grammar for all texts with candidates; a number of its own keeps each text apart from the next.
    apart = max(int(texts[k].max()) for k in holders) + 1
    joined = np.concatenate([np.append(texts[k], apart + n) for n, k in enumerate(holders)])
    offsets = np.cumsum([0] + [len(texts[k]) + 1 for k in holders])
    i = np.concatenate([candidates[k][0] + offset for k, offset in zip(holders, offsets)])
    q = np.concatenate([candidates[k][1] for k in holders])
    order = np.lexsort((i, q))
    i, q = i[order], q[order]
    ahead, behind = Grammar(joined), Grammar(joined[::-1])

    def extended(i: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return i - behind.agreement(len(joined) - i, len(joined) - i - q), i + q + ahead.agreement(i, i + q)

    # Neighbours on the grid mostly belong to one run: its first is asked for, then those that it does not cover.
    leads = np.ones(len(i), bool)
    leads[1:] = (q[1:] != q[:-1]) | (i[1:] != i[:-1] + q[1:])
    start, end = extended(i[leads], q[leads])
    covered = i + q < end[np.cumsum(leads) - 1]
    more, more_end = extended(i[~covered], q[~covered])
    start, end, q = np.append(start, more), np.append(end, more_end), np.append(q[leads], q[~covered])
    fits = end - start >= np.maximum(shortest, 2 * q)
    rows = np.stack([start, end - start, q], axis=1)[fits]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # The same stretch also has the multiples of its period.
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[new]
    cuts = np.searchsorted(rows[:, 0], offsets)
    for n, k in enumerate(holders):
        mine = rows[cuts[n]:cuts[n + 1]] - [offsets[n], 0, 0]
        out[k] = mine[np.lexsort((mine[:, 2], mine[:, 0]))]
    return out


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when each run is cut back to its first period."""
    change = np.zeros(n + 1, int)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:n]) == 0


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row.

    ``runs`` lists every stretch of at least ``shortest`` words and two periods,
    with its smallest period, that no neighbouring word extends; ``collapsed``
    is the text with one period left of each, its words joined by spaces. A
    null or empty text has no runs and collapses to an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_grid = grid(1, 1 + SPAN)
        for batch in small_batches(batches):
            numbers: dict[bytes, int] = {}
            texts = [text.split() for text in batch.column("text").to_pylist()]
            found = runs_of([np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
                             for words in texts], first_grid, shortest)
            collapsed = []
            for words, runs in zip(texts, found):
                if len(runs):
                    words = [words[k] for k in np.flatnonzero(kept_words(len(words), runs)).tolist()]
                collapsed.append(b" ".join(words).decode())
            rows = [[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, _RUN_TYPE), pa.array(collapsed, pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", text_bytes()).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, runs {_RUN}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every text, how many it has, and checksums of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
