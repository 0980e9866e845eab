"""Mix sources to target weights by balanced sampling with the cube method.

Every source has a target in words. Its documents get the inclusion
probability target / size, of which whole parts are whole copies. The
fractional part is decided by the cube method: probabilities move through the
null space of the balancing constraints (the words taken and the documents
taken stay what was expected) until each is 0 or 1, and only a handful per
source is left for a final rounding.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import any_columns, documents, groups_of, running_total, stored

WEIGHTS = (3, 1, 2)
#: Documents of a source that are left for the final rounding, beside two from the flight.
LANDING = 8
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, amount: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets per source from ``source, size`` rows: ``source, source_no, n_docs, source_size, target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``amount`` times all words. A target stops at ``most`` times its source's
    size; the excess is shared again by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    totals = stored(
        running_total(totals, [F.col("source").asc_nulls_last()], F.lit(1), "source_no")
        .withColumn("weight", weight.cast("double")), "sources")
    most_of = F.col("source_size") * most
    level, full = None, -1
    while True:  # each pass fills at least one more source, usually most of them at once
        is_full = F.lit(False) if level is None else F.col("weight") * level >= most_of
        row = totals.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(is_full, most_of)).alias("taken"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("open"),
            F.count(F.when(is_full, 1)).alias("full")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], ((row["all"] or 0) * amount - (row["taken"] or 0.0)) / row["open"]
    target = F.least(most_of, F.col("weight") * F.lit(level or 0.0)).cast("double")
    return totals.select("source", "source_no", "n_docs", "source_size", target.alias("target"))


def _moved(size: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """One flight: move ``chance`` along the null space until at most two stay fractional.

    Three open documents always leave one direction that changes neither the
    expected number of words nor of documents; each step ends with a document decided.
    """
    size, p = size.tolist(), chance.tolist()
    active: list[int] = []
    waiting, draws = iter(range(len(p))), iter(draws.tolist())
    while True:
        while len(active) < 3 and (k := next(waiting, None)) is not None:
            active.append(k)
        if len(active) == 3:
            a, b, c = (size[k] for k in active)
            way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        elif len(active) == 2 and size[active[0]] == size[active[1]]:
            way = (1, -1)
        else:
            return np.array(p)
        steps = [(k, u) for k, u in zip(active, way) if u]
        ahead = min((1 - p[k]) / u if u > 0 else p[k] / -u for k, u in steps)
        back = min(p[k] / u if u > 0 else (1 - p[k]) / -u for k, u in steps)
        by = ahead if next(draws) * (ahead + back) < back else -back
        for k, u in steps:
            p[k] += by * u
            if p[k] < _EPS or p[k] > 1 - _EPS:
                p[k] = float(round(p[k]))
                active.remove(k)


def _landed(size: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Round the last open documents the way that misses the expected words least.

    A miss of more than one document counts as that many average documents' words.
    """
    left = np.flatnonzero((p > 0) & (p < 1))
    if len(left):
        ways = (np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1).astype(float)
        words, docs = np.abs((ways - p[left]) @ size[left]), np.abs((ways - p[left]).sum(axis=1))
        p[left] = ways[np.argmin(words + np.maximum(0, docs - 1) * size.mean())]
    return p


def _flight(seed: int, per_block: int, key: list[str]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        land = rows["n_docs"].iloc[0] <= per_block
        rows = rows.sort_values(["size", *key], ascending=[False] + [True] * len(key), kind="stable")
        rng = np.random.default_rng([seed, int(rows["source_no"].iloc[0]), int(rows["block"].iloc[0])])
        size, p = rows["size"].to_numpy(), rows["chance"].to_numpy(copy=True)
        # A source's last flight leaves out a few documents of all sizes, for a landing close to the target.
        flies = np.ones(len(rows), dtype=bool)
        if land:
            flies[np.linspace(0, len(rows) - 1, LANDING).astype(int)] = False
        p[flies] = _moved(size[flies], p[flies], rng.random(len(rows)))
        return rows.assign(chance=_landed(size, p) if land else p)
    return run


def take_counts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, amount: float = 1.5, most: float = 2.0,
                block: int = 4096, seed: int = 20, key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` has the columns ``key``, ``source`` and ``size`` (words, not null). A null
    source is a source of its own, repeated rows are decided one by one, and a
    document without words may be taken but adds nothing. The documents of a
    source are dealt into blocks by id, so a source of any size is spread over
    many tasks. A block leaves at most two documents open; these are dealt
    again until the source fits one block, where its last ones are rounded,
    whatever the size of other sources.
    The same rows and seed give the same mix.
    """
    sizes = docs.select(*key, "source", "size")
    targets = source_targets(sizes, weights, amount, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    s, t = sizes.alias("s"), targets.alias("t")
    units = (
        s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(*(f"s.{c}" for c in key), "s.source", "s.size", "t.source_no", "t.n_docs", "t.source_size", "t.target")
        .withColumn("whole", F.floor(rate + _EPS).cast("long"))
        .withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("whole")))
        .withColumn("chance", F.when(F.col("chance") > _EPS, F.col("chance")).otherwise(0.0))
        .withColumn("block", F.lit(0).cast("long"))
    )
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided, left = [units.where(~is_open)], units.where(is_open)
    most_docs, per_block = targets.agg(F.max("n_docs")).first()[0] or 0, block
    while True:
        last = groups_of(most_docs, per_block) == 1
        dealt = left.withColumn("block", F.expr(
            f"pmod(xxhash64({', '.join(key)}), greatest(1, ceil(n_docs / {per_block})))").cast("long"))
        flown = stored(dealt.groupBy("source_no", "block").applyInPandas(_flight(seed, per_block, list(key)), dealt.schema), "flights")
        decided.append(flown.where(~is_open))
        if last:
            break
        left, per_block = flown.where(is_open), per_block * (block // 2)
    result = decided[0]
    for part in decided[1:]:
        result = result.union(part)
    return result.select(*key, "source", "size", "source_size", "target",
                         (F.col("whole") + F.col("chance").cast("long")).alias("copies"))


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``: the words of the text, none for a null text."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumn("size", F.coalesce(words, F.lit(0)).cast("long"))


@any_columns
def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`take_counts` says, columns unchanged."""
    numbered = "row_number() over (partition by doc_id order by source, xxhash64(text))"
    rows = docs.withColumn("_row", F.expr(numbered))
    sized = stored(with_size(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", "size", F.expr(numbered).alias("_row")), "sizes")
    # A row is known by its id and its number among the rows of that id.
    counts = take_counts(sized, key=("doc_id", "_row"), **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("_row").alias("_no"), "copies")
    return (
        rows.join(counts, rows["doc_id"].eqNullSafe(counts["_id"]) & (rows["_row"] == counts["_no"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(*[rows[c] for c in docs.columns])
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the weighted mix takes of each document, beside its source's target."""
    sized = stored(with_size(documents(spark, folder)).select("doc_id", "source", "size"), "sizes")
    return take_counts(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
