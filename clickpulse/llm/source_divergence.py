"""How far the vocabularies of a language's sources differ.

Every source of a language gives each of the language's terms a probability,
which depends only on how often the term occurs there: its count level. Two
sources are therefore compared by a small table, how many terms have level i in
one and level j in the other. One product of matrices makes all those tables:
with a column of ones and zeros for every (source, level), the product of the
transposed matrix and the matrix counts the terms of each pair of levels. Each
table entry is then priced once by the difference of its two probabilities.

Probabilities are whole numbers, in billionths, and all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import documents, groups_of, small_batches, stored

#: A language keeps the terms that this many of its documents have.
LEAST_DOCUMENTS = 30
#: Added to every count, so that a term missing from a source has a probability too.
ADDED = 5
#: Columns of a matrix block, about; its products have the square of that many entries.
COLUMNS = 384
#: How many terms are listed for each source.
TERMS = 50

#: Terms are runs of ASCII letters and all other characters; the rest of ASCII separates them.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def term_counts(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences of each term and the documents that have it.

    A source without any term has one row without a term. Each task adds its
    documents up before anything is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_docs) in counts.items():
                size = len(n) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size), pa.array([source] * size), pa.array([None, *(t.decode() for t in n)], pa.string()),
                     pa.array([0, *n.values()], pa.int64()), pa.array([0, *(n_docs[t] for t in n)], pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"])
            counts.clear()

        for batch in small_batches(batches):
            for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
                n, n_docs = counts.setdefault((lang, source), (Counter(), Counter()))
                found = Counter(text.translate(_TERM_BYTES).split())
                n.update(found)
                n_docs.update(found.keys())
            if sum(len(n) for n, _ in counts.values()) > most:
                yield from flush()
        yield from flush()

    def plain(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("")).alias(name)

    return docs.select(plain("text").cast("binary").alias("text"), plain("lang"), plain("source")).mapInArrow(
        run, "lang string, source string, term string, n long, n_docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """The probability of a term in billionths, from 1 on: (count + 5) / (total + 5 terms)."""
    above = (count + ADDED).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    below = total.cast("decimal(20,0)") + terms.cast("decimal(18,0)") * F.lit(ADDED).cast("decimal(1,0)")
    return 1 + F.call_function("div", above, below)


def _blocks(prices: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of ``prices`` (terms by sources) in blocks that have few levels together."""
    levels = sum(len(np.unique(column)) for column in prices.T)
    if len(prices) == 1 or levels <= max(COLUMNS, prices.shape[1]) and len(prices) <= 8192:
        yield prices
    else:
        yield from _blocks(prices[:len(prices) // 2])
        yield from _blocks(prices[len(prices) // 2:])


def divergences(prices: np.ndarray) -> np.ndarray:
    """The summed difference of every two columns of ``prices``, by their tables of joint levels."""
    total = np.zeros((prices.shape[1],) * 2, dtype=np.int64)
    for block in _blocks(prices):
        levels = [np.unique(column, return_inverse=True) for column in block.T]
        first = np.cumsum([0] + [len(price) for price, _ in levels])
        # Ones where a term has the level of the column; products of up to 8192 ones are exact in 32 bits.
        has = np.zeros((len(block), first[-1]), dtype=np.float32)
        for at, (_, level) in zip(first, levels):
            has[np.arange(len(block)), at + level] = 1
        price = np.concatenate([price for price, _ in levels])
        # Sources are taken some at a time, so that a product stays small however many there are.
        cuts = [0]
        for k in range(1, len(levels) + 1):
            if k == len(levels) or first[k + 1] - first[cuts[-1]] > 4 * COLUMNS:
                cuts.append(k)
        for a, a_end in zip(cuts, cuts[1:]):
            rows = slice(first[a], first[a_end])
            for b, b_end in zip(cuts, cuts[1:]):
                columns = slice(first[b], first[b_end])
                joint = (has[:, rows].T @ has[:, columns]).astype(np.int64)
                priced = joint * np.abs(price[rows, None] - price[None, columns])
                by_row = np.add.reduceat(priced, first[a:a_end] - first[a], axis=0)
                total[a:a_end, b:b_end] += np.add.reduceat(by_row, first[b:b_end] - first[b], axis=1)
    return total


def pair_divergence(terms: DataFrame, sources: DataFrame, per_block: int = 200_000) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language that share a kept term.

    ``terms`` has ``lang, source, term, p`` for terms that occur in a source,
    ``sources`` has ``lang, source, p_none``, the probability of all others.
    """
    blocks = groups_of(terms.count(), per_block)
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(rows: pd.DataFrame, all_sources: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
        all_sources = all_sources.sort_values("source", ignore_index=True)
        place = dict(zip(all_sources["source"], all_sources.index))
        term, names = pd.factorize(rows["term"])
        prices = np.tile(all_sources["p_none"].to_numpy(np.int64), (len(names), 1))
        prices[term, rows["source"].map(place).to_numpy()] = rows["p"].to_numpy(np.int64)
        # Frequent terms have levels of their own; they are kept apart from the many rare ones.
        prices = prices[np.argsort(prices.sum(axis=1), kind="stable")]
        value = divergences(prices)
        source = all_sources["source"].to_numpy()
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": np.repeat(source, len(source)),
                             "item": np.tile(source, len(source)), "value": value.ravel()})

    found = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, most_terms: int = TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    Part ``pair`` ranks the other sources of the language by how much their
    probabilities differ, summed over the terms of the language. Part ``term``
    lists the terms that the source has more of than its language, at most
    ``most_terms``. Null columns count as empty; a language without frequent
    terms has differences of 0.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("n_docs").alias("in_docs")).where(F.col("in_docs") >= least).drop("in_docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    here = stored(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "counted")
    totals = here.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    sources = stored(
        counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
            "lang", "source", F.coalesce("total", none).alias("total"), "n_terms", "lang_total").withColumn(
            "p_none", probability(none, F.col("total"), F.col("n_terms"))), "sources")
    priced = stored(here.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", probability(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        probability(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q")), "priced")

    values = pair_divergence(priced, sources.where("p_none is not null").select("lang", "source", "p_none"))
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(values, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", none).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over = priced.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        (F.col("p") - F.col("q")).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms))


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return source_divergence(documents(spark, folder))
