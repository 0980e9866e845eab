"""Remove passages that an earlier document already holds, by looking up its windows of words.

Documents are cut into blocks by id. Each block is indexed by its windows of
13 consecutive words; the index tells a block which of its windows an earlier
block holds. The words inside known windows are the duplicate spans, joined
where they touch. A parse into longest matches would find the same words, but
only with extra lookups across the ends of its matches, and each task would
need the earlier texts themselves instead of one bit per window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import ROWS_AT_ONCE, documents, groups_of, text_bytes

WINDOW = 13
#: Characters of text per block; a block is read by one task at a time.
BLOCK_CHARS = 12_000_000


class Block:
    """The documents of one block in id order, and the fingerprints of their windows."""

    def __init__(self, table: pa.Table, window: int):
        table = table.sort_by("doc_id")
        self.ids, self.texts, self.window = table.column("doc_id"), table.column("text"), window
        hashes, lengths = [], []
        for at in range(0, len(self.texts), ROWS_AT_ONCE):
            words = [t.split() for t in self.texts.slice(at, ROWS_AT_ONCE).to_pylist()]
            lengths += map(len, words)
            flat = np.array([w for some in words for w in some] + [b""], dtype=object)[:-1]
            hashes.append(pd.util.hash_array(flat, categorize=False))
        word = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.ends = np.cumsum(np.array(lengths, dtype=np.int64))
        self.starts = self.ends - lengths
        # Where a window starts, and which document it lies in; rows of one id are one document.
        reach = np.maximum(0, np.array(lengths, dtype=np.int64) - window + 1)
        row = np.repeat(np.arange(len(lengths)), reach)
        self.at = self.starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(reach) - reach, reach)
        self.doc = pd.factorize(self.ids.to_pandas())[0][row]
        self.print = np.zeros(len(row), dtype=np.uint64)
        for k in range(window):
            self.print = self.print * np.uint64(0x9E3779B97F4A7C15) + word[self.at + k]

    def covered(self, known: np.ndarray) -> np.ndarray:
        """Words inside a known window."""
        size = int(self.ends[-1]) if len(self.ends) else 0
        starts = self.at[known]
        edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + self.window, minlength=size + 1)
        return np.cumsum(edges)[:size] > 0


def _bucket_bounds(prints: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted fingerprints; buckets are equal ranges of them."""
    firsts = np.array([(b << 64) // buckets for b in range(buckets)] , dtype=np.uint64)
    return np.append(np.searchsorted(prints, firsts), len(prints))


def _index(window: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        prints = np.unique(Block(table, window).print)
        bounds = _bucket_bounds(prints, buckets)
        full = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "block": pa.array(np.full(len(full), table.column("block")[0].as_py()), pa.int64()),
            "bucket": pa.array(full, pa.int64()),
            "prints": pa.array([prints[bounds[b]:bounds[b + 1]].tobytes() for b in full], pa.binary())})
    return run


def _known_before(packs: pd.DataFrame) -> pd.DataFrame:
    """For each block's fingerprints, one bit each: whether an earlier block has it too."""
    packs = packs.sort_values("block")
    parts = [np.frombuffer(p, dtype=np.uint64) for p in packs["prints"]]
    prints = np.concatenate(parts)
    order = np.argsort(prints, kind="stable")
    again = np.zeros(len(prints), dtype=bool)
    again[order[1:]] = prints[order[1:]] == prints[order[:-1]]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    bits = [np.packbits(part).tobytes() for part in np.split(again, cuts)]
    return pd.DataFrame({"block": packs["block"], "bucket": packs["bucket"], "known": bits})


def _parse(window: int, buckets: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, window)
        order = np.argsort(block.print, kind="stable")  # equal windows in document order
        ranked = block.print[order]
        first = np.append(True, ranked[1:] != ranked[:-1]) if len(ranked) else np.zeros(0, bool)
        group = np.cumsum(first) - 1
        bounds = _bucket_bounds(ranked[first], buckets)
        before = np.zeros(int(first.sum()), dtype=bool)
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("known").to_pylist()):
            a, b = bounds[bucket], bounds[bucket + 1]
            before[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        known = np.zeros(len(order), dtype=bool)
        doc = block.doc[order]
        known[order] = before[group] | (doc > doc[first][group])
        gone = block.covered(known)
        removed = np.append(0, np.cumsum(gone))
        spans, kept = [], []
        for k, (a, b) in enumerate(zip(block.starts.tolist(), block.ends.tolist())):
            words = block.texts[k].as_py().split()
            if removed[b] > removed[a]:
                inside = gone[a:b]
                edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
                spans.append(edges.tolist())
                words = [words[i] for i in np.flatnonzero(~inside).tolist()]
            else:
                spans.append([])
            kept.append(b" ".join(words))
        return pa.table({
            "doc_id": block.ids, "n_words": pa.array(block.ends - block.starts, pa.int64()),
            "n_removed": pa.array(removed[block.ends] - removed[block.starts], pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.int32())), "kept_text": pa.array(kept, pa.binary())})
    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Remove every word in a ``window``-word run that a document with a smaller id also has.

    Returns ``doc_id, n_words, n_removed, spans, kept_text`` for every row.
    ``spans`` lists the first word of each removed span and the word after it;
    ``kept_text`` joins the words left by one space. Windows are judged on the
    input, so a passage stays in the first document that has it. Repeated rows
    of one id do not remove each other's words; null texts have no words, and
    null ids count as the largest.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = groups_of(size, block_chars)
    cuts = docs.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    slim = docs.select("doc_id", text_bytes(), F.col("doc_id").cast("double").alias("_id"))
    if len(splits) > 2:
        slim = Bucketizer(splits=splits, inputCol="_id", outputCol="block", handleInvalid="keep").transform(slim)
    else:
        slim = slim.withColumn("block", F.lit(0))
    dealt = slim.select("doc_id", "text", F.col("block").cast("long").alias("block")).repartition(blocks, "block")
    packs = dealt.groupBy("block").applyInArrow(_index(window, blocks), "block long, bucket long, prints binary")
    answers = packs.groupBy("bucket").applyInPandas(_known_before, "block long, bucket long, known binary")
    parsed = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _parse(window, blocks), f"doc_id {id_type}, n_words long, n_removed long, spans array<int>, kept_text binary")
    return parsed.withColumn("kept_text", F.col("kept_text").cast("string"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeats of earlier ones, with a digest of what is kept."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "spans")
