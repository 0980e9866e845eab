"""Exact deduplication of incoming documents against immutable snapshots.

A snapshot's index keeps one row per distinct text and static binary fuse
filters of their digests: about nine bits per text, built once, never changed.
The distinct texts of a new batch are screened by the filters. Only those that
may be known are joined with the snapshot's exact buckets, where their bytes
are compared; copies within the batch are grouped on their own.

An index outlives the run that wrote it: :func:`index_snapshot` is run once per
snapshot, :func:`new_documents` for each batch that comes after it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import any_columns, documents, groups_of, one_row_each, small_batches, stored, text_bytes, with_text_key
from clickpulse.session import new_work_dir

#: Digests per filter: about 280 kB each.
PER_FILTER = 250_000


def text_digests(docs: DataFrame, columns: list[str], with_text: bool = False) -> DataFrame:
    """``columns`` of ``docs`` with ``text_sha256``, the digest of the text with A-Z lower-cased.

    A null text counts as empty. ``with_text`` adds the lower-cased bytes as ``text``.
    """
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "text_sha256 string", *["text binary"] * with_text])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t.lower() for t in batch.column("text").to_pylist()]
            digests = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, digests, *[pa.array(texts, pa.binary())] * with_text],
                [*columns, "text_sha256", *["text"] * with_text])

    return docs.select(*columns, text_bytes()).mapInArrow(digest, schema)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits per key (the splitmix64 finaliser)."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots per key in neighbouring segments, and its one-byte fingerprint."""
    h = _mixed(keys, seed)
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)) * np.uint64(segment)
    low = np.uint64(segment - 1)
    other = _mixed(h, 1)
    slots = np.stack([first + (h & low), first + np.uint64(segment) + (other & low),
                      first + np.uint64(2 * segment) + ((other >> np.uint64(24)) & low)])
    return slots.astype(np.int64), (other >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> dict:
    """A static binary fuse filter over distinct 64-bit keys: ``seed, segment, segments, cells``.

    The exclusive or of a key's three cells is its fingerprint. Keys are peeled
    round by round, each at a slot no other key uses, and filled in backwards.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = max(2, len(keys))
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, segment, segments)
        size = (segments + 2) * segment
        uses = np.bincount(slots.ravel(), minlength=size)
        left, peeled = np.arange(len(keys)), []
        while len(left):
            alone = uses[slots[:, left]] == 1
            free = alone.any(axis=0)
            if not free.any():
                break
            now = left[free]
            peeled.append((now, alone[:, free].argmax(axis=0)))
            uses -= np.bincount(slots[:, now].ravel(), minlength=size)
            left = left[~free]
        if not len(left):
            cells = np.zeros(size, dtype=np.uint8)
            for now, at in reversed(peeled):
                mine = slots[at, now]
                cells[mine] = 0
                cells[mine] = prints[now] ^ np.bitwise_xor.reduce(cells[slots[:, now]], axis=0)
            return {"seed": seed, "segment": segment, "segments": segments, "cells": cells.tobytes()}
    raise ValueError("no seed fits the keys")


def may_hold(found: dict, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key: always true for its own, for others once in 256."""
    slots, prints = _slots(keys, int(found["seed"]), int(found["segment"]), int(found["segments"]))
    return np.bitwise_xor.reduce(np.frombuffer(found["cells"], dtype=np.uint8)[slots], axis=0) == prints


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per distinct text of a batch: its digest, the largest ``doc_id`` and its copies."""
    return digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _keyed(texts: DataFrame, buckets: int) -> DataFrame:
    """A 64-bit key from the digest, and the filter bucket it belongs to."""
    key = F.xxhash64("text_sha256")
    return texts.select(key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"))


def snapshot_filters(texts: DataFrame, buckets: int) -> DataFrame:
    """One static filter per bucket of a snapshot's distinct texts."""
    return _keyed(texts, buckets).groupBy("bucket").applyInPandas(
        lambda rows: pd.DataFrame([{"bucket": rows["bucket"].iloc[0]} | build_filter(rows["key"].to_numpy())]),
        "bucket long, seed int, segment int, segments int, cells binary")


def maybe_known(texts: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The keys of ``texts`` that the snapshot's filters let through."""
    def screen(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or found.empty:
            return rows[["key"]].iloc[:0]
        return rows.loc[may_hold(found.iloc[0].to_dict(), rows["key"].to_numpy()), ["key"]]

    return _keyed(texts, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(screen, "key long")


def write_index(texts: DataFrame, path: str, per_filter: int = PER_FILTER) -> None:
    """Keep the distinct ``texts`` of a snapshot and their filters at ``path``, a new folder."""
    texts.write.parquet(f"{path}/texts")
    texts = indexed_texts(texts.sparkSession, path)
    buckets = groups_of(texts.count(), per_filter)
    snapshot_filters(texts, buckets).withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/filters")


def indexed_texts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("text_sha256 string, keep_id long, copies long").parquet(f"{path}/texts")


def known_texts(batch: DataFrame, path: str, docs: DataFrame) -> DataFrame:
    """Those distinct texts of ``batch`` that the snapshot indexed at ``path`` has: ``text_sha256, known_id``.

    ``docs`` holds the documents of both, whose bytes are compared.
    """
    spark = batch.sparkSession
    filters = spark.read.schema("bucket long, seed int, segment int, segments int, cells binary, buckets int").parquet(f"{path}/filters")
    first = filters.select("buckets").first()
    passed = maybe_known(batch, filters.drop("buckets"), first["buckets"] if first else 1)
    old, new = indexed_texts(spark, path).alias("old"), batch.withColumn("key", F.xxhash64("text_sha256")).alias("new")
    pairs = stored(
        new.join(passed.distinct(), "key").join(old, F.col("new.text_sha256") == F.col("old.text_sha256"))
        .select("new.text_sha256", F.col("new.keep_id").alias("new_id"), F.col("old.keep_id").alias("known_id")), "pairs")
    return pairs.join(_equal_bytes(docs, pairs), "text_sha256", "left_semi").select("text_sha256", "known_id")


def find_copies(docs: DataFrame, per_filter: int = PER_FILTER, carry: tuple[str, ...] = ()) -> DataFrame:
    """Copies among ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Of equal texts the row with the largest id stays. The newer half of the
    ids is the snapshot and the older half the incoming batch, so a text known
    to the snapshot never stays in the batch. Repeated rows of one id are
    copies of each other and all carry its mark; a null id stays only where
    its text has no other. Columns named in ``carry`` are returned too.
    """
    digests = stored(text_digests(docs, ["doc_id", *carry]), "digests")
    middle = (digests.approxQuantile("doc_id", [0.5], 0.01) or [0])[0]
    recent = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    index = new_work_dir(docs.sparkSession, "snapshot")
    write_index(distinct_texts(digests.where(recent)), index, per_filter)
    snapshot = indexed_texts(docs.sparkSession, index)
    batch = stored(distinct_texts(digests.where(~recent)), "batch")
    known = known_texts(batch, index, docs)

    sides = snapshot.select("text_sha256", "keep_id", "copies", F.lit(True).alias("recent")).union(
        batch.join(known, "text_sha256", "left").select(
            "text_sha256", F.coalesce("known_id", "keep_id"), "copies", F.lit(False)))
    sides = stored(sides, "groups")
    # A text has one row per side at most, so the sums stay small whatever the number of copies.
    sizes = sides.groupBy("text_sha256", "keep_id").agg(F.sum("copies").alias("group_size"))
    groups = sides.alias("a").join(
        sizes.alias("b"), (F.col("a.text_sha256") == F.col("b.text_sha256"))
        & F.col("a.keep_id").eqNullSafe(F.col("b.keep_id"))).select(
        "a.text_sha256", "a.recent", "a.keep_id", "b.group_size")
    return digests.withColumn("recent", recent).join(groups, ["text_sha256", "recent"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", *carry)


def _equal_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The digests of those ``pairs`` whose two texts are the same bytes."""
    members = pairs.select("text_sha256", F.explode(F.array("new_id", "known_id")).alias("doc_id"))
    # Merged rather than broadcast: the members grow with the documents.
    wanted = members.withColumnRenamed("text_sha256", "wanted").hint("merge")
    texts = text_digests(docs.select("doc_id", "text").join(wanted, "doc_id"), ["wanted"], with_text=True).where("wanted = text_sha256")
    return texts.groupBy("text_sha256").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b")


@any_columns
def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, columns unchanged.

    Different texts all stay, those of a repeated or missing id too.
    """
    kept = find_copies(with_text_key(docs), carry=("_text_key",)).where("kept")
    return one_row_each(docs, kept.groupBy("text_sha256").agg(
        F.max("doc_id").alias("doc_id"), F.min("_text_key").alias("_text_key")))


def index_snapshot(docs: DataFrame, path: str, per_filter: int = PER_FILTER) -> None:
    """Index the texts of ``docs``, a snapshot that will not change, at ``path``, a new folder."""
    write_index(distinct_texts(text_digests(docs, ["doc_id"])), path, per_filter)


@any_columns
def new_documents(docs: DataFrame, snapshots: dict[str, DataFrame]) -> DataFrame:
    """One row of ``docs`` for each text that none of the ``snapshots`` has, columns unchanged.

    ``snapshots`` gives the documents of each indexed snapshot by the path of
    its index. Only those whose digests a batch shares are compared. Of equal
    texts in the batch the row with the largest id stays.
    """
    rows = stored(text_digests(with_text_key(docs), ["doc_id", "_text_key"]), "digests")
    left = distinct_texts(rows)
    for path, snapshot in snapshots.items():
        left = stored(left, "batch")
        both = docs.select("doc_id", "text").union(snapshot.select("doc_id", "text"))
        left = left.join(known_texts(left, path, both), "text_sha256", "left_anti")
    chosen = rows.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "_text_key")).alias("row"))
    return one_row_each(docs, chosen.join(left, "text_sha256", "left_semi").select("row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return find_copies(documents(spark, folder))
