"""Pack tokenised documents into training sequences of a fixed length.

Hierarchical best fit: pieces are dealt into groups, each packed by best fit
decreasing in its own task. Nearly full sequences are done; the others become
items themselves and are dealt together again, round by round, until one
group holds what is left or merging no longer helps.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.common import byte_characters, documents, groups_of, small_batches, stored

CAPACITY = 2048
END_ID = 0

#: The split pattern of the byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers JSON file, for the faster tiktoken encoder."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {c: b for b, c in byte_characters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts, special tokens recognised."""

    def __init__(self, path: str):
        self.path, self.fast, self.plain = path, byte_level_encoding(path), None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The fast splitter gives up on about a million blanks in a row.
            self.plain = self.plain or Tokenizer.from_file(self.path)
            return np.array(self.plain.encode(text, add_special_tokens=False).ids)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those over ``capacity``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if
    asked for, ``ids``. A null or empty text is the end id alone.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in small_batches(batches):
            rows, which, ids = [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(tokens), capacity)):
                    part = tokens[start:start + length]
                    which.append(k)
                    rows.append((piece, start, length, zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids.append(part.astype(np.int32))
            numbers = np.array(rows, dtype=np.int64).T
            columns = [batch.column("doc_id").take(pa.array(which)), pa.array(numbers[0], pa.int32()),
                       *map(pa.array, numbers[1:])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, given longest first: the fullest bin with room takes it."""
    by_room: dict[int, list[int]] = {}
    rooms, bins, where, offsets = 0, 0, [], []  # bit r of rooms: a bin with room r is open
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, bins = capacity, bins, bins + 1
        where.append(chosen)
        offsets.append(capacity - room)
        if room > length:
            by_room.setdefault(room - length, []).append(chosen)
            rooms |= 1 << (room - length)
    return where, offsets


def _packed(items: DataFrame, key: list[str], level: int, groups: int, capacity: int) -> DataFrame:
    """Pack ``items`` (``length``) in ``groups`` groups; adds ``sequence_id`` and ``offset``."""
    dealt = (
        items.withColumn("_group", F.pmod(F.xxhash64(*key, F.lit(level)), F.lit(groups)))
        .withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long"))
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *key], ascending=[False] + [True] * len(key), kind="stable")
        bins, offsets = best_fit(rows["length"].tolist(), capacity)
        # Level, group and bin make the number of a sequence.
        first = (level << 58) + (int(rows["_group"].iloc[0]) << 24)
        return rows.assign(sequence_id=np.array(bins, dtype=np.int64) + first, offset=offsets)

    return dealt.groupBy("_group").applyInPandas(pack, dealt.schema).drop("_group")


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_group: int = 50_000, nearly_full: float = 0.995) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` has ``doc_id, piece, length`` with lengths from 1 to
    ``capacity``. Repeated rows are placed one by one. Only lengths and keys
    move; a group never holds much more than ``per_group`` of them.
    """
    groups = groups_of(pieces.count(), per_group)
    placed = stored(_packed(pieces, ["doc_id", "piece"], 0, groups, capacity), "packed")
    level = 0
    while groups > 1 and level < 15:
        fills = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"))
        under = stored(fills.where(F.col("length") < nearly_full * capacity).withColumnRenamed("sequence_id", "item"),
                       "underfull")
        items, level = under.count(), level + 1
        groups = groups_of(items, per_group)
        moved = stored(_packed(under, ["item"], level, groups, capacity).select(
            "item", F.col("sequence_id").alias("_to"), F.col("offset").alias("_shift")), "merged")
        placed = stored(
            placed.join(moved, placed["sequence_id"] == moved["item"], "left")
            .withColumn("sequence_id", F.coalesce("_to", "sequence_id"))
            .withColumn("offset", F.col("offset") + F.coalesce("_shift", F.lit(0)))
            .drop("item", "_to", "_shift"), "packed")
        if moved.select("_to").distinct().count() > 0.99 * items:
            break
    return placed


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, in order: ``sequence_id, ids``, from placed pieces with ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and place all pieces in sequences."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(token_pieces(docs, path), "pieces"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(documents(spark, folder))
