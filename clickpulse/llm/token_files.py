"""Token ids in ORC files: compact, in document order, readable stripe by stripe.

ORC stores integers with run-length encoding, keeps minimum and maximum ids per
stripe and row group, and a Bloom filter on the document id, so a reader can
take stripes in parallel and skip those without the documents it wants.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.common import byte_characters, documents, small_batches
from clickpulse.session import new_work_dir

END_ID = 2


#: How the vocabulary's tokenizer cuts normalised text; white space between the parts is dropped.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class UnknownCharacter(Exception):
    """A word holds a character that Python does not know, but the tokenizer may."""


class WordEncoder:
    """Encodes texts by a lower-case, byte-level tokenizer with word ends, each distinct word once.

    Such a tokenizer never joins words, so common ones are looked up instead of
    encoded again. About ``most`` words are remembered. Texts with special
    tokens, with a capital sigma, with the control characters that Python
    takes for white space and the tokenizer does not, or with characters newer
    than Python's tables are encoded whole.
    """

    def __init__(self, path: str, most: int = 300_000):
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = [*special, "\u03a3", "\x1c", "\x1d", "\x1e", "\x1f"]
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.model._resize_cache(0)  # every word it gets is new
        self.known: dict[str, bytes] = {}

    def _learn(self, word: str) -> bytes:
        # A word of letters is one part; most others are one with a mark behind it.
        if word.isalpha() or word[:-1].isalpha() and word[-1] in ".,":
            parts = [word] if word.isalpha() else [word[:-1], word[-1]]
        elif any(unicodedata.category(c) == "Cn" for c in word):
            raise UnknownCharacter
        else:
            parts = PARTS.findall(word)
        if len(parts) == 1:
            written = word.encode().decode("latin-1").translate(self.characters)
            ids = array(self.kind, [token.id for token in self.model.tokenize(written)]).tobytes()
        else:
            ids = b"".join([self.known.get(part) or self._learn(part) for part in parts])
        self.known[word] = ids
        return ids

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.kind)

    def encode(self, text: str) -> np.ndarray:
        if any(map(text.__contains__, self.whole)):
            return self._encode_whole(text)
        if len(self.known) > self.most:
            self.known.clear()
        words = unicodedata.normalize("NFC", text).lower().split()
        known = self.known
        try:
            return np.frombuffer(b"".join([known.get(w) or self._learn(w) for w in words]), dtype=self.kind)
        except UnknownCharacter:
            return self._encode_whole(text)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every whole text, ended by ``end_id``, in ascending ``doc_id`` order.

    One file per range of ids, with columns ``doc_id, first`` (ids before it in
    the file), ``n_tokens`` and ``ids``. A null text is the end id alone;
    repeated rows are written as often as they come.
    """
    id_type = dict(docs.dtypes)["doc_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = WordEncoder(tokenizer), 0
        for batch in small_batches(batches):
            found = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            lengths = np.array([len(f) + 1 for f in found], dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = np.full(ends[-1], end_id, dtype=np.int32)
            for ending, tokens in zip(ends.tolist(), found):
                ids[ending - 1 - len(tokens):ending - 1] = tokens
            offsets = pa.array(np.append(0, ends), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before + ends - lengths), pa.array(lengths),
                 pa.ListArray.from_arrays(offsets, pa.array(ids))], ["doc_id", "first", "n_tokens", "ids"])
            before += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, f"doc_id {id_type}, first long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", "2000").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids``."""
    files = spark.read.orc(path).withColumn("_file", F.col("_metadata.file_path"))
    order = Window.orderBy(F.col("_least").asc_nulls_first(), "_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: how many ids the files before it hold.
    shifts = files.groupBy("_file").agg(F.min("doc_id").alias("_least"), F.sum("n_tokens").alias("_ids")).select(
        "_file", F.coalesce(F.sum("_ids").over(order), F.lit(0)).alias("_shift"))
    return files.join(F.broadcast(shifts), "_file").select(
        "doc_id", (F.col("_shift") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            cuts = np.append(0, np.cumsum(batch.column("n_tokens").to_numpy())).tolist()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(cuts, cuts[1:])]
            kept = [c for c in batch.schema.names if c != "ids"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    kept = [f"{name} {kind}" for name, kind in tokens.dtypes if name != "ids"]
    return tokens.mapInArrow(run, ", ".join([*kept, "ids_crc32 long"]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what the files hold of each."""
    path = new_work_dir(spark, "tokens")
    write_tokens(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return with_checksum(read_tokens(spark, path))
