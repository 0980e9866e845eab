import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm import packing
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_library():
    plain, encoder = Tokenizer.from_file(PATH), packing.Encoder(PATH)
    blanks = [" " * 1_000_000, "a" + "\n" * 1_200_000 + "b"]
    for text in [t or "" for t in ODD_TEXTS] + made_up(50) + ["It's  12 o'clock\n\n \t日本 😀 é ", *blanks]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length, expected", [
    (1, [(0, 1)]), (8, [(0, 8)]), (9, [(0, 1), (1, 8)]), (16, [(0, 8), (8, 8)]), (18, [(0, 2), (2, 8), (10, 8)])])
def test_only_the_first_piece_may_be_short(length, expected):
    assert packing.cut(length, 8) == expected


def test_every_token_is_placed_once_without_gaps(spark):
    docs = frame(spark, made_up(400, longest=90) + ODD_TEXTS)
    docs = docs.union(docs.where("doc_id < 3"))  # repeated rows
    pieces = packing.token_pieces(docs, PATH, capacity=128, with_ids=True).cache()
    placed = packing.pack(pieces, capacity=128, per_group=60)
    rows = placed.collect()
    plain = Tokenizer.from_file(PATH)
    want = {r["doc_id"]: plain.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    by_sequence = defaultdict(list)
    for r in rows:
        ids = want[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    total = sum(len(want[r["doc_id"]]) for r in docs.select("doc_id").collect())
    assert sum(r["length"] for r in rows) == total
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(by_sequence) <= 1.05 * total / 128 + 1
    joined = packing.packed_sequences(placed).agg(F.sum(F.size("ids"))).first()[0]
    assert joined == total


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
