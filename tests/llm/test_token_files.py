import os
import zlib

import numpy as np
import pyarrow.orc as orc
from tokenizers import Tokenizer

from clickpulse.llm import token_files
from clickpulse.session import new_work_dir
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encoded_once_give_the_same_ids():
    plain, words = Tokenizer.from_file(PATH), token_files.WordEncoder(PATH, most=50)
    texts = [t or "" for t in ODD_TEXTS] + made_up(60) + ["It's 12 O'Clock \x85ÀÉ é ΣΑΣ 日本 😀", " ́a",
                                                         "new \u1c89 letters\ua7d4b \U0003134f."]
    for text in texts + [t.title() + "." for t in texts]:
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_files_give_back_every_document_in_order(spark):
    texts = made_up(200) + ODD_TEXTS
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(frame(spark, texts).repartition(7), path, PATH)
    rows = sorted(token_files.read_tokens(spark, path).collect())
    plain, start = Tokenizer.from_file(PATH), 0
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(ids), ids)
        start += len(ids)
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.with_checksum(token_files.read_tokens(spark, path)).collect()}
    assert all(sums[r["doc_id"]] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)
    names = sorted(n for n in os.listdir(path.removeprefix("file:")) if n.endswith(".orc"))
    ids = [orc.ORCFile(os.path.join(path.removeprefix("file:"), n)).read(["doc_id"]).column(0).to_pylist() for n in names]
    assert sum(ids, []) == list(range(len(texts)))


def test_empty_table(spark):
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], DOCUMENTS), path, PATH)
    assert token_files.read_tokens(spark.createDataFrame([], DOCUMENTS).sparkSession, path).count() == 0
