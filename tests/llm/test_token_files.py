"""Token files read back against the tokenizer's own output."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.fs
import pytest
from tokenizers import Tokenizer

from tessera.llm.token_files import TokenFile, read_documents, write_token_files
from tessera.llm.word_cache import WordCachedEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", "a", " a  b", "It's\n \n fine.\tYes ", "ünï <|endoftext|> 日本 x1y2 'S", "word " * 300, "    z", "a\n  b\n\n c   ", "ǅ ɐɐ Ⅷ ½ é"]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(FILE)
    t.encode_special_tokens = True
    return t


@pytest.mark.parametrize("cached", [3, 1000])
def test_cached_words_change_no_id(tokenizer, cached):
    encoder = WordCachedEncoder(Tokenizer.from_file(FILE), cached_words=cached)
    for _ in range(2):
        assert [i.tolist() for i in encoder.encode(TEXTS)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_path):
    rows = [(i * 7 % 40, TEXTS[i % len(TEXTS)], 0) for i in range(40)] + [(99, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    folder = f"file://{tmp_path}/out"
    files = write_token_files(docs, folder, FILE, length=16)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_documents(files, folder).collect()}
    want, at, stream = {}, 0, []
    for i, text, _ in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at, stream = at + len(ids), stream + ids
    assert got == want
    back = []
    for r in sorted(files.collect()):
        tokens = TokenFile(pyarrow.fs.LocalFileSystem(), f"{tmp_path}/out/{r.ids_file}")
        for i in range(-(-r.n_tokens // 16)):
            ids, mask = tokens.sequence(i)
            assert len(ids) == len(mask) == 16
            back += ids[mask].tolist()
    assert back == stream


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = f"file://{tmp_path}/none"
    assert read_documents(write_token_files(docs, folder, FILE), folder).count() == 0
