"""The transducer against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tessera.llm.piece_transducer import PieceTransducer
from tessera.llm.pieces import decode_pieces, with_piece_ids

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
OURS, LIBRARY = PieceTransducer(FILE), SentencePieceProcessor(model_file=FILE)


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("  aeiothnsrd▁\n<0x>é日🙂.,'A")) | st.text())
def test_ids_equal_the_library(text):
    ids = OURS.encode(text)
    assert ids.tolist() == LIBRARY.encode(text)
    assert OURS.decode(ids) == text.replace("▁", " ")


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """A unigram model written by rule: the first 3,000 pieces of the vocabulary, shorter and later ones being rarer.

    Scores are multiples of 1/64, so that sums are exact whatever the precision.
    """
    model = ModelProto.FromString(LIBRARY.serialized_model_proto())
    kept = [p for i, p in enumerate(model.pieces) if i < 3000 or len(p.piece) == 1 and i % 2]
    for i, p in enumerate(kept):
        if p.type == p.NORMAL:
            p.score = round(64 * (-8 - math.log(i + 1) / (1 + len(p.piece) / 4))) / 64
    kept = [p for p in kept if "\u2581" not in p.piece[1:]]
    del model.pieces[:]
    model.pieces.extend(kept)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    file = tmp_path_factory.mktemp("model") / "unigram.model"
    file.write_bytes(model.SerializeToString())
    return PieceTransducer(str(file)), SentencePieceProcessor(model_file=str(file))


def test_unigram_model_takes_the_path_of_least_weight(unigram, spark, small):
    ours, library = unigram
    texts = ["", "  two  blanks ", "the theatre, the the 日本é🙂"] + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert [ours.encode(t).tolist() for t in texts] == library.encode(texts)
    assert all(ours.decode(ours.encode(t)) == t for t in texts)


def test_documents(spark, small):
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert [OURS.encode(t).tolist() for t in texts] == LIBRARY.encode(texts)


def test_rows(spark):
    docs = spark.createDataFrame([(1, "hello world", 1), (2, None, 1), (3, "", 1), (1, "hello world", 1)], "doc_id long, text string, ids int")
    got = with_piece_ids(docs, FILE)
    assert sorted((r.doc_id, r.ids, r.n_tokens, r.restored) for r in got.collect()) == [
        (1, LIBRARY.encode("hello world"), 3, True)] * 2 + [(2, [], 0, True), (3, [], 0, True)]
    assert sorted(r[0] for r in got.select(decode_pieces(F.col("ids"), FILE)).collect()) == ["", "", "hello world", "hello world"]
    assert with_piece_ids(docs.limit(0), FILE).count() == 0
