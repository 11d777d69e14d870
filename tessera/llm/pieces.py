"""Encoding texts to SentencePiece ids and back in Spark, with the transducer of ``piece_transducer``."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.piece_transducer import MARK, PieceTransducer

MODEL_FILE = "piece_bpe_32k.model"


@lru_cache(maxsize=1)
def _transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def default_model_file() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found], dtype=np.int32)))


def encode_pieces(text: Column, model_file: str) -> Column:
    """The piece ids of every whole ``text`` as ``ids``, and whether decoding them restores it as ``restored``.

    NULL and empty texts have no ids.  A model writes U+2581 for a blank, so a
    text's own characters of that kind come back as blanks, which counts as restored.
    """
    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            model, found, restored = _transducer(model_file), [], []
            for text in batch:
                text = text.as_py() or ""
                found.append(model.encode(text))
                restored.append(model.decode(found[-1]) == text.replace(MARK, " "))
            yield pa.StructArray.from_arrays([_lists(found), pa.array(restored, pa.bool_())], ["ids", "restored"])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of every array of piece ids; empty for NULL."""
    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in arrays:
            model = _transducer(model_file)
            yield pa.array([model.decode(i.values.to_numpy()) if i.is_valid else "" for i in batch], pa.string())

    return decode(ids)


def with_piece_ids(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``restored`` (see ``encode_pieces``) of every row of ``docs``."""
    coded = docs.select("doc_id", encode_pieces(F.col("text"), model_file or default_model_file()).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.restored")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and check that decoding restores it."""
    return with_piece_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"))
