"""From raw documents to token ids for training a language model.

Toxic texts, texts without a clear language, near-duplicates and texts that
hold benchmark passages are removed; what is left is encoded.  Every stage
takes all that the one before kept, and its result is written before the next
one starts, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.language_id import drop_unknown_language, fit_languages
from tessera.llm.near_dedup import drop_near_duplicates
from tessera.llm.pieces import with_piece_ids
from tessera.llm.toxicity import drop_toxic, fit_toxicity
from tessera.operators.common import checkpointed, discard


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that a model fitted on the labelled documents finds toxic."""
    return drop_toxic(docs, fit_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")))


def remove_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that have no letter or fit no language of the document table clearly."""
    return drop_unknown_language(docs, fit_languages(_table(spark, tables_dir, "documents")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return drop_contaminated(docs, _table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return with_piece_ids(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unknown_language),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table of ``tables_dir``."""
    docs = _table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        done, docs = docs, checkpointed(stage(spark, docs, tables_dir))
        discard(done)
    return docs
