"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Documents whose fingerprints differ in few bits are linked, and linked
documents form a group.  Equal fingerprints are folded first, so a text with
very many copies enters the search once.  Two codes at most ``d`` bits apart
must agree on two of any ``d + 2`` blocks of bits; codes are therefore dealt out by
each pair of blocks, and every such bucket is searched with the index of
``hamming_index``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hamming_index import gray_rank, linked_codes, whole_groups
from tessera.operators.common import checkpointed
from tessera.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
# Codes of one bucket that a task may have to compare with each other.
BUCKET_CODES = 50_000
_HASHES_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed number; 0 for a text without words or NULL.

    Letters A-Z are lower-cased and words are what ASCII white space separates.
    Each run of ``shingle_words`` words (a shorter text: all its words), joined
    by blanks, is hashed with XXH64, seed 42; a bit is set if it is set in more
    than half of the hashes.  Repeated runs count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    runs = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:runs], ends[-runs:] - 1
    set_in = np.zeros(64, np.int64)
    for i in range(0, runs, _HASHES_AT_ONCE):
        part = slice(i, i + _HASHES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist())], ">u8")
        set_in += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > runs).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint of the whole ``text``, for every row of ``docs``."""
    @F.pandas_udf("long")
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", code("text").alias("code"))


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every pair of the ``max_bits + 2`` blocks that the 64 bits are cut into, as signed numbers."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]


def _buckets(codes: DataFrame, max_bits: int, bucket_codes: int) -> DataFrame:
    """``code`` with a ``bucket`` for each pair of blocks; any two codes within ``max_bits`` share a bucket.

    A bucket of more than ``bucket_codes`` codes is cut into parts and
    replaced by one bucket for each pair of parts, so no task gets it whole.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _block_masks(max_bits)])
    dealt = codes.select("code", F.posexplode(masks).alias("no", "mask")).select(
        "code", F.xxhash64("no", F.col("code").bitwiseAND(F.col("mask"))).alias("key"))
    # Stored, because Spark splits a hot key only if no aggregate stands right before the join.
    large = checkpointed(dealt.groupBy("key").count().where(F.col("count") > bucket_codes)
                         .select("key", F.ceil(2 * F.col("count") / bucket_codes).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("code", F.lit(1)), F.col("parts")).cast("int")
    pair = lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))
    cut = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), pair)
    return dealt.join(large, "key", "left").select(
        "code", F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(cut)).alias("bucket"))


def code_groups(codes: DataFrame, max_bits: int = MAX_BITS, bucket_codes: int = BUCKET_CODES) -> DataFrame:
    """``(node, component)`` of the distinct values of ``codes(code)`` that have a neighbour within ``max_bits`` bits."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = ((b.column("bucket").to_numpy(), b.column("code").to_numpy().view(np.uint64)) for b in batches)
        for buckets, found in whole_groups(arrays):
            order = np.lexsort((gray_rank(found), buckets))
            buckets, found = buckets[order], found[order]
            a, b = linked_codes(found, buckets, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(found[x].view(np.int64)) for x in (a, b)], ["a", "b"])

    together = _buckets(codes.distinct(), max_bits, bucket_codes).repartition("bucket").sortWithinPartitions("bucket")
    return connected_components(together.select("bucket", "code").mapInArrow(search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` that links
    lead to, its own included.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.  NULL and empty texts have fingerprint zero and are
    linked like any other.  Repeated rows are all returned.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    first = marked.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    groups = checkpointed(code_groups(marked.select("code"), max_bits))
    joined = first.join(groups.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    joined = checkpointed(joined)
    smallest = checkpointed(joined.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = checkpointed(joined.join(smallest, "component").select("code", "component_id"))
    return marked.join(named, "code", "left").select("doc_id", _hex(F.col("code")).alias("fingerprint"), "component_id")


def _hex(code: Column) -> Column:
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Columns are unchanged.  Rows without a ``doc_id`` cannot be told apart by it and are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates of the document table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
