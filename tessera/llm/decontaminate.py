"""Removing documents that hold passages of evaluation benchmarks.

Every batch of documents becomes a shard with a suffix array over its words.
Each suffix of each benchmark item is searched there by bisection, which
yields the longest verbatim matches and their places.  The items are stored
once in blocks of bounded size; a task reads them block by block, so neither
the driver nor an executor ever holds a large benchmark whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.suffix_search import BenchmarkIndex, Overlap
from tessera.session import new_run_dir

WINDOW_WORDS = 10
# Characters of benchmark text that a task holds at once.
BLOCK_CHARS = 20_000_000
_OVERLAP = ("struct<n_words:long,n_hit:long,longest_match:int,"
            "span_starts:array<int>,span_words:array<int>,item_ids:array<long>>")


@lru_cache(maxsize=1)
def _index(file_uri: str, window: int) -> BenchmarkIndex:
    store, path = pyarrow.fs.FileSystem.from_uri(file_uri)
    with store.open_input_file(path) as source:
        table = pyarrow.parquet.read_table(source)
    return BenchmarkIndex(list(zip(*(table.column(c).to_pylist() for c in ("item_id", "text")))), window)


def merge_overlaps(parts: list[Overlap]) -> Overlap:
    """One document's overlaps with several blocks of items as one."""
    if len(parts) == 1:
        return parts[0]
    starts = np.concatenate([p.starts for p in parts])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], (starts + np.concatenate([p.lengths for p in parts]))[order]
    items = sorted(set().union(*(p.items for p in parts)))
    longest = max(p.longest for p in parts)
    if not len(starts):
        return Overlap(parts[0].n_words, starts, starts, longest, items)
    ends = np.maximum.accumulate(ends)
    first = np.r_[True, starts[1:] > ends[:-1]]
    starts, ends = starts[first], ends[np.r_[first[1:], True]]
    return Overlap(parts[0].n_words, starts, ends - starts, longest, items)


def benchmark_overlap(text: Column, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_chars: int = BLOCK_CHARS) -> Column:
    """What the whole ``text`` shares with the items of ``benchmark(item_id, text)``, as a struct.

    ``n_words`` of the text, ``n_hit`` words that lie in a shared passage, the
    ``longest_match`` in words, the spans as ``span_starts`` and ``span_words``,
    and ``item_ids``, ascending.  A passage counts from ``window`` words on; a
    shorter item must occur whole.  A NULL or empty text has no words.  An
    empty benchmark matches nothing; repeated items are listed once.
    """
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    folder = new_run_dir(spark, "benchmark-blocks")
    items.repartition(1 + chars // block_chars).write.parquet(folder)
    files = [r[0] for r in spark.read.parquet(folder).select(F.input_file_name()).distinct().collect()]

    @F.arrow_udf(_OVERLAP)
    def overlap(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            shard = batch.to_pylist()
            blocks = [_index(f, window).search(shard) for f in files] or [BenchmarkIndex([]).search(shard)]
            found = [merge_overlaps(list(parts)) for parts in zip(*blocks)]
            lists = lambda kind, of: pa.array([of(o) for o in found], pa.list_(kind))
            yield pa.StructArray.from_arrays(
                [pa.array([o.n_words for o in found], pa.int64()), pa.array([int(o.lengths.sum()) for o in found], pa.int64()),
                 pa.array([o.longest for o in found], pa.int32()), lists(pa.int32(), lambda o: o.starts),
                 lists(pa.int32(), lambda o: o.lengths), lists(pa.int64(), lambda o: o.items)],
                ["n_words", "n_hit", "longest_match", "span_starts", "span_words", "item_ids"])

    return overlap(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those whose ``text`` shares a passage with ``benchmark``; columns are unchanged."""
    return docs.where(benchmark_overlap(F.col("text"), benchmark, window)["n_hit"] == 0)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe what every document shares with the benchmark items; ``items_sha256`` digests the list of items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", benchmark_overlap(F.col("text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")).alias("o"))
    names = F.array_join(F.sort_array(F.transform("o.item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "o.n_words", "o.n_hit", F.size("o.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.encode(names, "UTF-8"), 256).alias("items_sha256"), (F.col("o.n_hit") > 0).alias("contaminated"),
                        "o.longest_match")
