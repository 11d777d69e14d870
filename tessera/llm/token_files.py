"""Token ids in Arrow files that training jobs read without copying.

Documents are tokenized in ascending ``doc_id`` order, each closed by an end
id, and their ids laid end to end.  The stream is cut into sequences of equal
length and stored as Arrow IPC files whose columns ``ids`` and ``mask`` are
fixed-size lists: any sequence is one slice of a memory-mapped file.  The mask
is false only where the last sequence of a file is padded.  A second small
file for each gives the place of every document.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.word_cache import WordCachedEncoder
from tessera.operators.common import checkpointed
from tessera.session import new_run_dir

SEQUENCE_LENGTH = 2048
_SEQUENCES_PER_BATCH = 64
_TEXTS_AT_ONCE = 256
TOKENIZER_FILE = "byte_bpe_50k.json"


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordCachedEncoder:
    # A Spark task has one core; threads of the library's own would only get in each other's way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachedEncoder(Tokenizer.from_file(tokenizer_file))


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held, self.n_held, self.total = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        self.total += len(ids)
        step = self.length * _SEQUENCES_PER_BATCH
        if self.n_held >= step:
            ready = np.concatenate(self.held)
            # Only a file's last batch may be shorter, so a place tells its batch.
            cut = len(ready) - len(ready) % step
            self._write(ready[:cut], cut)
            self.held, self.n_held = [ready[cut:]], len(ready) - cut

    def close(self) -> None:
        rest = np.concatenate([*self.held, np.empty(0, self.dtype)])
        if len(rest):
            self._write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.file.close()

    def _write(self, ids: np.ndarray, real: int) -> None:
        step = self.length * _SEQUENCES_PER_BATCH
        for i in range(0, len(ids), step):
            part = ids[i:i + step]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                     for x in (part, np.arange(i, i + len(part)) < real)]
            self.file.write_batch(pa.record_batch(lists, schema=self.schema))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into new files under ``folder`` and return their list.

    The list has ``shard`` (files in doc_id order), ``ids_file``, ``docs_file``
    and ``n_tokens``.  A task that is repeated writes files of new names, and
    only those of tasks that succeeded are listed.  NULL and empty texts
    consist of the end id alone.  ``folder`` must be storage that all executors reach.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype)
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        ids_file, docs_file = f"{name}.ids.arrow", f"{name}.docs.arrow"
        places = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        with (store.open_output_stream(f"{root}/{ids_file}") as ids_sink,
              store.open_output_stream(f"{root}/{docs_file}") as docs_sink,
              pa.ipc.new_file(docs_sink, places) as docs_out):
            out = _SequenceWriter(ids_sink, encoder.dtype, length)
            for batch in _chain(first, batches):
                for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    part = batch.slice(i, _TEXTS_AT_ONCE)
                    starts, sizes = [], []
                    for ids in encoder.encode([t or "" for t in part.column("text").to_pylist()]):
                        starts.append(out.total)
                        sizes.append(len(ids) + 1)
                        out.add(ids)
                        out.add(end)
                    docs_out.write_batch(pa.record_batch(
                        [part.column("doc_id").cast(pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                        schema=places))
            out.close()
        yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "ids_file": [ids_file], "docs_file": [docs_file], "n_tokens": [out.total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return checkpointed(ordered.mapInArrow(write, "shard int, ids_file string, docs_file string, n_tokens long"))


def _chain(first: pa.RecordBatch, rest: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


class TokenFile:
    """Random access to the sequences and to any range of ids of one file."""

    def __init__(self, store: pyarrow.fs.FileSystem, path: str):
        local = isinstance(store, pyarrow.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self._at, self._batch = -1, None

    def _column(self, batch: int, name: str) -> pa.FixedSizeListArray:
        if batch != self._at:
            self._at, self._batch = batch, self.reader.get_batch(batch)
        return self._batch.column(name)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``; the ids are a view of the file."""
        batch, row = divmod(i, _SEQUENCES_PER_BATCH)
        ids, mask = (self._column(batch, c).slice(row, 1).flatten() for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from place ``start`` of the stream; a view of the file unless they cross batches."""
        step, parts = self.length * _SEQUENCES_PER_BATCH, []
        while n:
            batch, at = divmod(start, step)
            part = self._column(batch, "ids").flatten().slice(at, n).to_numpy()
            if not len(part):
                raise IndexError("the range ends behind the file's last sequence")
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Each document of the listed files: ``doc_id``, ``start`` in the whole stream, ``n_tokens`` and ``ids_crc32``.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for f in batch.to_pylist():
                tokens = TokenFile(store, f"{root}/{f['ids_file']}")
                with store.open_input_file(f"{root}/{f['docs_file']}") as source:
                    docs = pa.ipc.open_file(source)
                    for i in range(docs.num_record_batches):
                        part = docs.get_batch(i)
                        start, size = part.column("start"), part.column("n_tokens")
                        sums = [zlib.crc32(tokens.ids(a, n).astype("<u4").tobytes())
                                for a, n in zip(start.to_pylist(), size.to_pylist())]
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id"), pa.array(start.to_numpy() + f["before"]), size, pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so a single task can sum them up.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    spread = placed.repartition(max(1, files.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of every document to token files and list the documents as read back from them.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = new_run_dir(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, path)
    return read_documents(files, folder)
