"""Phrases whose words belong together, mined from the n-grams of a whole corpus.

Texts are cut into shards of bounded size and stored as word numbers with a
dictionary for each shard.  Counting the dictionaries' words across shards
shows which words are frequent enough to be part of a phrase at all.  A
bidirectional FM-index of each shard (``word_index``) lists the n-grams of
those words with their counts, which are summed across shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_index import BORDER, WordIndex
from tessera.operators.common import assign_keys, checkpointed, discard

UNKNOWN = "und"
LONGEST = 3
MIN_USES = 10
TOP = 2000
# Words of a shard; one more text than that at most.
SHARD_WORDS = 1 << 21
# Marks and line breaks that no phrase reaches across; the byte 0xFF is in no text.
_BORDERS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10)
_SHARDS = "shard long, lang string, word binary, word_no int, uses long, ids binary"


class _Shard:
    """Numbered words of some texts of one language."""

    def __init__(self):
        self.number: dict[bytes, int] = defaultdict(count(1).__next__)
        self.number[b"\xff"] = BORDER
        self.parts: list[np.ndarray] = []
        self.words = 0

    def add(self, text: bytes) -> None:
        words = text.lower().translate(_BORDERS).replace(b"\xff", b" \xff ").split()
        self.parts.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.parts.append(np.array([BORDER], np.int32))
        self.words += len(words)

    def rows(self, shard: int, lang: str) -> pa.RecordBatch:
        """A row for each word, and one for the sequence of numbers, the most frequent words having the smallest."""
        ids = np.concatenate(self.parts)
        words = [w for w in self.number if w != b"\xff"]
        uses = np.bincount(ids, minlength=len(words) + 1)[1:]
        order = np.argsort(-uses, kind="stable")
        new = np.zeros(len(words) + 1, np.uint32)
        new[order + 1] = np.arange(1, len(words) + 1)
        n = len(words)
        sequence = np.arange(n + 1) == n
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(n + 1, shard)), pa.repeat(pa.scalar(lang, pa.string()), n + 1), pa.array([*words, None], pa.binary()),
            pa.array(np.r_[new[1:], 0].astype(np.int32), mask=sequence), pa.array(np.r_[uses, 0], mask=sequence),
            pa.array([None] * n + [_packed(new[ids])], pa.binary())], ["shard", "lang", "word", "word_no", "uses", "ids"])


def _packed(ids: np.ndarray) -> bytes:
    """Numbers as their low halves followed by their high halves, which are mostly zero and compress well."""
    return ids.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, "<u2").reshape(2, -1).T).view("<u4")[:, 0]


def _shards(docs: DataFrame, shard_words: int) -> DataFrame:
    """The texts of ``docs(lang, text)`` as shards, see ``_Shard.rows``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        shards: dict[str, _Shard] = defaultdict(_Shard)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                shards[lang].add(text.as_py())
                if shards[lang].words >= shard_words:
                    yield shards.pop(lang).rows(next(numbers), lang)
        for lang, shard in shards.items():
            yield shard.rows(next(numbers), lang)

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), text.alias("text")).mapInArrow(cut, _SHARDS)


def _ngram_counts(shards: DataFrame, longest: int) -> DataFrame:
    """``w0`` to ``w{longest-1}`` (0 if shorter) and ``uses`` for each n-gram of two words or more of each shard.

    ``shards`` has ``shard``, and either ``ids`` or a frequent word's ``word_no`` there and its ``word_id`` everywhere.
    """
    names = [f"w{i}" for i in range(longest)]

    def search(table: pa.Table) -> pa.Table:
        ids = _unpacked(next(x for x in table["ids"].to_pylist() if x is not None))
        known = table.filter(table["word_no"].is_valid())
        # Frequent words get numbers without gaps; all others end an n-gram.
        word_id = np.r_[0, known["word_id"].to_numpy()]
        place = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        place[known["word_no"].to_numpy()] = np.arange(1, len(known) + 1)
        found = [g for g in WordIndex(place[ids], longest).ngrams()][1:]
        columns = [np.concatenate([word_id[g.words[:, i]] if i < g.words.shape[1] else np.zeros(len(g.uses), np.int64) for g in found])
                   for i in range(longest)]
        return pa.table([pa.array(c.astype(np.int32)) for c in columns] + [pa.array(np.concatenate([g.uses for g in found]))], [*names, "uses"])

    result = ", ".join(f"{n} int" for n in names) + ", uses long"
    found = shards.groupBy("shard").applyInArrow(search, result)
    # A shard lists an n-gram once, so adding up before the shuffle would save next to nothing.
    return found.repartition(*names).groupBy(*names).agg(F.sum("uses").alias("uses"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases(words, a)`` with ``lang`` and ``l``, ``r`` and ``score`` of the cut that scores lowest, the first of equal ones."""
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    known = lambda side, uses, *more: counts.select(F.col("words").alias(side), F.col("uses").alias(uses), *more)
    cuts = cuts.join(known("left", "l", "lang"), "left").join(known("right", "r"), "right")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000), exact("l") * exact("r"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    # The part in front of a phrase's first cut is a single word, which has a language.
    return cuts.groupBy("words", "a").agg(lowest, F.max("lang").alias("lang")).select("words", "a", "lang", "cut.l", "cut.r", "cut.score")


def _part_of_longer(phrases: DataFrame, longest: int) -> DataFrame:
    """``words`` of phrases that lie in longer ones, and the most ``uses`` of any of those."""
    size = F.size("words")

    def parts_of(n: int) -> Column:
        return F.when(size > n, F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n)))

    parts = [parts_of(n) for n in range(2, longest)]
    if not parts:
        return phrases.select("words", F.col("a").alias("longer")).limit(0)
    inside = F.flatten(F.filter(F.array(*parts), lambda p: p.isNotNull()))
    return phrases.select(F.explode(inside).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, longest: int = LONGEST, min_uses: int = MIN_USES, top: int = TOP,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of each language of ``docs(lang, text)``: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z count as a-z.  Phrases have two to ``longest`` words, do not reach
    across marks or line breaks, and are used ``min_uses`` times or more
    (``a``).  Cut in two, a phrase scores a * a * 1,000,000 / (l * r), rounded
    down, where ``l`` and ``r`` are the uses of its parts; the cut that scores
    lowest counts.  ``n`` is the number of words in the language.  A phrase
    that at least half the time is part of one longer phrase is left out.
    Equal scores are ordered by ``a``, most first, then by phrase.

    Rows without a language form one of their own, ``und``; NULL and empty
    texts add nothing; repeated rows count each time.
    """
    shards = checkpointed(_shards(docs, shard_words))
    words = shards.where(F.col("word").isNotNull())
    totals = checkpointed(words.groupBy("lang", "word").agg(F.sum("uses").alias("uses")))
    sizes = totals.groupBy("lang").agg(F.sum("uses").alias("n"))
    frequent = checkpointed(assign_keys(totals.where(F.col("uses") >= min_uses), ["lang", "word"], "word_id"))
    numbers = words.select("shard", "lang", "word", "word_no").join(frequent, ["lang", "word"]).select(
        "shard", "word_no", F.col("word_id").cast("int").alias("word_id"), F.lit(None).cast("binary").alias("ids"))
    sequences = shards.where(F.col("ids").isNotNull()).select(
        "shard", F.lit(None).cast("int").alias("word_no"), F.lit(None).cast("int").alias("word_id"), "ids")
    columns = F.array(*[F.col(f"w{i}") for i in range(longest)])
    phrases = checkpointed(_ngram_counts(numbers.unionByName(sequences), longest).where(F.col("uses") >= min_uses)
                           .select(F.filter(columns, lambda w: w > 0).alias("words"), F.col("uses").alias("a")))
    discard(shards)
    alone = frequent.select(F.array(F.col("word_id").cast("int")).alias("words"), "uses", "lang")
    counts = checkpointed(alone.unionByName(phrases.select("words", F.col("a").alias("uses"), F.lit(None).cast("string").alias("lang"))))
    longer = checkpointed(_part_of_longer(phrases, longest))
    kept = (_scored(phrases, counts).join(longer, "words", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a"))))
    # Words are looked up for the best phrases only, and for all that tie with the last of them.
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc())
    leading = checkpointed(kept.withColumn("place", F.rank().over(best)).where(F.col("place") <= top))
    spelled = (leading.select("words", F.posexplode("words").alias("i", "word_id"))
               .join(frequent.select(F.col("word_id").cast("int").alias("word_id"), "word"), "word_id")
               .groupBy("words").agg(F.sort_array(F.collect_list(F.struct("i", F.col("word").cast("string").alias("word")))).alias("w"))
               .select("words", F.array_join("w.word", " ").alias("phrase")))
    ranked = leading.join(spelled, "words").withColumn("rank", F.row_number().over(best.orderBy(
        F.col("score").desc(), F.col("a").desc(), "phrase")).cast("long"))
    return (ranked.where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the document table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
