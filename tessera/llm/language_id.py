"""Language identification with error-correcting output codes.

Every language gets a codeword.  A binary classifier over character n-grams
predicts each bit, and the language whose codeword fits the predicted bits
with the smallest weighted loss wins.  A few wrong bits do not change the
winner; a text whose two best codewords fit almost alike is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole documents of each language that a model is fitted on, about.
TRAINING_TEXTS = 400
UNKNOWN = "und"
# A text is ambiguous if the winner's probability is lower.
SURE_FROM = 0.6
_PLACES = 1 << 16
_SIZES = (2, 3, 4)
_BYTES_AT_ONCE = 1 << 18
# ASCII characters other than letters become blanks.
_ONLY_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def _letters(text: str) -> np.ndarray:
    """A text's bytes, lower-cased, with one blank for everything between words."""
    plain = text.lower().encode("utf-8", "surrogatepass").translate(_ONLY_LETTERS)
    return np.frombuffer(b" " + b" ".join(plain.split()) + b" ", np.uint8)


def _ngrams(letters: np.ndarray) -> np.ndarray:
    """Hashed places of all n-grams of bytes; each size of n-gram has places of its own."""
    wide, found, mixed = letters.astype(np.uint32), [], letters.astype(np.uint32)
    for size in range(2, max(_SIZES) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ wide[size - 1:]
        if size in _SIZES:
            place = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(16)
            found.append(place.astype(np.int32) + _PLACES * _SIZES.index(size))
    return np.concatenate(found)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes; no column or its opposite appears twice.

    Up to seven classes get all possible columns, more classes the best of
    some random codes by the least distance between two rows.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 7:
        bits = np.arange(1, 1 << (n - 1))
        return 1.0 - 2 * np.stack([(bits >> i) & 1 for i in range(n)])
    random, width = np.random.default_rng(11), int(np.ceil(10 * np.log2(n)))
    tries = [random.choice([-1.0, 1.0], (n, width)) for _ in range(100)]
    return max(tries, key=lambda c: -np.max(c @ c.T - 2 * width * np.eye(n)))


class LanguageModel:
    """A fitted model; build it with ``LanguageModel.fit`` or, from a table, with ``fit_languages``."""

    def __init__(self, languages: list[str], code: np.ndarray, weights: np.ndarray, bit_weight: np.ndarray):
        self.languages, self.code, self.weights, self.bit_weight = languages, code, weights, bit_weight

    @classmethod
    def fit(cls, texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
        """Fit on texts of known language.

        A bit's classifier adds up the log-odds of n-grams in texts of the
        languages that have the bit against those that have not.  How well it
        parts the training texts is its weight in decoding.
        """
        names = sorted(set(languages))
        code = codewords(len(names))
        counts = np.zeros((len(names), _PLACES * len(_SIZES)))
        for text, language in zip(texts, languages):
            counts[names.index(language)] += np.bincount(_ngrams(_letters(text)), minlength=counts.shape[1])
        often = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        weights = np.zeros((counts.shape[1], code.shape[1]), np.float32)
        for bit, column in enumerate(code.T):
            if len(set(column)) == 2:
                weights[:, bit] = np.log(often[column > 0].mean(0)) - np.log(often[column < 0].mean(0))
        model = cls(names, code, weights, np.ones(code.shape[1]))
        if len(names) > 1:
            margins = np.array([model._margins(t) for t in texts])
            right = margins * code[[names.index(x) for x in languages]] > 0
            model.bit_weight = np.maximum(2 * right.mean(0) - 1, 0.01)
        return model

    def _margins(self, text: str) -> np.ndarray:
        """Each bit's mean log-odds over all n-grams, growing with the text's evidence up to a limit."""
        letters, total, n = _letters(text), np.zeros(self.code.shape[1]), 0
        for i in range(0, len(letters), _BYTES_AT_ONCE):
            places = _ngrams(letters[i:i + _BYTES_AT_ONCE + max(_SIZES) - 1])
            total += self.weights[places].sum(0)
            n += len(places)
        return 4 * total / max(n, 1) * min(1, np.sqrt(n / 60))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and its probability; ``und`` and 0 for NULL, texts without a letter and no training."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        loss = np.logaddexp(0, -self._margins(text) * self.code) @ self.bit_weight
        fit = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return self.languages[best], float(fit[best] / fit.sum())


def fit_languages(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on about ``training_texts`` random rows of each language of ``docs(text, lang)``.

    Every language of the table is learned.  Rows without text or language are ignored.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    there = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    drawn = known.sampleBy("lang", {k: min(1.0, training_texts / n) for k, n in there.items()}, seed=7).collect()
    rows = sorted((r["lang"], r["text"]) for r in drawn)
    return LanguageModel.fit([t for _, t in rows], [x for x, _ in rows])


def language(text: Column, model: LanguageModel) -> Column:
    """The language of every whole ``text`` as a struct of ``lang``, ``score`` (0 to 1) and ``ambiguous``."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [shared.value.predict(t.as_py()) for t in batch]
            scores = [s for _, s in found]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s < SURE_FROM for s in scores], pa.bool_())], ["lang", "score", "ambiguous"])

    return predict(text)


def drop_unknown_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts that have no letter or no clear language; columns are unchanged."""
    return docs.where(~language(F.col("text"), model)["ambiguous"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of them, by a checksum of the id, is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
