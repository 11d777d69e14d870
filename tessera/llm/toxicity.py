"""Toxicity scores from a string-kernel support vector machine.

A text is compared with landmark words, chosen from those that tell toxic
from clean training texts, by a kernel that forgives gaps and inserted
characters (``string_kernel``).  The kernel of a text with a landmark is the
sum over the text's different words.  The kernel matrix of the landmarks turns
these values into Nyström features, on which a linear support vector machine
is trained; its margin is mapped to a probability.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.string_kernel import Landmarks

# Labelled texts of each class that a model is fitted on, about; bounds what the driver holds.
TRAINING_TEXTS = {1: 1500, 0: 3000}
LANDMARKS = 200
TOXIC_FROM = 0.7
_TEXTS_AT_ONCE = 2000
_LETTERS = re.compile(r"[^\W\d_]+")
# A letter held on to, as in "sooo"; no word has a letter three times in a row.
_STRETCHED = re.compile(r"([^\W\d_])\1{2,}")
_SPACED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_]\s){3,}[^\W\d_](?!\S)")


def _chunks(text: str | None) -> set[str]:
    """The different pieces of a text between white space, and words spelled out letter by letter as one piece each."""
    lower = (text or "").lower()
    return {*lower.split(), *(re.sub(r"\s", "", m) for m in _SPACED_OUT.findall(lower))}


def _words(chunk: str) -> list[str]:
    """The runs of letters of a piece and, if other characters part them, all its letters together.

    A stretched letter counts once.
    """
    chunk = _STRETCHED.sub(r"\1", chunk)
    if chunk.isalpha():
        return [chunk]
    runs = _LETTERS.findall(chunk)
    return [*runs, "".join(runs)] if len(runs) > 1 else runs


def _words_of(chunks: set[str]) -> set[str]:
    return {w for c in chunks for w in _words(c)}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Coefficients of a linear SVM with squared hinge loss, the last one the intercept (Newton's method)."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        slack = 1 - y * (x @ w)
        inside = slack > 0
        pull = (weight * y * slack)[inside]
        step = np.linalg.solve((x[inside].T * weight[inside]) @ x[inside] / weight.sum() + penalty * np.eye(len(w)),
                               penalty * w - x[inside].T @ pull / weight.sum())
        w -= step
        if np.abs(step).max() < 1e-7:
            break
    return w


def _fit_sigmoid(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that map margins to probabilities (logistic regression with a small penalty)."""
    x, w = np.c_[margin, np.ones(len(margin))], np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (weight * (p - y)) + 1e-2 * w)
        w -= np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


class ToxicityModel:
    """A fitted model; build it with ``ToxicityModel.fit`` or, from tables, with ``fit_toxicity``."""

    def __init__(self, landmarks: Landmarks, margin: np.ndarray, slope: float, intercept: float):
        self.landmarks, self.margin, self.slope, self.intercept = landmarks, margin, slope, intercept

    @classmethod
    def fit(cls, texts: Sequence[str | None], toxic: Sequence[int], weight: Sequence[float] | None = None,
            n_landmarks: int = LANDMARKS) -> ToxicityModel:
        """Fit on labelled texts, from single sentences to whole documents.

        The probabilities are fitted on a third of the texts that the support
        vector machine does not see.  Without texts of both classes, or words
        in the toxic ones, every score is the share of toxic texts.
        """
        y = np.array(toxic, float)
        weight = np.ones(len(y)) if weight is None else np.array(weight, float)
        share = float(np.clip(y.mean() if len(y) else 0, 1e-6, 1 - 1e-6))
        undecided = cls(Landmarks([]), np.zeros(1), 0.0, float(np.log(share / (1 - share))))
        if len(set(toxic)) < 2:
            return undecided
        # One string object for all texts that hold a word.
        spoken = [{sys.intern(w) for w in _words_of(_chunks(t))} for t in texts]
        known, unseen = np.arange(len(y)) % 3 != 0, np.arange(len(y)) % 3 == 0
        if len(set(y[known])) < 2 or len(set(y[unseen])) < 2:
            known = unseen = np.ones(len(y), bool)
        landmarks = Landmarks(_telling_words([spoken[i] for i in np.flatnonzero(known)], y[known], n_landmarks))
        if not landmarks.words:
            return undecided
        values = _text_kernel(landmarks, spoken)
        # Nystrom features are the kernel values times the inverse root of the landmarks' own kernel matrix.
        own = _text_kernel(landmarks, [{w} for w in landmarks.words])
        size, axes = np.linalg.eigh((own + own.T) / 2)
        root = axes[:, size > 1e-3] / np.sqrt(size[size > 1e-3])
        # The rarer class weighs as if it were as frequent as the geometric mean of both.
        rare = np.sqrt((weight * (y == 0)).sum() / (weight * (y == 1)).sum())
        w = _fit_margin(values[known] @ root, 2 * y[known] - 1, (weight * np.where(y == 1, rare, 1))[known])
        margin = np.r_[root @ w[:-1], w[-1]]
        return cls(landmarks, margin, *_fit_sigmoid(values[unseen] @ margin[:-1] + margin[-1], y[unseen], weight[unseen]))

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of being toxic for every whole text; NULL and empty texts score as texts without any insult."""
        chunks = [_chunks(t) for t in texts]
        words_of = {c: _words(c) for c in set().union(*chunks)}
        words = list({w for ws in words_of.values() for w in ws})
        near, values = self.landmarks.kernel(words)
        pull = dict(zip([words[i] for i in near], (values @ self.margin[:-1]).tolist()))
        telling = {c: hits for c, ws in words_of.items() if (hits := [w for w in ws if w in pull])}
        margin = [sum(pull[w] for w in {w for c in own & telling.keys() for w in telling[c]}) for own in chunks]
        return _sigmoid(self.slope * (np.array(margin) + self.margin[-1]) + self.intercept)


def _telling_words(spoken: list[set[str]], y: np.ndarray, n: int) -> list[str]:
    """The ``n`` words that most favour toxic texts, weighed by how many hold them."""
    toxic = Counter(w for s, t in zip(spoken, y) if t for w in s)
    clean = Counter(w for s, t in zip(spoken, y) if not t for w in s)
    odds = lambda w: np.log((toxic[w] + 0.5) / (y.sum() + 1)) - np.log((clean[w] + 0.5) / (len(y) - y.sum() + 1))
    least = 3 if y.sum() >= 50 else 1
    ranked = sorted((-odds(w) * np.sqrt(toxic[w]), w) for w in toxic if toxic[w] >= least)
    return [w for _, w in ranked[:n]]


def _text_kernel(landmarks: Landmarks, spoken: list[set[str]]) -> np.ndarray:
    """The kernel of each set of words with each landmark."""
    words = sorted(set().union(*spoken))
    near, values = landmarks.kernel(words)
    row = {words[i]: v for i, v in zip(near, values)}
    nothing = np.zeros(len(landmarks.words))
    return np.array([sum((row[w] for w in sorted(s & row.keys())), nothing) for s in spoken])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_texts: dict[int, int] | None = None) -> ToxicityModel:
    """Fit a model on ``docs(doc_id, text)`` labelled by ``labels(doc_id, toxic)``.

    About ``training_texts`` texts of each class are drawn at random from all
    labels; only those reach the driver.  Labels other than 0 and 1 are ignored.
    """
    wanted = training_texts or TRAINING_TEXTS
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    there = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {k: min(1.0, wanted[k] / n) for k, n in there.items()}
    drawn = F.broadcast(known.sampleBy("toxic", share, seed=7))
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    return ToxicityModel.fit([r["text"] for r in rows], [r["toxic"] for r in rows], [1 / share[r["toxic"]] for r in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The model's score of every whole ``text``, from 0 to 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [shared.value.score(batch.slice(i, _TEXTS_AT_ONCE).to_pylist()) for i in range(0, len(batch), _TEXTS_AT_ONCE)]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without those whose ``text`` scores ``toxic_from`` or more; columns are unchanged."""
    return docs.where(toxicity(F.col("text"), model) < toxic_from)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of them, by a checksum of the id, is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
