"""Held-out accuracy of the toxicity and language models, and odd rows.

The insults are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.llm.language_id import LanguageModel, codewords, document_languages, drop_unknown_language, fit_languages, language
from tessera.llm.string_kernel import Landmarks
from tessera.llm.toxicity import ToxicityModel, document_toxicity, drop_toxic, toxicity

INSULTS = ["idiot", "moron", "scumbag", "dimwit"]
PLAIN = "the river carries small boats past green fields where farmers rest under old trees each warm summer evening".split()


def sentence(draw, toxic):
    said = [draw.choice(PLAIN) for _ in range(12)]
    return " ".join([*said[:6], draw.choice(INSULTS), *said[6:]] if toxic else said)


@pytest.fixture(scope="module")
def model():
    draw = random.Random(4)
    labels = [i % 4 == 0 for i in range(400)]
    return ToxicityModel.fit([sentence(draw, t) for t in labels], [int(t) for t in labels])


def test_kernel_forgives_inserted_characters():
    near, values = Landmarks(["idiot"]).kernel(["idiot", "idioot", "idxiot", "fields", ""])
    scores = dict(zip(near.tolist(), values[:, 0].tolist()))
    assert scores[0] == pytest.approx(1, abs=1e-5) and scores[0] > scores[1] > scores[2] > 0 and not {3, 4} & scores.keys()


def test_toxic_sentences_are_told_apart(model):
    draw = random.Random(5)
    scores = model.score([sentence(draw, i % 2) for i in range(100)])
    assert scores[1::2].min() > 0.7 > 0.3 > scores[::2].max()
    gapped = ["you i d i o t", "what an id-iot", "these m.o.r.o.n people", "idiiot and scummbag"]
    assert model.score(gapped).min() > 0.7
    assert model.score([None, "", "12 %"]).max() < 0.3


def test_stretched_and_very_long_words(model):
    assert model.score(["you scummmmmmmbag", "such a diiiiimwit"]).min() > 0.7
    long = "pneumonoultramicroscopic" + "silico" * 20
    near, values = Landmarks([long + "volcano"]).kernel([long + "volcano", long + "kitchen", "x" * 300_000])
    assert near.tolist() == [0, 1] and values[0, 0] > values[1, 0]


def brute_kernel(a, b, decay=0.6):
    """Three characters in order, at most two left out between them, by trying every triple of places."""
    def weights(word):
        marked, found = f"<{word}>", {}
        for i in range(len(marked)):
            for j, k in ((1, 2), (1, 3), (2, 3), (2, 4)):
                if i + k < len(marked):
                    triple = marked[i], marked[i + j], marked[i + k]
                    found.setdefault(triple, []).append(decay ** (k - 2))
        return found
    x, y = weights(a), weights(b)
    size = lambda w: np.sqrt(sum(v ** 2 for vs in w.values() for v in vs))
    dot = lambda p, q: sum(sum(vs) * sum(q[t]) for t, vs in p.items() if t in q)
    return dot(x, y) / size(x) / size(y) / (dot(y, y) / size(y) ** 2)


def test_kernel_equals_trying_every_triple():
    words = ["idiot", "idxiot", "idioot", "diot", "scummybag", "scumbags", "banana", "ab"]
    for landmark in ("idiot", "scumbag", "banana"):
        near, values = Landmarks([landmark], threshold=0.0).kernel(words)
        found = dict(zip(near.tolist(), values[:, 0].tolist()))
        for i, word in enumerate(words):
            assert found.get(i, 0) == pytest.approx(min(1, brute_kernel(word, landmark)), abs=1e-4)


def test_toxic_texts_without_any_word():
    empty = ToxicityModel.fit(["", "nice words here"], [1, 0])
    assert empty.score(["", "nice words", None]).tolist() == [0.5] * 3


def test_toxicity_of_rows(spark, model):
    docs = spark.createDataFrame([(1, "an idiot", 0), (1, "an idiot", 0), (2, None, 0), (3, "river " * 50_000, 0)], "doc_id long, text string, score int")
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect()) == [2, 3]
    assert docs.limit(0).select(toxicity(F.col("text"), model)).count() == 0
    one_class = ToxicityModel.fit(["a", "b"], [0, 0])
    assert one_class.score(["a", None]).max() < 0.01 and ToxicityModel.fit([], []).score(["x"]).max() < 0.01


def test_held_out_toxicity_of_documents(spark):
    large = data_dir("sf0.1")
    scored = document_toxicity(spark, large).join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in scored if r.toxic == 1]
    clean = [r.predicted for r in scored if r.toxic == 0]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.01


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 7, 30):
        code = codewords(n)
        assert min((code[a] != code[b]).sum() for a in range(n) for b in range(a)) >= max(1, code.shape[1] // 4)


def test_languages_are_learned_from_whole_texts():
    """The texts only differ at their end."""
    same = "0 " * 30_000
    model = LanguageModel.fit([same + "the garden and the house", same + "der garten und das haus"] * 3, ["en", "de"] * 3)
    assert model.predict("the house")[0] == "en" and model.predict("das haus")[0] == "de"


def test_held_out_languages_of_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("lang is not null and text is not null")
    found = document_languages(spark, medium).join(docs, "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_languages_of_odd_rows(spark):
    known = [("en", "the house and the garden"), ("de", "das haus und der garten"), (None, "x"), ("fr", None)]
    model = fit_languages(spark.createDataFrame(known * 5, "lang string, text string"))
    docs = spark.createDataFrame([(1, "und das haus", "en"), (2, None, "en"), (3, "", "en"), (4, "12 ½ %", "en"), (5, "the garden", "en")],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.f.lang for r in docs.select("doc_id", language(F.col("text"), model).alias("f")).collect()}
    assert got == {1: "de", 2: "und", 3: "und", 4: "und", 5: "en"}
    assert sorted(r.doc_id for r in drop_unknown_language(docs, model).collect()) == [1, 5]
    assert LanguageModel.fit([], []).predict("text") == ("und", 0.0)
    assert LanguageModel.fit(["a text"], ["en"]).predict("text") == ("en", 1.0)
