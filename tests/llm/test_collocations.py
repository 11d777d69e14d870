"""Phrase mining against plain counting of n-grams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.collocations import collocations
from tessera.llm.word_index import BORDER, WordIndex

SCHEMA = "doc_id long, text string, lang string, word string, uses string"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=60), st.integers(1, 5))
def test_index_lists_every_ngram_once(ids, longest):
    expected = Counter(tuple(ids[i:i + n]) for n in range(1, longest + 1) for i in range(len(ids) - n + 1) if BORDER not in ids[i:i + n])
    found = [(tuple(w), u) for g in WordIndex(np.array(ids, int), longest).ngrams() for w, u in zip(g.words.tolist(), g.uses.tolist())]
    assert len(found) == len(dict(found)) and dict(found) == expected


def counted(rows: list[tuple], longest: int, min_uses: int, top: int) -> list[tuple]:
    """Phrases by counting all n-grams of all texts in one table."""
    tables = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            tables[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, uses in tables.items():
        phrases = {p: a for p, a in uses.items() if len(p) > 1 and a >= min_uses}
        inside = {q[i:i + n] for q, b in phrases.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                  if 2 * b >= uses[q[i:i + n]]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                parts = [(uses[p[:k]], uses[p[k:]]) for k in range(1, len(p))]
                score, _, (l, r) = min((1_000_000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in uses.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return found


@pytest.mark.parametrize("longest, shard_words", [(3, 1 << 20), (3, 100), (4, 300), (2, 50)])
def test_phrases(spark, longest, shard_words):
    """Whatever the size of shards; with NULLs, repeated rows, ties, marks, accents and one very long text."""
    random = np.random.default_rng(3)
    words = ["new", "York", "city", "Über", "éa", "the", "of", "don't", "x\x1fy", "日本", "rare"]
    text = lambda n: "".join(words[min(int(i), 10)] + str(random.choice([" ", "  ", "\t", ", ", "\n", " "]))
                             for i in random.zipf(1.5, n))
    texts = [(text(30), lang) for lang in ["en", "de", None] for _ in range(15)] + [(text(4000), "en")]
    texts += [texts[0], texts[0], (None, "en"), ("", "en"), (" .\n", None), (None, "fr")]
    docs = spark.createDataFrame([(i, t, lang, "clashing", "clashing") for i, (t, lang) in enumerate(texts)], SCHEMA)
    found = collocations(docs, longest, min_uses=4, top=25, shard_words=shard_words).collect()
    assert sorted(tuple(r) for r in found) == sorted(counted(texts, longest, 4, 25))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
