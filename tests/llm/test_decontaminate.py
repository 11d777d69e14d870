"""Benchmark passages found by suffix arrays, against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.decontaminate import benchmark_overlap, contaminated_documents, drop_contaminated, merge_overlaps
from tessera.llm.suffix_search import BenchmarkIndex, Overlap, suffix_array, words


def brute_force(docs, items, window):
    out = []
    for doc in map(words, docs):
        hit, found, longest = set(), set(), 0
        for name, item in ((i, words(t)) for i, t in items):
            need = min(window, len(item))
            for a in range(len(item) - need + 1 if item else 0):
                for p in range(len(doc) - need + 1):
                    if doc[p:p + need] == item[a:a + need]:
                        n = need
                        while a + n < len(item) and p + n < len(doc) and doc[p + n] == item[a + n]:
                            n += 1
                        hit.update(range(p, p + n))
                        found.add(name)
                        longest = max(longest, n)
        out.append((len(doc), len(hit), longest, sorted(found)))
    return out


@pytest.mark.parametrize("letters", [2, 3, 8])
def test_search_equals_brute_force(letters):
    draw = random.Random(letters)
    text = lambda n: " ".join(draw.choice("abcdefgh"[:letters]) for _ in range(n))
    for _ in range(60):
        window = draw.choice([3, 10])
        items = [(i, text(draw.randint(0, 15))) for i in range(draw.randint(0, 6))]
        docs = [f"{text(draw.randint(0, 40))}, {draw.choice([t for _, t in items] or [''])} {text(9)}" for _ in range(5)]
        docs += [None, "", "zz"]
        got = [(o.n_words, int(o.lengths.sum()), o.longest, o.items) for o in BenchmarkIndex(items, window).search(docs)]
        assert got == brute_force(docs, items, window)


def test_suffix_array_orders_texts_to_their_end():
    tokens = np.array([2, 1, 2, 1, 2, 0, 2, 1, 0, 3, 0])
    text = lambda i: tokens[i:i + int(np.argmax(tokens[i:] == 0))].tolist()
    order = [text(i) for i in suffix_array(tokens)]
    assert order == sorted(order) and len(order) == 8


def test_merged_spans_of_several_blocks():
    part = lambda starts, lengths, items: Overlap(50, np.array(starts), np.array(lengths), max(lengths, default=0), items)
    merged = merge_overlaps([part([3, 30], [10, 12], [7]), part([10], [10], [2, 7]), part([], [], [])])
    assert (merged.starts.tolist(), merged.lengths.tolist(), merged.longest, merged.items) == ([3, 30], [17, 12], 12, [2, 7])


def test_documents_and_benchmark_blocks(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"Intro. {passage.upper()}!", 5), (2, "clean text", 5), (3, None, 5), (4, "", 5), (1, "tiny item", 5)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(1, passage), (10, passage), (2, "Tiny, item"), (3, None), (None, "clean"), (1, passage)],
                                  "item_id long, text string")
    whole, blocks = (sorted((r.doc_id, r.o.n_words, r.o.n_hit, r.o.item_ids) for r in docs.select(
        "doc_id", benchmark_overlap(F.col("text"), bench, block_chars=size).alias("o")).collect()) for size in (10**6, 30))
    assert whole == blocks == [(1, 2, 2, [2]), (1, 13, 12, [1, 10]), (2, 2, 1, []), (3, 0, 0, []), (4, 0, 0, [])]
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4]
    assert drop_contaminated(docs, bench.limit(0)).count() == 5


def test_document_table(spark, small):
    table = lambda name: spark.read.parquet(f"{small}/{name}.parquet").orderBy(f"{name[:-1][:3]}_id" if name == "documents" else "item_id")
    docs, items = ([tuple(r) for r in table(n).select(i, "text").collect()] for n, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    some = [(i, t) for i, t in docs if len(t or "") < 3000]
    want = dict(zip((i for i, _ in some), brute_force([t for _, t in some], items, 10)))
    got = {r.doc_id: (r.n_words, r.n_hit, r.longest_match, r.n_items) for r in contaminated_documents(spark, small).collect()}
    assert len(got) == len(docs)
    assert {i: got[i] for i in want} == {i: (n, h, m, len(f)) for i, (n, h, m, f) in want.items()}
