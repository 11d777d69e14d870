"""Fingerprints, the Gray-order index and near-duplicate groups against plain versions."""

from __future__ import annotations

import numpy as np
import xxhash

from tessera.llm import near_dedup
from tessera.llm.hamming_index import gray_rank, linked_codes, whole_groups


def roots(n, pairs):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def clustered_codes(random, n):
    centres = random.integers(0, 2**63, 20, dtype=np.uint64)
    codes = centres[random.integers(0, 20, n)]
    for _ in range(random.integers(1, 7)):
        codes = codes ^ (np.uint64(1) << random.integers(0, 64, n).astype(np.uint64))
    return codes


def test_index_links_equal_brute_force():
    random = np.random.default_rng(1)
    for n in (0, 1, 2, 9, 150, 600):
        codes, groups = clustered_codes(random, n), random.integers(0, 3, n)
        order = np.lexsort((gray_rank(codes), groups))
        codes, groups = codes[order], groups[order]
        a, b = linked_codes(codes, groups, 4)
        near = (np.bitwise_count(codes[:, None] ^ codes) <= 4) & (groups[:, None] == groups)
        assert roots(n, zip(a.tolist(), b.tolist())) == roots(n, np.argwhere(np.triu(near, 1)).tolist())
        assert len(a) < max(n, 1)


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(64, dtype=np.uint64)
    in_order = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(in_order[1:] ^ in_order[:-1]) == 1).all()


def test_groups_are_never_cut():
    groups = np.repeat(np.arange(9), 5)
    parts = [(groups[i:i + 7], groups[i:i + 7]) for i in range(0, 45, 7)]
    out = [set(g.tolist()) for g, _ in whole_groups(iter(parts), rows=10)]
    assert sum(map(len, out)) == len(set().union(*out)) == 9


def plain_simhash(text):
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_its_definition():
    for text in ("", " \t\n", "One", "a b c d", "A  b\x0bc d\ne É", "x y " * 200, "w\u00a0w v u t s"):
        assert near_dedup.simhash(text) % 2**64 == plain_simhash(text)
    assert near_dedup.simhash(None) == 0


def test_groups_of_documents(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(9, long), (4, long + " end"), (6, "something else entirely here now"), (2, None), (8, ""), (6, long), (7, "Ünlike  a")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    got = sorted((r.doc_id, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect())
    assert got == [(2, 2), (4, 4), (6, 4), (6, 6), (7, 7), (8, 2), (9, 4)]
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_cut_buckets_lose_no_link(spark):
    codes = clustered_codes(np.random.default_rng(5), 500).view(np.int64).tolist()
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    answer = [sorted(map(tuple, near_dedup.code_groups(table, 4, size).collect())) for size in (50_000, 20)]
    assert answer[0] and answer[0] == answer[1]
