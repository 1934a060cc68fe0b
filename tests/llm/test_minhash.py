"""Near duplicates by MinHash, on texts made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from starweave.llm import minhash, ngram_join

COLUMNS = "doc_id long, text string, item int, size string, key int, bits int"


def _words(rng: random.Random, count: int) -> list[str]:
    return [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randint(0, 99)}" for _ in range(count)]


def _edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 9)}"
    return " ".join(words)


def _groups_by_brute_force(texts: dict) -> dict:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if root[i] != root[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_equal_brute_force(spark):
    rng, texts = random.Random(5), {}
    originals = [_words(rng, n) for n in (40, 90, 90, 200)]
    for i in range(150):
        texts[i] = _edited(rng, originals[i % 4], rng.randint(0, 6))
    texts |= {200: None, 201: "", 202: " \n", 203: "Two words", 204: "two WORDS", 205: "two", 206: texts[0]}
    rows = [(i, text, 1, "x", 2, 3) for i, text in texts.items()]
    got = {r.doc_id: r for r in minhash.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {i: r.component_id for i, r in got.items()} == _groups_by_brute_force(texts)
    assert [got[i].n_shingles for i in (200, 201, 202, 203, 205)] == [0, 0, 0, 1, 1]


def test_odd_rows_and_empty_tables(spark):
    long_text = "very " * 300_000 + "long"
    rows = [(None, "a b c d e", 1, "x", 2, 3)] * 2 + [(1, "a b c d e", 1, "x", 2, 3), (2, long_text, 1, "x", 2, 3)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = minhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 1), (0, 1), (1, 1), (2, 2)]
    assert minhash.near_duplicates(docs.limit(0)).collect() == []


def test_packed_minima_estimate_similarity(spark):
    rng = np.random.default_rng(2)
    pool = rng.integers(1 << 63, size=3000, dtype=np.uint64)
    sets = [pool[:2000], pool[200:2200], pool[1000:3000]]
    bits = [minhash.packed_bits(minhash.minima(s)).ravel().tolist() for s in sets]
    row = (spark.createDataFrame([tuple(bits)], "a array<long>, b array<long>, c array<long>")
           .select(*[minhash.estimated_similarity(F.col(x), F.col(y)) for x, y in (("a", "a"), ("a", "b"), ("a", "c"))]).first())
    assert row[0] == 1 and abs(row[1] - 1800 / 2200) < 0.12 and abs(row[2] - 1000 / 3000) < 0.15


def test_same_groups_as_the_exact_join(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    exact = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, width=4, percent=80).collect()}
    assert {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()} == exact
