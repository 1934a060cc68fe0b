"""The corpus pipeline on odd rows, all texts made up for the tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starweave.llm import contamination, packing


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lnrst')}{rng.randint(0, 99)}"
                    for _ in range(words))


def test_stages_keep_odd_rows_and_clashing_columns(spark, scratch):
    rows = [(1, _text(1)), (2, _text(2)), (3, _text(2)), (4, None), (5, ""), (None, _text(6)), (7, _text(7)), (7, _text(7))]
    docs = spark.createDataFrame([(i, t, "en", "site", None, "a", 1, "b", 2, "c") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, text_hash string, "
                                 "quality int, repeated_lines string, first_id int, leaks string")
    items = spark.createDataFrame([(1, _text(1)), (2, None)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    for table, expected in ((docs, {(2, _text(2)), (None, _text(6)), (7, _text(7))}), (docs.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, scratch)
            assert table.columns == docs.columns
        found = table.collect()
        assert {(r.doc_id, r.text) for r in found} == expected and len(found) == len(expected)
        assert all(r[5:] == ("a", 1, "b", 2, "c") for r in found)


def test_very_long_runs_of_one_character_are_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encoder = packing.encoder(f"{folder}/byte_bpe_50k.tiktoken")
    for text in (" " * 2_000_000, "\n" * 2_000_000 + "end", "a" * 2_000_000):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.encode(text)) == 4 * len(ids)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_benchmark_of_a_few_very_large_items(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 100)
    items = spark.createDataFrame([(1, _text(1)), (2, _text(2))], "item_id long, text string")
    docs = spark.createDataFrame([(1, _text(1)), (2, _text(3))], "doc_id long, text string")
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in contamination.find_leaks(docs, items).collect()} == {1: [1], 2: []}
