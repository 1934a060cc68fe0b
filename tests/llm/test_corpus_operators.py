"""Corpus operators on small made-up texts, against brute force and round trips."""

import os
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starweave.llm import (
    contamination, language_id, line_dedup, line_quality, ngram_join, packing, passages, sharding,
    token_counts, url_filter,
)
from starweave.llm.words import hash_words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ra", "ven", "do", "list", "p", "qu")]


def _text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def _rows(texts: dict) -> list[tuple]:
    return [(i, t, "en", "site", None) for i, t in texts.items()]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up odd rows: null, empty and blank texts, a null id, repeated rows, one very long word."""
    rows = _rows({1: None, 2: "", 3: " \n\t ", 4: "x" * 50_000, 5: _text(5), None: _text(6)})
    return spark.createDataFrame(rows + rows[-2:-1], COLUMNS)


OPERATORS = {
    "tokens": token_counts.count_tokens, "packing": packing.pack_documents,
    "sharding": sharding.shard_documents, "quality": line_quality.judge_documents,
    "lines": line_dedup.drop_repeated_lines, "join": ngram_join.similar_documents,
    "passages": passages.repeated_passages,
    "languages": lambda d: language_id.identify_languages(d, language_id.fit_language_model(d)),
    "leaks": lambda d: contamination.find_leaks(d, d.selectExpr("doc_id item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    clashing = odd.selectExpr("*", "1 as item", "2 as size", "'x' as key", "3 as quality")
    rows = OPERATORS[name](clashing).collect()
    if name == "passages":
        assert {r.doc_id for r in rows} == {5}
    elif name == "packing":
        assert sum(r.start == 0 for r in rows) == 7
    else:
        assert len(rows) == 7
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_token_counts_and_packed_ids_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = dict(enumerate([_text(i, 900) for i in range(12)] + [
        "it's  two\n\n lines \t", "a<|endoftext|> b", "½ Ⅳ 日本 語", " lead", "trail ", ""]))
    docs = spark.createDataFrame(_rows(texts), COLUMNS)
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()} == \
        {i: len(x) for i, x in ids.items()}

    pieces = packing.pack_documents(docs).collect()
    for i, expected in ids.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*expected, packing.END_ID]
    lengths = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths[p.sequence_id]
        lengths[p.sequence_id] += p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths.values())


def test_shards_are_balanced_and_gapless(spark):
    docs = spark.createDataFrame(_rows({i: "same" for i in range(500)}) + _rows({7: "same"}) * 300, COLUMNS)
    rows = sharding.shard_documents(docs, shards=7).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {114, 115} and sum(map(len, slots.values())) == 800
    assert rows[0].text_crc32 == zlib.crc32(b"same")


def test_url_rules_and_classifier(spark):
    urls = ["http://A.Example.org/es/1?q", "http://example.org/en/2", "http://x.com/de/3", "ftp://netcom/fr/", None,
            "no url", "http://cheap-casino-pills.example.net/en/7", "http://www.city-library.example.net/en/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, url_filter.labelled_urls(spark)).collect()}
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("a.example.org", "/es/1", "example.org/es/")
    assert [rows[i].rule for i in range(1, 6)] == ["org/", "com/de/", None, None, None]
    assert [rows[i].verdict for i in (0, 1, 2, 4, 5, 6, 7)] == \
        ["block", "allow", "block", "allow", "allow", "block", "allow"]


def test_quality_measures(spark):
    window = " ".join(WORDS[:9])
    docs = spark.createDataFrame(_rows({1: f"{window} #x\n{window}\n{window}", 2: _text(2)}), COLUMNS)
    rows = {r.doc_id: r.quality for r in line_quality.judge_documents(docs).collect()}
    assert (rows[1].n_words, rows[1].n_dup_lines, rows[1].n_symbols, rows[1].base_failed) == (28, 1, 1, True)
    assert rows[1].n_repeat_words == 27
    assert rows[2].kept and rows[2].word_chars == len(_text(2).replace(" ", ""))


def test_boilerplate_is_removed_but_copies_are_not(spark):
    menu = "home news contact imprint"
    texts = {i: f"{menu}\n{_text(i)}" for i in range(20)} | {i: _text(99) for i in range(20, 60)}
    rows = line_quality.judge_documents(spark.createDataFrame(_rows(texts), COLUMNS)).collect()
    assert all(r.quality.kept for r in rows)
    assert all(r.quality.text == texts[r.doc_id].removeprefix(menu + "\n") for r in rows)


def test_edit_distance_band():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(3, 10))) for _ in range(2))
        close = distance(a, b) <= 2
        assert line_dedup.within_edits(a, b, 2) == close
        assert not close or line_dedup.line_keys(a, 2) & line_dedup.line_keys(b, 2)


def test_repeated_lines_leave_their_first_document(spark):
    notice = "all rights reserved by the owners 2024"
    texts = {1: f"{_text(1)}\n{notice}", 2: f"{_text(2)}\n{notice[:-1]}5", 3: _text(3)}
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(_rows(texts), COLUMNS)).collect()}
    assert rows == {1: texts[1], 2: _text(2), 3: texts[3]}


def test_lines_repeated_in_copies_go(spark):
    body = [_text(i, 12) for i in range(5)]
    texts = {1: body[0], 2: "\n".join(body[1:4]), 3: "\n".join([*body[1:], body[0]])}
    docs = spark.createDataFrame(_rows(texts), COLUMNS)
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert rows == {**texts, 3: body[4]}
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, keep_copies=True).collect()}
    assert rows == {**texts, 3: "\n".join(body[1:])}


def test_short_lines_repeat_only_equal_ones(spark):
    texts = {1: f"{_text(1)}\nhome\n--", 2: f"{_text(2)}\nhome\nhose\n--"}
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(_rows(texts), COLUMNS)).collect()}
    assert rows == {1: texts[1], 2: f"{_text(2)}\nhose\n--"}


def test_ngram_join_equals_brute_force(spark):
    rng, texts = random.Random(4), {}
    for i in range(120):
        words = _text(i % 6, 120).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "new" + str(rng.randint(0, 3))
        texts[i] = " ".join(words)
    sets = {i: {tuple(w[k:k + 3]) for k in range(118)} for i, t in texts.items() for w in [t.split()]}
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in texts):
            break
    got = ngram_join.similar_documents(spark.createDataFrame(_rows(texts), COLUMNS)).collect()
    assert {r.doc_id: r.component_id for r in got} == root


def test_leaks_and_passages_with_a_replaced_word(spark):
    passage = _text(50, 60).split()
    changed = [*passage[:25], "other", *passage[26:]]
    docs = spark.createDataFrame(_rows({1: f"{_text(1)} {' '.join(changed)} {_text(2)}", 2: _text(3),
                                        3: f"{_text(4)} {' '.join(passage)}"}), COLUMNS)
    items = spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string")
    leaks = {r.doc_id: [(x.item_id, x.first_word, x.words) for x in r.leaks]
             for r in contamination.find_leaks(docs, items).collect()}
    assert leaks == {1: [(9, 80, 60)], 2: [], 3: [(9, 80, 60)]}
    assert {r.doc_id for r in passages.repeated_passages(docs).collect()} == {1, 3}


def test_passages_equal_brute_force(spark):
    """Texts made of passages that others quote whole, in part or not at all."""
    quotes = [_text(70 + i, 75) for i in range(4)]
    part = lambda quote, first, last: " ".join(quote.split()[first:last])
    texts = {1: f"{part(quotes[0], 0, 30)} {_text(1)} {part(quotes[1], 20, 55)}", 2: f"{_text(2)} {quotes[0]}",
             3: f"{quotes[0]} {_text(3)} {quotes[1]}", 4: f"{quotes[1]} {_text(4)}", 5: f"{part(quotes[2], 0, 40)} {_text(5)}",
             6: f"{_text(6)} {part(quotes[2], 5, 75)} {_text(7)}", 7: quotes[2], 8: quotes[3], 9: _text(8), 10: "the " * 5000}
    cut = {i: passages.text_shingles(t) for i, t in texts.items()}
    expected = {(i, span) for i in cut for j in cut if i != j for span in passages.shared_passages(cut[i], cut[j])}
    got = passages.repeated_passages(spark.createDataFrame(_rows(texts), COLUMNS)).collect()
    assert {(r.doc_id, (p.start, p.end)) for r in got for p in r.passages} == expected
    assert {i for i, _ in expected} == {2, 3, 4, 6, 7}


def test_hashing_words_keeps_no_memory():
    words = [b"made-up-%d" % n for n in range(100_000)]
    tracemalloc.start()
    try:
        hash_words(words)
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 100_000


def test_windows_of_repeated_words_stay_flat():
    hashes = np.full(200_000, 7, dtype=np.uint64)
    found = list(passages.compact_windows(hashes, 46))
    assert len(found) < 2 * len(hashes) / 46 and found[0][1] == len(hashes) // 2


def test_leaks_with_replaced_words_and_short_items_are_found(spark):
    counted = [(len(m), int(m, 2)) for m in contamination.MASKS[:2]]
    for length in range(13, 26):
        for replaced in combinations(range(length), length // 5):
            agree = (1 << length) - 1 - sum(1 << k for k in replaced)
            assert any(agree >> at & mask == mask for width, mask in counted for at in range(length - width + 1))
    items = {1: _text(60, 14), 2: _text(61, 24), 3: _text(62, 6), 4: _text(63, 3)}
    replaced = {1: [10], 2: [4, 9, 14, 19], 3: [2], 4: []}
    texts = {i: " ".join([_text(i, 30), *("new" if k in replaced[i] else w for k, w in enumerate(t.split())), _text(9, 30)])
             for i, t in items.items()}
    leaks = contamination.find_leaks(spark.createDataFrame(_rows(texts), COLUMNS),
                                     spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert all(r.doc_id in {x.item_id for x in r.leaks} for r in leaks.collect())


def test_long_notices_are_boilerplate_but_near_copies_are_not(spark):
    notice, menu = _text(70, 25), _text(71, 12)
    bodies = {i: "\n".join(_text(100 * i + k, 8) for k in range(5)) for i in range(20)}
    texts = {i: f"{notice}\n{menu}\n{body}" for i, body in bodies.items()}
    near = {i: f"{_text(98, 40)}\n{_text(99, 40)}\n{_text(i, 6)}" for i in range(20, 60)}
    rows = line_quality.judge_documents(spark.createDataFrame(_rows(texts | near), COLUMNS)).collect()
    assert {r.doc_id: r.quality.text for r in rows} == bodies | near
    assert all(r.quality.kept for r in rows)


def test_unwanted_words_in_the_path_alone(spark):
    urls = {"http://blog.example.com/online-casino/free-bonus": "block", "http://example.net/cheap-viagra-pills": "block",
            "http://garden.example.net/poker/jackpot-tips.html": "block",
            "http://blog.example.com/kitchen-garden/winter-bread": "allow",
            "http://example.net/city-museum-history": "allow", "http://garden.example.net/music/concert-report.html": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.filter_urls(pages, url_filter.labelled_urls(spark)).collect()
    assert {list(urls)[r.page_id]: r.verdict for r in rows} == urls


def test_one_of_each_group_of_copies_stays_whatever_its_id(spark):
    rows = [(None, _text(1)), (None, _text(2)), (None, _text(2)), (7, _text(3)), (7, _text(4)), (8, _text(4)), (None, _text(4))]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.near_copies(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(None, _text(1)), (None, _text(2)), (7, _text(3)), (7, _text(4))])


def test_copies_take_one_place_among_training_texts(spark):
    rows = spark.createDataFrame([(_text(i % 10), "en") for i in range(10)] + [(_text(i), "en") for i in range(5)] * 50,
                                 "text string, lang string")
    assert {r.text for r in language_id.different_texts(rows, 10)} == {_text(i) for i in range(10)}


def test_held_out_languages_and_pipeline(spark, data_root):
    tables = f"{data_root}/sf0.001"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = [r for r in language_id.document_languages(spark, tables).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.95 * len(held)
    packed = corpus_pipeline.run(spark, tables)
    assert 100 < packed.select("doc_id").distinct().count() < len(truth)
