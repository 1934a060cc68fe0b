"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed hashes a window of words but ignores fixed positions in it, so a
window still matches when a word at an ignored position was replaced. Several
masks ignore different positions. Where a document's hash equals one of a
benchmark item, the two texts are laid over each other at that place and the
longest stretch that agrees, but for single replaced words, is measured.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.words import hash_words, shingles
from starweave.session import read_table

#: Words of a window that count (1) and that are ignored (0). The first two
#: together meet every leak of the least length and share; the others are for
#: items shorter than that, of several words and of one.
MASKS = ("110111", "11111", "11", "1")
#: A leak is at least so many words long (an item shorter than that, all of it)...
LEAST_WORDS = 13
#: ...of which so many percent agree.
LEAST_AGREEING = 80
#: Benchmark text is searched for in blocks of at most about this many characters.
BLOCK_CHARS = 32_000_000

_WORDS = re.compile(r"\w+").findall
_LEAKS = "array<struct<item_id:long,first_word:long,words:long,agreeing:long>>"


def plain_words(text: str | None) -> np.ndarray:
    """Word hashes without regard to case and punctuation."""
    return hash_words(_WORDS((text or "").lower()))


def masks_for(count: int) -> tuple[int, ...]:
    """Numbers of the masks that find an item of ``count`` words."""
    return (0, 1) if count >= LEAST_WORDS else (2,) if count > 1 else (3,)


def seed_hashes(words: np.ndarray, masks: Iterable[int]) -> Iterator[np.ndarray]:
    """For each of the numbered masks the hashes of all windows."""
    for number in masks:
        mask = MASKS[number]
        yield shingles(words, len(mask), [k for k, c in enumerate(mask) if c == "1"]) + np.uint64(number)


def longest_stretch(agree: np.ndarray) -> tuple[int, int, int]:
    """Start, length and agreeing words of the longest stretch of which the
    least share agrees: over it, the sums of gains and losses do not fall."""
    sums = np.concatenate([[0], np.cumsum(np.where(agree, 100 - LEAST_AGREEING, -LEAST_AGREEING))])
    highest_after = np.maximum.accumulate(sums[::-1])
    ends = len(agree) - np.searchsorted(highest_after, sums)
    lengths = ends - np.arange(len(sums))
    start = int(lengths.argmax())
    return start, int(lengths[start]), int(agree[start:ends[start]].sum())


class BenchmarkIndex:
    """Spaced-seed hashes of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item for item, _ in items]
        self.words = [plain_words(text) for _, text in items]
        hashes, owners, places = [], [], []
        self.masks: set[int] = set()
        for owner, words in enumerate(self.words):
            masks = masks_for(len(words))
            self.masks.update(masks)
            for found in seed_hashes(words, masks):
                hashes.append(found)
                owners.append(np.full(len(found), owner))
                places.append(np.arange(len(found)))
        self.hashes, self.owners, self.places = map(np.concatenate, (hashes, owners, places))
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners, self.places = self.hashes[order], self.owners[order], self.places[order]
        self.present = np.zeros(1 << 22, dtype=bool)  # a quick test that most windows fail
        self.present[self.hashes >> np.uint64(42)] = True

    def leaks(self, words: np.ndarray) -> list[dict]:
        """The longest leak of every item that the document's words contain."""
        tried, found = set(), {}
        for hashes in seed_hashes(words, self.masks):
            at = np.flatnonzero(self.present[hashes >> np.uint64(42)])
            first = np.searchsorted(self.hashes, hashes[at], "left")
            last = np.searchsorted(self.hashes, hashes[at], "right")
            for k in np.flatnonzero(first < last):
                for hit in range(first[k], last[k]):
                    tried.add((int(self.owners[hit]), int(at[k] - self.places[hit])))
        for owner, shift in tried:
            item = self.words[owner]
            start, end = max(shift, 0), min(shift + len(item), len(words))
            first, length, agreeing = longest_stretch(words[start:end] == item[start - shift:end - shift])
            if length >= min(LEAST_WORDS, len(item)) and length > found.get(owner, (0, 0))[1]:
                found[owner] = (start + first, length, agreeing)
        return [{"item_id": self.ids[owner], "first_word": first, "words": length, "agreeing": agreeing}
                for owner, (first, length, agreeing) in sorted(found.items())]


@lru_cache(maxsize=4)
def benchmark_index(block: Broadcast) -> BenchmarkIndex:
    """One index per block and worker process."""
    return BenchmarkIndex(block.value)


def leak_search(block: Broadcast):
    """A column function that lists the leaks of one block of benchmark items."""
    @F.pandas_udf(_LEAKS)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = benchmark_index(block)
        for batch in texts:
            yield pd.Series([index.leaks(plain_words(text)) for text in batch])

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with a column ``leaks`` (replacing one of that name).

    It lists ``item_id, first_word, words, agreeing`` for every benchmark item
    found in the text, or is empty. Null and empty texts hold no leak. A short
    item is found wherever all of it stands, so one that is a single common
    word is found in most texts. The benchmark is read in blocks of bounded size, one pass over
    the documents for each.
    """
    spark = documents.sparkSession
    columns = [c for c in documents.columns if c != "leaks"]
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    found = documents.select(F.struct(*columns).alias("row"), F.array().cast(_LEAKS).alias("leaks"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        search = leak_search(spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows]))
        found = found.select("row", F.concat("leaks", search("row.text")).alias("leaks"))
    return found.select("row.*", "leaks")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` that hold a passage of ``benchmark``, with what they
    hold, so that they can be kept out of training."""
    return (find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
            .where(F.size("leaks") > 0).select("doc_id", "leaks"))
