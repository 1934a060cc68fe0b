"""Token counts of documents without producing token ids.

A text's count is its number of initial symbols (UTF-8 bytes) minus the merges
that byte-pair encoding makes. Merging pops the lowest-ranked adjacent pair
from a heap and joins two nodes of a linked list, so a piece of n bytes costs
O(n log n) however long it is.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.pretokens import PATTERN, SPECIAL, PieceCache, pieces
from starweave.session import read_table

#: Documents above this many tokens do not fit a short training window.
TOKEN_LIMIT = 1024


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    visible Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on, in byte order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging adjacent pairs, lowest rank first and
    leftmost first among equals, until no ranked pair is left."""
    n = len(symbols)
    symbols = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has merged since this pair was pushed
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = k = after[j]
        after[j] = n
        left -= 1
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return left


class TokenCounter:
    """Counts tokens of texts for one vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            merges = json.load(f)["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i
                      for i, m in enumerate(merges)}
        self.symbols = byte_symbols()
        self.split = regex.compile(PATTERN).findall
        self.words = PieceCache(self.merged)
        self.spaced = PieceCache(lambda piece: self.plain(" " + piece))

    def merged(self, word: str) -> int:
        symbols = self.symbols
        return count_merged([symbols[b] for b in word.encode()], self.ranks)

    def plain(self, text: str) -> int:
        return sum(map(self.words.__getitem__, self.split(text)))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        cut = pieces(text)
        if cut is None:
            parts = text.split(SPECIAL)
            return sum(map(self.plain, parts)) + len(parts) - 1
        return self.plain(cut[0]) + sum(map(self.spaced.__getitem__, cut[1:]))


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    """One counter per vocabulary and worker process."""
    return TokenCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    ``vocabulary`` is a byte-level BPE file of the tokenizers library, present
    on every machine (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``).
    A null text counts as empty, with no bytes and no tokens; repeated rows
    and null ids are kept as they come, and other columns are ignored.
    """
    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"],
                                                           "byte_bpe_50k.json"))
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return (documents
            .select("doc_id",
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all ``documents``, to plan mixtures and training budgets."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
