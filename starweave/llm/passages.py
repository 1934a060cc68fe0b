"""Passages that recur, exactly or nearly, in different documents.

For a hash function, every subsequence of a text has a smallest word-shingle
hash. A Cartesian tree over the hashes groups the text's many subsequences
into few compact windows that share one: all subsequences inside the window
around its smallest hash. Windows of different hash functions are joined where
they overlap by a passage, which gives the subsequences that share several
smallest hashes. Texts that have such a group in common are candidates. They
are verified on their texts, and the exact bounds are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.components import saved, saved_alone
from starweave.llm.linking import rows_of
from starweave.llm.words import distinct, hash_words, mix, shingles, signed, split_words
from starweave.session import read_table

#: Words of a shingle.
SHINGLE = 5
#: Passages have at least this many words...
MIN_WORDS = 50
#: ...and at least this share of their shingles recurs.
MIN_SHARED = 0.8
#: Hash functions. Two of them must agree on a passage.
HASHES = 4
#: Distinct texts of a task remembered, so that copies are cut into windows once.
_REMEMBERED = 1_000_000
#: Texts whose windows, about a hundred each, are returned at once.
_AT_ONCE = 1000


def compact_windows(hashes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(first, at, last)`` of every compact window that holds a subsequence
    of ``least`` hashes: the smallest hash of each subsequence from ``first``
    to ``last`` that includes ``at`` has the hash at ``at`` as its smallest.
    These are the nodes of the Cartesian tree, from its root down. Of equal
    hashes any may be the node; near the edge of a range that repeats itself
    the middle one is taken, which keeps the tree flat."""
    repeats = len(distinct(hashes)) < len(hashes)
    open_ranges = [(0, len(hashes) - 1)] if len(hashes) >= least else []
    while open_ranges:
        first, last = open_ranges.pop()
        at = first + int(hashes[first:last + 1].argmin())
        if repeats and at - first < least <= last - at:
            equal = np.flatnonzero(hashes[first:last + 1] == hashes[at])
            at = first + int(equal[len(equal) // 2])
        yield first, at, last
        if at - first >= least:
            open_ranges.append((first, at - 1))
        if last - at >= least:
            open_ranges.append((at + 1, last))


def text_shingles(text: str | None) -> np.ndarray:
    return shingles(hash_words(split_words(text or "")), SHINGLE)


def shared_passages(own: np.ndarray, other: np.ndarray, min_words: int = MIN_WORDS,
                    min_shared: float = MIN_SHARED) -> list[tuple[int, int]]:
    """Word ranges ``[start, end)`` of a text whose shingles ``own`` recur in
    ``other``: the longest runs that start and end with a recurring shingle
    and in which every gap leaves the share of recurring ones high enough."""
    known = np.zeros(len(own), dtype=bool)
    if len(other):
        ordered = np.sort(other)
        known = ordered[np.minimum(np.searchsorted(ordered, own), len(ordered) - 1)] == own
    found, least = [], min_words - SHINGLE + 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known.astype(np.int8), [0]])))
    start = end = hits = None
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if start is not None and hits + last - first >= min_shared * (last - start) and first - end <= 2 * SHINGLE:
            end, hits = last, hits + last - first
        else:
            if start is not None and end - start >= least:
                found.append((start, end + SHINGLE - 1))
            start, end, hits = first, last, last - first
    if start is not None and end - start >= least:
        found.append((start, end + SHINGLE - 1))
    return found


def surroundings(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Three short hashes for each place ``at`` of a text's shingles, each of two
    shingles around it. Every passage with the place in it holds one of the
    three pairs. Zero where the text ends before."""
    step = (MIN_WORDS - SHINGLE) // 3
    beyond = np.zeros(2 * step, dtype=np.uint64)
    padded = np.concatenate([beyond, found, beyond])
    before, left, right, after = (padded[at + k * step] for k in (0, 1, 3, 4))
    pairs = ((before, left), (left, right), (right, after))
    return np.stack([np.where((a != 0) & (b != 0), (mix(a + np.uint64(k)) ^ b) >> np.uint64(48), 0)
                     for k, (a, b) in enumerate(pairs)], axis=1).astype(np.int32)


def windows(texts: DataFrame) -> DataFrame:
    """``key, item, number, first, at, last, around`` for the compact windows of
    all texts: the smallest hash, the text, the hash function, the places, and
    the surroundings of the smallest hash."""
    least = MIN_WORDS - SHINGLE + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (all_rows.slice(at, _AT_ONCE) for all_rows in batches for at in range(0, all_rows.num_rows, _AT_ONCE)):
            keys, places, around = [np.empty(0, np.int64)], [np.empty((0, 5), np.int64)], [np.empty((0, 3), np.int32)]
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if text_id in seen:
                    continue
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen.add(text_id)
                found = text_shingles(text.as_py())
                if len(found) < least:
                    continue
                own = np.array([(text_id, number, *window) for number in range(HASHES)
                                for window in compact_windows(mix(found + np.uint64(number + 1)), least)])
                keys.append(signed(mix(found[own[:, 3]] + (own[:, 1] + 1).astype(np.uint64))))
                places.append(own)
                around.append(surroundings(found, own[:, 3]))
            near = np.concatenate(around)
            item, *rest = np.concatenate(places).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(item), *(pa.array(place, pa.int32()) for place in rest),
                 pa.ListArray.from_arrays(np.arange(0, near.size + 1, 3, dtype=np.int32), near.ravel())],
                names=["key", "item", "number", "first", "at", "last", "around"])

    return texts.select("item", "text").mapInArrow(
        cut, "key long, item long, number int, first int, at int, last int, around array<int>")


def shared_only(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` several items have, with the smallest of these
    as ``leader``. Keys are reduced before they are shuffled, and the join of
    a key with very many rows can be split."""
    leaders = rows.groupBy("key").agg(F.min("item").alias("leader"), F.max("item").alias("most")).where("leader < most")
    return rows.join(leaders.drop("most"), "key")


def shared_groups(shared: DataFrame) -> DataFrame:
    """``key, item, start, end, around`` for the subsequences of a text that have
    the smallest hashes of two functions in common, from an interval join of its
    ``shared`` windows. ``start`` to ``end`` are the words of the two shingles,
    ``around`` the surroundings of one of them.

    Windows are joined if both hold one subsequence of the least length, with
    both smallest hashes in it. Those lie in the same or in adjoining
    stretches of that length, which also parts the windows of a long text.
    """
    least = MIN_WORDS - SHINGLE + 1
    stretch = F.floor(F.col("at") / least)
    one = shared.withColumn("stretch", stretch).alias("one")
    other = shared.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).alias("other")
    low, high = F.least("one.at", "other.at"), F.greatest("one.at", "other.at")
    first, last = F.greatest("one.first", "other.first"), F.least("one.last", "other.last")
    return (one.join(other, (F.col("one.item") == F.col("other.item")) & (F.col("one.stretch") == F.col("other.stretch"))
                     & (F.col("one.number") < F.col("other.number")) & (high - low < least)
                     & (first <= low) & (high <= last) & (last - first + 1 >= least))
            .select(F.xxhash64("one.key", "other.key").alias("key"), "one.item", low.alias("start"),
                    (high + SHINGLE).alias("end"), "one.around"))


def verified(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """``item, start, end, other, last`` for the passages that the texts of the
    ``pairs`` ``a, b`` share; ``other`` (and ``last``) is a document with it."""
    @F.pandas_udf("array<struct<start:long,end:long,own:boolean>>")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        """Passages of ``b`` that ``a`` has (own) and of ``a`` that ``b`` has."""
        found, before = [], None
        for text, other in zip(a, map(text_shingles, b)):
            if text != before:  # the pairs of a leader come one after the other
                before, one = text, text_shingles(text)
            found.append([(start, end, own) for own, x, y in ((False, one, other), (True, other, one))
                          for start, end in shared_passages(x, y)])
        return pd.Series(found)

    return (pairs.join(described.toDF("b", "text_b", "doc_b"), "b").join(described.toDF("a", "text_a", "doc_a"), "a")
            .select("a", "b", "doc_a", "doc_b", F.explode(compare("text_a", "text_b")).alias("span"))
            .select(F.when(F.col("span.own"), F.col("b")).otherwise(F.col("a")).alias("item"), "span.start", "span.end",
                    F.when(F.col("span.own"), F.col("doc_a")).otherwise(F.col("doc_b")).alias("other"))
            .withColumn("last", F.col("other")))


def still_open(groups: DataFrame, spans: DataFrame) -> DataFrame:
    """The ``groups`` that lie in no verified passage of their text."""
    found = spans.select(F.col("item").alias("of"), F.col("start").alias("from"), F.col("end").alias("to"))
    return groups.join(found, (F.col("item") == F.col("of")) & (F.col("from") <= F.col("start"))
                       & (F.col("end") <= F.col("to")), "left_anti")


def shared_spans(texts: DataFrame) -> DataFrame:
    """``item, start, end, other, last`` for the passages that differing
    ``texts`` (``doc_id, item, text``) share.

    Each text is compared with the first text that has a group of its
    subsequences, so a passage in many texts gives as many pairs as texts. That
    text may lack the rest of the passage. Texts with a group that this leaves
    outside all verified passages are therefore compared with each other, if the
    group's surroundings agree too, since many texts may have a phrase in
    common: again with the first of them, then those still open among themselves.
    """
    shared = saved(shared_only(saved(windows(texts), "windows")), "shared-windows")
    groups = saved(shared_only(shared_groups(shared)), "shared-groups")
    described = saved(rows_of(texts, groups.select("item").distinct(), "item").groupBy("item").agg(
        F.first("text").alias("text"), F.min("doc_id").alias("doc_id")), "passage-texts")
    with_leader = lambda rows: rows.where("leader <> item").select(F.col("leader").alias("a"), F.col("item").alias("b"))
    compared = saved(with_leader(groups).distinct(), "passage-pairs")
    spans = saved(verified(compared, described), "passages")

    left_open = groups
    for all_pairs in (False, True):
        # Most groups lie in a verified passage, so those are dropped before the rest is spread out.
        left_open = saved(still_open(left_open, spans), "open-groups")
        around = (left_open.select("item", "key", F.posexplode("around")).where("col <> 0")
                  .select(F.xxhash64("key", "pos", "col").alias("key"), "item"))
        left = saved(shared_only(around), "open-surroundings")
        one, other = left.alias("one"), left.alias("other")
        pairs = with_leader(left) if not all_pairs else one.join(
            other, (F.col("one.key") == F.col("other.key")) & (F.col("one.item") < F.col("other.item"))).select(
            F.col("one.item").alias("a"), F.col("other.item").alias("b"))
        pairs = saved(pairs.distinct().join(compared, ["a", "b"], "left_anti"), "passage-pairs")
        compared = compared.union(pairs)
        spans = spans.union(saved(verified(pairs, described), "passages"))
    return spans


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, passages`` for the documents that share a passage with others.

    ``passages`` lists ``start`` and ``end`` (word numbers, the end excluded)
    and ``other_doc_id``, a document that has the passage too. A document equal
    to another is one passage. Texts that are null or shorter than a passage
    share nothing, and neither do passages within one text. Repeated rows are
    copies of each other. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("item"), "text").where("text is not null")
    spans = saved_alone(documents.sparkSession, "shared-passages", lambda: shared_spans(texts))
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long")
    copied = (texts.groupBy("item").agg(F.count("*").alias("n"), F.min("doc_id").alias("other"), F.max("doc_id").alias("last"))
              .where("n > 1").drop("n"))
    # Only the words of copied texts are counted.
    copies = (rows_of(texts.select("item", "text"), copied, "item").groupBy("item", "other", "last").agg(F.min(n_words).alias("end"))
              .where(F.col("end") >= MIN_WORDS)
              .select("item", F.lit(0).cast("long").alias("start"), "end", "other", "last"))
    passages = (spans.union(copies).groupBy("item", "start", "end")
                .agg(F.min("other").alias("other"), F.max("last").alias("last"))
                .groupBy("item").agg(F.sort_array(F.collect_list(F.struct("start", "end", "other", "last")))
                                     .alias("passages")))
    elsewhere = lambda p: F.when(p["other"].eqNullSafe(F.col("doc_id")), p["last"]).otherwise(p["other"])
    return texts.select("doc_id", "item").join(passages, "item").select("doc_id", F.transform(
        "passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"),
                                       elsewhere(p).alias("other_doc_id"))).alias("passages"))


def documents_with_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` that share a passage of 50 words or more with others."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
