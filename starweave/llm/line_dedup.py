"""Removal of lines that recur across documents, exactly or nearly.

Lines within a few edits of each other are found by segments: a line cut into
one segment more than the edits allowed keeps at least one segment unchanged.
Each line's segments are looked up among the substrings of lines of similar
length, at the few places where an unchanged segment can lie, and a banded
bit-parallel edit distance settles every candidate. Short lines are compared
by their hash alone. Of each class of equal or linked lines the first in the
corpus stays.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.components import connected_components, saved, saved_alone
from starweave.llm.linking import bits_apart, in_one_pass, linked_items, rows_of
from starweave.session import read_table

#: Lines within so many edits (characters inserted, deleted or replaced) are alike.
MAX_EDITS = 2
#: Two edits turn shorter lines into other words, so only equal ones are alike.
MIN_CHARS = 20
#: 64-bit words of a line's bitmap.
BITMAP_WORDS = 4
#: Distinct lines of a task remembered, so that frequent ones are looked up once.
_REMEMBERED = 1_000_000


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and end of ``parts`` nearly equal segments; longer ones come last."""
    short, longer = divmod(length, parts)
    ends, end = [], 0
    for i in range(parts):
        start, end = end, end + short + (i >= parts - longer)
        ends.append((start, end))
    return ends


def line_keys(line: str, max_edits: int) -> set[int]:
    """Hashes shared by any two lines within ``max_edits`` edits.

    For every length that a similar, not longer line can have, these are the
    substrings where one of its segments can lie unchanged: before a segment
    or behind it there is less room for edits than ``max_edits``.
    """
    n, keys = len(line), set()
    data = line.encode("utf-32-le", "replace")  # four bytes a character
    for length in range(max(n - max_edits, 0), n + 1):
        shift = n - length
        for i, (start, end) in enumerate(segments(length, max_edits + 1)):
            low = max(0, start - i, start + shift - (max_edits - i))
            high = min(n - (end - start), start + i, start + shift + (max_edits - i))
            for at in range(low, high + 1):
                keys.add(xxhash.xxh3_64_intdigest(data[4 * at:4 * (at + end - start)], seed=length * 8 + i) >> 1)
    return keys


def within_edits(a: str, b: str, max_edits: int) -> bool:
    """Whether the edit distance of ``a`` and ``b`` is at most ``max_edits``.

    Only the diagonals within ``max_edits`` of the main one are computed, one
    column at a time, as the bits of integers: ``up`` and ``down`` hold where
    the distance grows or falls from one row of the band to the next.
    """
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if abs(len(a) - len(b)) > max_edits:
        return False
    if not a or not b:
        return True
    width = 2 * max_edits + 1
    full, bottom = (1 << width) - 1, 1 << (width - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    up, down, distance = full & ~((1 << max_edits) - 1), 0, min(max_edits, len(a))
    for j, c in enumerate(b):
        shift = j - max_edits
        rows = where.get(c, 0)
        equal = (rows >> shift if shift >= 0 else rows << -shift) & full
        level = ((((equal & up) + up) ^ up) | equal | down) & full  # no cost along the diagonal
        right_up, right_down = (down | ~(level | up)) & full, level & up
        if j + max_edits < len(a):
            distance += not level & bottom
        else:
            row = 1 << (len(a) - 1 - shift)
            distance += bool(right_up & row) - bool(right_down & row)
        up, down = (right_down | ~((level >> 1) | right_up)) & full, (level >> 1) & right_up
    return distance <= max_edits


def bigram_maps(lines: pd.Series) -> pd.Series:
    """Parity bitmaps of the lines' character pairs. An edit changes at most
    four pairs, so similar lines have bitmaps that differ in few bits."""
    def one(line: str) -> np.ndarray:
        codes = np.frombuffer(line.encode("utf-32-le", "replace"), dtype=np.uint32)
        pairs = (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) * np.uint32(0x85EBCA6B)
        odd = np.bincount(pairs >> np.uint32(24), minlength=64 * BITMAP_WORDS) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pd.Series([one(line) for line in lines], dtype=object)


def similar_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Links ``a, b`` that connect all different lines within ``max_edits``.

    ``lines`` has columns ``item`` (a hash of the line) and ``line``.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, items = [], []
            for item, line in zip(*(c.to_pylist() for c in batch.columns)):
                if item not in seen:
                    if len(seen) >= _REMEMBERED:
                        seen.clear()
                    seen.add(item)
                    of_line = line_keys(line, max_edits)
                    found.extend(of_line)
                    items.extend([item] * len(of_line))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(items, pa.int64())],
                                             names=["key", "item"])

    bigram_map = F.pandas_udf(bigram_maps, "array<long>")

    def describe(wanted: DataFrame) -> DataFrame:
        return (rows_of(lines.select("item", "line"), saved(wanted, "wanted"), "item").dropDuplicates(["item"])
                .select("item", "line", F.struct(F.length("line").alias("chars"),
                                                 bigram_map("line").alias("bitmap")).alias("traits")))

    def may_match(a: Column, b: Column) -> Column:
        return ((F.abs(a["chars"] - b["chars"]) <= max_edits)
                & (bits_apart(a["bitmap"], b["bitmap"], BITMAP_WORDS) <= 4 * max_edits))

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_edits(x, y, max_edits) for x, y in zip(a, b)], dtype=bool)

    def similar(pairs: DataFrame, described: DataFrame) -> DataFrame:
        texts = described.select("item", "line")
        return (pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
                .where(close("line_a", "line_b")))

    return linked_items(in_one_pass(lines.select("item", "line").mapInArrow(keys, "key long, item long")),
                        describe, may_match, similar)


def drop_repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS,
                        min_chars: int = MIN_CHARS, keep_copies: bool = False) -> DataFrame:
    """``documents`` without lines that occurred before, with a column
    ``repeated_lines`` (replacing one of that name).

    A line repeats another if both are equal or linked by lines within
    ``max_edits`` edits; the one in the document with the smallest id stays.
    Lines under ``min_chars`` characters repeat only equal ones, and lines
    without a letter or digit always stay. ``repeated_lines`` lists ``number``
    (from 0) and ``first_doc_id`` of the lines taken out.

    With ``keep_copies``, a document most of whose text first appeared in one
    other document loses only what that one lost. Copies then stay as similar
    as they were, for a comparison of whole documents to find them; the lines
    of those it leaves need another run.

    Null texts stay null. Repeated rows count as one document, and so do equal
    texts without id. Other columns are kept.
    """
    columns = [c for c in documents.columns if c != "repeated_lines"]
    rows = documents.select(F.struct(*columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    exploded = (rows.select(F.col("row.doc_id").alias("doc_id"), "text_hash",
                            F.posexplode(F.split("row.text", "\n")).alias("number", "line"))
                .where(F.col("line").rlike(r"[\p{L}\p{N}]"))
                .withColumn("item", F.xxhash64("line")))
    spark = documents.sparkSession
    roots = saved_alone(spark, "line-classes", lambda: connected_components(
        similar_lines(exploded.where(F.length("line") >= min_chars), max_edits)))

    def removed_lines() -> DataFrame:
        in_document = Window.partitionBy("document", "class")
        lines = saved(exploded.select("doc_id", "text_hash", "number", F.length("line").alias("chars"), "item")
                      .join(roots, F.col("item") == F.col("node"), "left")
                      .select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash").alias("document"),
                              "number", "chars", F.coalesce("root", "item").alias("class"))
                      .withColumn("again", F.col("number") > F.min("number").over(in_document)), "lines")
        first = (lines.groupBy("class").agg(F.min("document").alias("first"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
        repeated, before = lines.join(first, "class"), F.col("document")
        if keep_copies:
            chars = lines.groupBy("document").agg(F.sum("chars").alias("all_chars"))
            copies = (repeated.where("first <> document").groupBy("document", "first").agg(F.sum("chars").alias("chars"))
                      .groupBy("document").agg(F.max_by("first", F.struct("chars", "first")).alias("original"),
                                               F.max("chars").alias("chars"))
                      .join(chars, "document").where("2 * chars > all_chars").select("document", "original"))
            repeated = repeated.join(copies, "document", "left")
            before = F.coalesce("original", "document")
        return (repeated.where(F.col("again") | (F.col("first") < before))
                .groupBy("document").agg(F.sort_array(F.collect_set(F.struct(
                    "number", F.col("first.doc_id").alias("first_doc_id")))).alias("repeated")))

    removed = saved_alone(spark, "removed-lines", removed_lines)
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("numbers", i))
    return (rows.join(removed, F.col("row.doc_id").eqNullSafe(F.col("document.doc_id"))
                      & (rows["text_hash"] == F.col("document.text_hash")), "left")
            .withColumn("numbers", F.col("repeated.number"))
            .select(F.col("row").withField("text", F.when(F.col("numbers").isNull(), F.col("row.text"))
                                           .otherwise(F.array_join(kept, "\n"))).alias("row"),
                    F.coalesce("repeated", F.array().cast("array<struct<number:int,first_doc_id:long>>"))
                    .alias("repeated_lines"))
            .select("row.*", "repeated_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with the lines taken out that earlier ones have."""
    return (drop_repeated_lines(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "text", "repeated_lines"))
