"""Jaccard self-join of documents on word n-grams by vertical partitioning.

All n-grams get one global order, rare ones first. A document's first n-grams
in that order tell which others it can be similar to. The order is then cut
into fragments; each fragment counts the overlap of a candidate pair on its
own, and the partial counts are summed per pair. No task ever needs two whole
documents, and long documents are spread over fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.components import saved, saved_alone
from starweave.llm.linking import bits_apart, document_groups, in_one_pass, linked_sets
from starweave.llm.words import shingle_set, signed
from starweave.session import read_table

#: N-grams are counted in so many hash buckets to order them by rarity.
ORDER_BUCKETS = 1 << 18
#: Pieces that the global order is cut into.
FRAGMENTS = 4
#: 64-bit words of the bitmap that bounds how much two sets differ, and of its
#: short form, which travels with every key.
BITMAP_WORDS, SHORT_WORDS = 32, 8
#: Distinct sets of a task remembered, to tell copies.
_REMEMBERED = 1_000_000


def ngram_order(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of every hash bucket in the global order and its fragment.

    Buckets are ordered by how many n-grams of all documents fall into them,
    and fragments hold about equally many n-grams. The size of this table is
    fixed, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ORDER_BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(totals, shingle_set(text.as_py(), width) % np.uint64(ORDER_BUCKETS), 1)
        buckets = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(totals[buckets])],
                                         names=["bucket", "ngrams"])

    totals = np.zeros(ORDER_BUCKETS, dtype=np.int64)
    rows = (documents.select("text").mapInArrow(count, "bucket int, ngrams long")
            .groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow())  # ORDER_BUCKETS rows at most
    totals[rows["bucket"].to_numpy()] = rows["ngrams"].to_numpy()
    order = np.argsort(totals, kind="stable")
    place = np.empty(ORDER_BUCKETS, dtype=np.uint32)
    place[order] = np.arange(ORDER_BUCKETS, dtype=np.uint32)
    passed = np.cumsum(totals[order])
    fragment = np.empty(ORDER_BUCKETS, dtype=np.uint8)
    fragment[order] = np.minimum(FRAGMENTS * (passed - totals[order]) // max(passed[-1], 1), FRAGMENTS - 1)
    return place, fragment


def bitmap(found: np.ndarray) -> np.ndarray:
    """Parity bitmap of a set: two sets differ in at least as many elements as
    their bitmaps in bits."""
    odd = np.bincount(found >> np.uint64(64 - 11), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similar_documents(documents: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, component`` for every row
    of ``documents``.

    Two documents are linked if the Jaccard similarity of their n-gram sets is
    at least ``percent`` / 100; ``component_id`` is the smallest id that links
    lead to. Texts that are null or have no word are linked with nothing.
    Repeated rows and copies belong together; rows without id are linked like
    others but give no component its id (null if none has one). ``component``
    is a hash that tells components apart and is never null. Other columns are
    ignored. Sets are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    place, fragment = ngram_order(documents, width)
    order = spark.sparkContext.broadcast((place, fragment))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, seen = order.value[0], set()
        for batch in batches:
            items, sizes, firsts, maps = [], [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), width)
                # Similar sets share one of these: the others cannot make up the overlap.
                n_first = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                ranks = place[found % np.uint64(ORDER_BUCKETS)]
                item = xxhash.xxh3_64_intdigest(found.tobytes()) >> 1 if len(found) else None
                # Copies within a task give their n-grams once.
                firsts.append(None if item in seen else signed(found[np.lexsort((found, ranks))[:n_first]]))
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen.add(item)
                items.append(item)
                sizes.append(len(found))
                maps.append(bitmap(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(items, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(maps, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "item", "size", "firsts", "bitmap"])

    rows = saved(texts.mapInArrow(describe, "doc_id long, text_hash long, item long, size long, "
                                            "firsts array<long>, bitmap array<long>"), "ngram-sets")
    items = saved(rows.where("item is not null").groupBy("item").agg(
        F.min(F.struct("doc_id", "text_hash", "size", "bitmap")).alias("one"),
        F.min("doc_id").alias("smallest")), "ngram-items")

    # A bitmap folded onto itself is the parity bitmap of wider buckets.
    short = F.array(*[F.expr(" ^ ".join(f"one.bitmap[{i}]" for i in range(word, BITMAP_WORDS, SHORT_WORDS)))
                      for word in range(SHORT_WORDS)])

    described = items.select("item", F.struct("one.size", short.alias("bitmap")).alias("traits"),
                             F.struct("one.size", "one.bitmap").alias("set"),
                             F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("text_hash"))

    def may_match(a: Column, b: Column, words: int = SHORT_WORDS) -> Column:
        differ = bits_apart(a["bitmap"], b["bitmap"], words)
        return ((100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"]))
                & ((100 + percent) * differ <= (100 - percent) * (a["size"] + b["size"])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-grams of each set by fragment."""
        fragment = order.value[1]
        for batch in batches:
            items, numbers, parts = [], [], []
            for item, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = found.values.to_numpy()
                where = fragment[found.view(np.uint64) % np.uint64(ORDER_BUCKETS)]
                for f in np.unique(where).tolist():
                    items.append(item)
                    numbers.append(f)
                    parts.append(found[where == f])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int64()), pa.array(numbers, pa.int32()),
                 pa.array(parts, pa.list_(pa.int64()))], names=["item", "fragment", "ngrams"])

    def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        of_item = described.select("item", "set")
        pairs = saved(pairs.join(of_item.toDF("a", "set_a"), "a").join(of_item.toDF("b", "set_b"), "b")
                      .where(may_match(F.col("set_a"), F.col("set_b"), BITMAP_WORDS))
                      .select("a", "b", F.col("set_a.size").alias("size_a"), F.col("set_b.size").alias("size_b")),
                      "candidates")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
        parts = saved(sets.select("item", "shingles").join(wanted, "item", "left_semi")
                      .mapInArrow(cut, "item long, fragment int, ngrams array<long>"), "fragments")
        return (pairs
                .join(parts.toDF("b", "fragment", "of_b"), "b")
                .join(parts.toDF("a", "fragment", "of_a"), ["a", "fragment"])
                .groupBy("a", "b", "size_a", "size_b")
                .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("common"))
                .where((100 + percent) * F.col("common") >= percent * (F.col("size_a") + F.col("size_b"))))

    links = saved_alone(documents.sparkSession, "links", lambda: linked_sets(
        in_one_pass(rows.select(F.explode("firsts").alias("key"), "item")), described, texts, width, percent,
        may_match, similar))
    return document_groups(rows, items, links)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all ``documents``: three-word n-grams with a
    Jaccard similarity of 0.9 or more."""
    return (similar_documents(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_shingles", "component_id"))
