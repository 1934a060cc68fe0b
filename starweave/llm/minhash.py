"""Near-duplicate documents by b-bit MinHash.

Each hash function's minimum over a document's word shingles equals that of
another document with a probability that is their Jaccard similarity. Minima
are combined to bands; documents that share a band are candidates. Of the
minima themselves only the lowest bits are kept, packed into a few integers.
Counting their equal bits estimates a candidate's similarity, corrected for
bits that are equal by chance, and sorts out most false candidates. The rest
are compared by their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.components import saved, saved_alone
from starweave.llm.linking import document_groups, in_two_passes, linked_sets
from starweave.llm.words import mix, shingle_set, signed
from starweave.session import read_table

#: Words of a shingle, and the least similarity of linked documents in percent.
WIDTH, PERCENT = 4, 80
#: Hash functions, and how many of them make a band. Documents of 80 %
#: similarity share no band with a probability of two in a billion.
HASHES, BAND = 256, 5
#: Bits kept of every minimum.
BITS = 2
#: Estimates may lie so many standard deviations below the least similarity.
DEVIATIONS = 6
_FACTORS = np.random.default_rng(1).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles hashed at once, which bounds memory for very long texts.
_CHUNK = 2048


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(found), _CHUNK):
        np.minimum(least, (found[at:at + _CHUNK, None] * _FACTORS).min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of minima, different for different bands."""
    bands = least[:len(least) // BAND * BAND].reshape(-1, BAND)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(BAND):
        keys = mix(keys + bands[:, k])
    return keys


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of the (mixed) minima: one row of integers for each bit."""
    mixed = mix(least) >> np.uint64(40)
    planes = [(mixed >> np.uint64(bit) & np.uint64(1)).astype(np.uint8) for bit in range(BITS)]
    return np.packbits(planes, axis=1).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets by the minima whose kept bits are all equal,
    less those that are so by chance."""
    words = HASHES // 64
    unequal = F.lit(0)
    for word in range(words):
        differ = a[word].bitwiseXOR(b[word])
        for at in range(word + words, BITS * words, words):
            differ = differ.bitwiseOR(a[at].bitwiseXOR(b[at]))
        unequal += F.bit_count(differ)
    chance = 0.5 ** BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, component`` for every row
    of ``documents``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` / 100; ``component_id`` is
    the smallest id that links lead to. Texts that are null or have no word are
    linked with nothing. Repeated rows and copies belong together; rows without
    id are linked like others but give no component its id (null if none has
    one). ``component`` tells components apart and is never null. Other columns
    are ignored. Sets are told apart by 64-bit hashes.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, sizes, bands, bits = [], [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), width)
                least = minima(found)
                items.append(xxhash.xxh3_64_intdigest(found.tobytes()) >> 1 if len(found) else None)
                sizes.append(len(found))
                bands.append(signed(band_keys(least)))
                bits.append(packed_bits(least).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(items, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "item", "size", "bands", "bits"])

    rows = saved(texts.mapInArrow(sign, "doc_id long, text_hash long, item long, size long, bands array<long>, "
                                        "bits array<long>"), "signatures")
    items = saved(rows.where("item is not null").groupBy("item").agg(
        F.min(F.struct("doc_id", "text_hash", "size", "bits", "bands")).alias("one"),
        F.min("doc_id").alias("smallest")), "signed-items")

    # The estimate of a pair just similar enough, less what chance may take off it.
    least, chance = percent / 100, 0.5 ** BITS
    equal = least + (1 - least) * chance
    least -= DEVIATIONS * sqrt(equal * (1 - equal) / HASHES) / (1 - chance)

    def may_match(a: Column, b: Column) -> Column:
        return ((100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"]))
                & (estimated_similarity(a["bits"], b["bits"]) >= least))

    def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("of_a", "of_b"))
        return (pairs.join(sets.toDF("b", "size_b", "of_b"), "b").join(sets.toDF("a", "size_a", "of_a"), "a")
                .where((100 + percent) * common >= percent * (F.col("size_a") + F.col("size_b"))))

    described = items.select("item", F.struct("one.size", "one.bits").alias("traits"),
                             F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("text_hash"))
    links = saved_alone(documents.sparkSession, "links", lambda: linked_sets(
        in_two_passes(items.select(F.explode("one.bands").alias("key"), "item")), described, texts, width, percent,
        may_match, similar))
    return document_groups(rows, items, links)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``, and the one of each to keep."""
    return (near_duplicates(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))
