"""Links between items that share keys, without forming all pairs of a group.

A similarity join first gives every item some keys such that similar items
share at least one. A key may be shared by a large part of all items, for
example by a big group of near copies, so its items are never all paired.
First each is compared with one leader only. Most of a group of near copies
becomes one component that way, and only pairs from different components are
left to compare. No pair of similar items is missed: it either shares a
component already or is compared itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.components import connected_components, saved, saved_alone
from starweave.llm.words import shingle_set, signed


def rows_of(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` joined with the few ``wanted`` ones on a column that holds hashes.

    Most rows are dropped before the shuffle, by a broadcast list of the hash
    buckets that are wanted: 2^18 small numbers at most, whatever the input.
    """
    bucket = F.pmod(column, F.lit(1 << 18))
    buckets = wanted.select(bucket.alias("wanted_bucket")).distinct()
    return (rows.join(F.broadcast(buckets), bucket == F.col("wanted_bucket"), "left_semi")
            .join(wanted, column))


def bits_apart(a: Column, b: Column, words: int) -> Column:
    """In how many bits two bitmaps, arrays of ``words`` longs, differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(words)), F.lit(0))


def in_one_pass(keys: DataFrame) -> DataFrame:
    """``key, item, leader`` for the keys that several items share; the leader
    is the smallest of them. For keys that are costly to compute: they are
    computed and shuffled once, but all rows of a key go to one task."""
    of_key = Window.partitionBy("key")
    return (keys.select("key", "item", F.min("item").over(of_key).alias("leader"), F.max("item").over(of_key).alias("last"))
            .where("leader < last").select("key", "item", "leader").distinct())


def in_two_passes(keys: DataFrame) -> DataFrame:
    """As ``in_one_pass``, for keys that are cheap to read again: keys of very
    many items are reduced before the shuffle, and their join can be split."""
    leaders = (keys.groupBy("key").agg(F.min("item").alias("leader"), F.max("item").alias("last"))
               .where("leader < last").select("key", "leader"))
    return keys.join(leaders, "key").select("key", "item", "leader")


def linked_items(shared: DataFrame, describe: Callable[[DataFrame], DataFrame],
                 may_match: Callable[[Column, Column], Column],
                 similar: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Links ``a, b`` that connect all similar items (not every pair of them).

    ``shared`` has a row ``key, item, leader`` for every item of a key that
    several items share, from one of the functions above. ``describe`` gets the
    items that share a key (column ``item``) and returns one row for each,
    with a struct ``traits`` and whatever ``similar`` needs. ``may_match`` is a
    cheap necessary condition on two such structs. ``similar`` gets pairs
    ``a, b`` and the described items and returns the pairs that are similar.
    """
    shared = saved(shared, "shared-keys")
    described = saved(describe(shared.select("item").distinct()), "described")
    traits = described.select("item", "traits")

    leaders = traits.select(F.col("item").alias("leader"), F.col("traits").alias("leader_traits"))
    stars = (shared.where("item <> leader").select("leader", "item").distinct()
             .join(traits, "item").join(leaders, "leader")
             .where(may_match(F.col("leader_traits"), F.col("traits")))
             .select(F.col("leader").alias("a"), F.col("item").alias("b")))
    first = saved(similar(stars, described).select("a", "b"), "links")

    roots = connected_components(first)
    items = shared.join(roots, shared["item"] == roots["node"], "left").select(
        "key", "item", F.coalesce("root", "item").alias("root"))
    main = (items.groupBy("key", "root").agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"),
                                F.count("*").alias("roots"))
            .where("roots > 1").drop("roots"))
    open_items = saved(items.join(main, "key").join(traits, "item"), "open-keys")
    one, other = open_items.where("root <> main").alias("one"), open_items.alias("other")
    crossing = (one.join(other, (F.col("one.key") == F.col("other.key"))
                         & (F.col("one.root") != F.col("other.root"))
                         & ((F.col("other.root") == F.col("other.main"))
                            | (F.col("one.item") < F.col("other.item")))
                         & may_match(F.col("one.traits"), F.col("other.traits")))
                .select(F.least("one.item", "other.item").alias("a"),
                        F.greatest("one.item", "other.item").alias("b")).distinct())
    return first.union(saved(similar(crossing, described).select("a", "b"), "links"))


def first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``key, item, size, alone, indexed``: each set's first shingles, rare ones first.

    ``sets`` has ``item``, ``size`` and ``shingles``. Shingles are ordered by how
    many sets have them. Of two sets whose similarity is at least ``percent`` /
    100, one of the smaller set's ``indexed`` shingles is among the first of
    the larger one: the others cannot make up the overlap. ``alone`` counts the
    shingles that no other set has. They come first but link nothing.
    """
    shingles = sets.select("item", "size", F.explode("shingles").alias("key"))
    shared = shingles.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    size, alone = F.col("size"), F.col("size") - F.size("common")
    first = size - F.ceil(percent * size / 100) + 1
    indexed = size - F.ceil(2 * percent * size / (100 + percent)) + 1
    return (shingles.join(shared, "key").groupBy("item", "size")
            .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("common"))
            .where(first > alone)
            .select("item", "size", alone.alias("alone"), F.posexplode(F.slice("common", 1, (first - alone).cast("int"))))
            .select("col.key", "item", "size", "alone", (F.col("alone") + F.col("pos") < indexed).alias("indexed")))


def linked_sets(shared: DataFrame, items: DataFrame, texts: DataFrame, width: int, percent: int,
                may_match: Callable[[Column, Column], Column],
                similar: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Links ``a, b`` that connect all shingle sets whose Jaccard similarity is
    at least ``percent`` / 100 (not every pair of them).

    ``shared`` has ``key, item`` for keys such that similar sets share one.
    ``items`` has for each ``item`` a struct ``traits``, on two of which
    ``may_match`` is a necessary condition, and ``id`` and ``text_hash`` of a
    row of ``texts`` (``doc_id, text_hash, text``). ``similar`` gets pairs ``a,
    b`` and the sets (``item, size, shingles``) and keeps the similar pairs.

    A family of texts that differ a little more than allowed would give pairs
    with the square of its size. So the keys only tell which sets may have a
    partner at all. Among those, shingles are ordered by exact counts, which
    puts what a text has alone first, and sets that share a first shingle are
    compared with the most central one of them. Only pairs that this leaves
    in different components are compared themselves.
    """
    described = shared.select("key", "item").join(items.select("item", "traits"), "item")
    one, other = described.alias("one"), described.alias("other")
    partnered = saved(one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.item") != F.col("other.item"))
                               & may_match(F.col("one.traits"), F.col("other.traits")), "left_semi")
                      .select("item").distinct().join(items.select("item", "id", "text_hash"), "item"), "partnered")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(map(signed, found), pa.list_(pa.int64()))],
                names=["item", "size", "shingles"])

    sets = saved(rows_of(texts, partnered, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("id"))).select("item", "text")
                 .mapInArrow(cut, "item long, size long, shingles array<long>").dropDuplicates(["item"]), "shingle-sets")
    keys = saved(first_shingles(sets, percent), "first-shingles")
    near = 100 * F.least("size", "centre.size") >= percent * F.greatest("size", "centre.size")
    centres = keys.groupBy("key").agg(F.min(F.struct((F.col("alone") / F.col("size")).alias("share"), "item", "size")).alias("centre"))
    stars = (keys.join(centres, "key").where((F.col("item") != F.col("centre.item")) & near)
             .select(F.col("centre.item").alias("a"), F.col("item").alias("b")).distinct())
    links = saved(similar(stars, sets).select("a", "b"), "links")

    roots = connected_components(links)
    rooted = saved(keys.join(roots, keys["item"] == roots["node"], "left")
                   .select("key", "item", "size", "alone", "indexed", F.coalesce("root", "item").alias("root"))
                   .join(items.select("item", "traits"), "item"), "rooted-keys")
    small, large = rooted.where("indexed").alias("small"), rooted.alias("large")
    # Shingles that a set has alone are no overlap, which rules out most texts beside a large family.
    most = F.least(F.col("small.size") - F.col("small.alone"), F.col("large.size") - F.col("large.alone"))
    enough = (100 + percent) * most >= percent * (F.col("small.size") + F.col("large.size"))
    crossing = (small.join(large, (F.col("small.key") == F.col("large.key")) & (F.col("small.root") != F.col("large.root"))
                           & (F.struct("small.size", "small.item") < F.struct("large.size", "large.item"))
                           & enough & may_match(F.col("small.traits"), F.col("large.traits")))
                .select(F.col("small.item").alias("a"), F.col("large.item").alias("b")).distinct())
    return links.union(saved(similar(crossing, sets).select("a", "b"), "links"))


def document_groups(rows: DataFrame, items: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, component`` of documents
    whose sets are linked.

    ``rows`` has ``doc_id, text_hash, item, size`` for each document, the item
    being its set (null without words), ``items`` each item's ``smallest`` id.
    """
    roots = saved_alone(rows.sparkSession, "roots", lambda: connected_components(links))
    labelled = items.join(roots, items["item"] == roots["node"], "left").select(
        "item", "smallest", F.coalesce("root", "item").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = labelled.join(smallest, "root").select("item", "component_id", "root")
    return (rows.select("doc_id", "text_hash", "item", F.col("size").alias("n_shingles")).join(components, "item", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("item").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"),
                    F.coalesce("root", F.xxhash64("doc_id", "text_hash")).alias("component")))
