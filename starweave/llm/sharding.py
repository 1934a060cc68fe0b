"""Sharding of documents on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring; a document belongs to
the first point clockwise of its own hash. Shards have a fixed capacity, and
what a full shard cannot take continues clockwise to the next one with room.
Balance is then guaranteed, while adding a shard moves few documents.

Documents of one arc are interchangeable, so only their number per arc has to
be known to decide how many overflow. Those numbers, one per virtual node,
are the only thing the driver sees; the documents themselves are never
shuffled or sorted, however many share one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.session import read_table, work_dir

#: Points of the ring that each shard owns.
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions of all virtual nodes and the shard that owns each."""
    points = sorted((xxhash.xxh3_64_intdigest(f"shard {s} point {v}") >> 1, s)
                    for s in range(shards) for v in range(virtual_nodes))
    positions, owners = zip(*points)
    return np.array(positions, dtype=np.int64), np.array(owners, dtype=np.int64)


def assign_arcs(counts: dict[int, int], owners: np.ndarray, shards: int,
                slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Split every arc's documents among shards.

    Returns ``(arc, first, end, shard, slot)``: the arc's documents number
    ``first`` to ``end - 1`` go to ``shard``, the first of them to ``slot``.
    Documents claim their own shard first, arc by arc; the overflow then walks
    clockwise. With ``slack`` 0 capacities add up to the number of documents,
    so shard sizes differ by one at most.
    """
    total = sum(counts.values())
    low, more = divmod(total, shards)
    room = [max(low + (s < more), int((1 + slack) * total / shards)) for s in range(shards)]
    filled, plan, overflow = [0] * shards, [], []

    def place(arc: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken > 0:
            plan.append((arc, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + max(taken, 0)

    for arc in sorted(counts):
        if (first := place(arc, 0, counts[arc], int(owners[arc]))) < counts[arc]:
            overflow.append((arc, first))
    for arc, first in overflow:
        step = arc
        while first < counts[arc]:
            step = (step + 1) % len(owners)
            first = place(arc, first, counts[arc], int(owners[step]))
    return plan


def shard_documents(documents: DataFrame, shards: int = 16, slack: float = 0.0,
                    virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``slot`` the place in the
    shard, gapless from 0. Null texts have no bytes; null ids share one place
    on the ring; repeated rows each get their own slot.
    """
    spark = documents.sparkSession
    positions, owners = ring(shards, virtual_nodes)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each row's arc, and its number among the arc's rows so far."""
        task = TaskContext.get().partitionId()
        seen = np.zeros(len(positions), dtype=np.int64)
        for batch in batches:
            spots = batch.column("spot").to_numpy(zero_copy_only=False)
            arcs = np.searchsorted(positions, spots) % len(positions)
            order = np.argsort(arcs, kind="stable")
            counts = np.bincount(arcs, minlength=len(positions))
            starts = np.cumsum(counts) - counts
            numbers = np.empty(len(arcs), dtype=np.int64)
            numbers[order] = np.arange(len(arcs)) - starts[arcs[order]] + seen[arcs[order]]
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.full(len(arcs), task), pa.int64()),
                 pa.array(arcs, pa.int64()), pa.array(numbers, pa.int64())],
                names=["doc_id", "size", "text_crc32", "task", "arc", "number"])

    located = work_dir(spark, "ring", fresh=True)
    text = F.coalesce("text", F.lit(""))
    (documents
     .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
             F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
             F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 1).alias("spot"))
     .mapInArrow(locate, "doc_id long, size long, text_crc32 long, task long, arc long, number long")
     .write.parquet(located))
    rows = spark.read.parquet(located)

    per_task = rows.groupBy("arc", "task").agg(F.count("*").alias("rows"))
    offsets = per_task.select("arc", "task", (F.sum("rows").over(
        Window.partitionBy("arc").orderBy("task")) - F.col("rows")).alias("before"))
    counts = {r.arc: r.rows for r in per_task.groupBy("arc").agg(F.sum("rows").alias("rows")).collect()}
    # At most one row per virtual node and a few per shard that fills up.
    plan = spark.createDataFrame(assign_arcs(counts, owners, shards, slack),
                                 "arc long, first long, end long, shard int, slot0 long")
    place = F.col("before") + F.col("number")
    return (rows.join(offsets, ["arc", "task"])
            .join(F.broadcast(plan), "arc")
            .where((place >= F.col("first")) & (place < F.col("end")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("slot0") + place - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards whose row counts differ by one at most,
    for training jobs that read one shard per worker."""
    return (shard_documents(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
