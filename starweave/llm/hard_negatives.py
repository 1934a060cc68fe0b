"""Hard negatives for contrastive training, by exact integer scores.

Scores are inner products of integer vectors. Matrix products in float32 are
fast, but exact only below 2^24, so the vectors are multiplied modulo several
primes that keep every product below that. The exact signed scores follow from
the remainders (Chinese remainder theorem). Anchors are taken in blocks of
bounded size; each block is scored against all vectors where these lie, and
only the few best of every task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.components import saved
from starweave.llm.vectors import of_common_length

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Positives of an anchor, and negatives for each of them.
POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most so many percent of the positive.
LOWEST, HIGHEST = 30, 90
#: Anchors that are scored in one pass over the vectors (about).
ANCHORS_PER_PASS = 8192
#: Scores stay below the square of this norm, which a product of a few primes holds.
MAX_NORM = 2.0 ** 29
#: Rows and columns of the score tiles, and components multiplied at once.
_ROWS, _ANCHORS, _DEPTH = 512, 1024, 1024
_NONE = np.iinfo(np.int64).min


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, isqrt(n) + 1))


class ResidueProduct:
    """Exact products of integer matrices whose results are at most ``bound``."""

    def __init__(self, dim: int, bound: int):
        largest = isqrt(((1 << 24) - (1 << 13)) // max(min(dim, _DEPTH), 1))  # of a remainder
        self.primes, self.range = [], 1
        candidate = 2 * largest + 1
        while self.range <= 2 * bound:
            if _is_prime(candidate):
                self.primes.append(candidate)
                self.range *= candidate
            candidate -= 2

    @staticmethod
    def centred(values: np.ndarray, prime: int) -> np.ndarray:
        """Remainders from ``-prime / 2`` to ``prime / 2``."""
        return values - prime * np.rint(values / values.dtype.type(prime))

    def residues(self, matrix: np.ndarray) -> list[np.ndarray]:
        matrix = matrix.astype(np.float64)
        return [self.centred(matrix, p).astype(np.float32) for p in self.primes]

    def multiply(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """``a @ b.T`` as 64-bit integers, from the residues of both."""
        result, unit, digits = np.zeros((len(a[0]), len(b[0])), dtype=np.int64), 1, []
        for k, prime in enumerate(self.primes):
            rest = 0
            for at in range(0, a[k].shape[1], _DEPTH):
                part = a[k][:, at:at + _DEPTH] @ b[k][:, at:at + _DEPTH].T
                # Twice: rounding may put the first remainder just outside its range.
                rest = self.centred(self.centred(rest + self.centred(part, prime), prime), prime)
            for digit, other in zip(digits, self.primes):  # mixed-radix digits of the score
                inverse = pow(other, -1, prime)
                inverse -= prime * (2 * inverse > prime)
                rest = self.centred(self.centred(rest - digit, prime) * np.float32(inverse), prime)
            digits.append(rest)
            result += unit * rest.astype(np.int64)
            unit *= prime
        return result


class Best:
    """The ``count`` highest scores of every slot; of equal ones those of the smaller ids."""

    def __init__(self, slots: int, count: int):
        self.scores = np.full((slots, count), _NONE)
        self.ids = np.full((slots, count), np.iinfo(np.int64).max)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        worst = self.scores[slots, -1]
        better = (scores > worst) | ((scores == worst) & (ids < self.ids[slots, -1]))
        if not better.any():
            return
        slots, scores, ids = slots[better], scores[better], ids[better]
        count, touched = self.scores.shape[1], np.unique(slots)
        slots = np.concatenate([slots, np.repeat(touched, count)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~scores, slots))  # ~ reverses the order of integers
        first = np.searchsorted(slots[order], touched)
        order = order[first[:, None] + np.arange(count)]
        self.scores[touched], self.ids[touched] = scores[order], ids[order]


def _int_blocks(vectors: DataFrame, dim: int, scale: float) -> DataFrame:
    """``ids, labels, vectors, norm``: the vectors as matrices of integers, in
    binary columns, with the largest norm of each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.floor(scale * batch.column(2).flatten().to_numpy(zero_copy_only=False)
                              .astype(np.float64).reshape(-1, dim))
            norms = np.linalg.norm(matrix, axis=1)
            fits = norms < MAX_NORM
            if fits.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([values[fits].astype(kind).tobytes()]) for values, kind in
                     ((batch.column(0).to_numpy(), "<i8"), (batch.column(1).to_numpy(), "<i8"), (matrix, "<i4"))]
                    + [pa.array([norms[fits].max()])], names=["ids", "labels", "vectors", "norm"])

    return vectors.mapInArrow(pack, "ids binary, labels binary, vectors binary, norm double")


def _matrices(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, labels, vectors in zip(*(c.to_pylist() for c in batch.columns[:3])):
            yield (np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"),
                   np.frombuffer(vectors, "<i4").reshape(-1, dim))


def _tiles(count: int, size: int) -> Iterator[slice]:
    return (slice(at, min(at + size, count)) for at in range(0, count, size))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; other
    columns are ignored. The positives of an anchor are the other vectors of
    its label with the highest scores; the negatives of each are the highest
    scores of other labels between ``LOWEST`` and ``HIGHEST`` percent of the
    positive's. Equal scores come by id. Anchors without positives, and
    positives without negatives, give no row.

    Rows take no part if the id, label or vector is null, if a component is
    null or not finite, if the vector has not the most frequent length, or if
    its scaled norm is 2^29 or more, so that scores could pass 64 bits. Rows that
    repeat an id are candidates each, but one anchor.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          "embedding", is_anchor.alias("anchor")).where("id is not null and label is not null").where(finite)
    rows, dim = of_common_length(rows, "embedding")
    blocks = saved(_int_blocks(rows.select("id", "label", "embedding"), dim, SCALE), "vector-blocks")
    product = ResidueProduct(dim, int((blocks.agg(F.max("norm")).first()[0] or 0) ** 2) + 1)
    anchors = saved(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("one"))
                    .select("id", "one.*"), "anchors")
    passes = -(-anchors.count() // anchors_per_pass)
    found = spark.createDataFrame([], "anchor_id long, positive_id long, positive_score long, negative_id long, "
                                      "negative_score long")
    for number in range(passes):
        block = _int_blocks(anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number), dim, SCALE)
        found = found.union(_negatives_of_block(blocks, list(_matrices(block.toArrow().to_batches(), dim)), product, dim))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _negatives_of_block(blocks: DataFrame, anchors: list, product: ResidueProduct, dim: int) -> DataFrame:
    """The best negatives that every task finds for one block of anchors."""
    spark = blocks.sparkSession
    if not anchors:
        return spark.createDataFrame([], "a long, p long, ps long, n long, ns long")
    ids, labels, matrix = (np.concatenate(parts) for parts in zip(*anchors))
    order = np.argsort(labels, kind="stable")
    shared = spark.sparkContext.broadcast((ids[order], labels[order], matrix[order]))

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix = shared.value
        own, best = product.residues(matrix), Best(len(ids), POSITIVES)
        for row_ids, row_labels, rows in _matrices(batches, dim):
            for label in np.unique(row_labels):
                first, last = np.searchsorted(labels, [label, label + 1])
                same = np.flatnonzero(row_labels == label)
                for tile in _tiles(len(same) if first < last else 0, _ROWS):
                    of_rows = product.residues(rows[same[tile]])
                    for part in _tiles(last - first, _ANCHORS):
                        at = slice(first + part.start, first + part.stop)
                        scores = product.multiply([r[at] for r in own], of_rows)
                        near = (scores >= best.scores[at, -1:]) & (ids[at, None] != row_ids[same[tile]])
                        a, r = np.nonzero(near)
                        best.offer(a + at.start, scores[a, r], row_ids[same[tile]][r])
        a, k = np.nonzero(best.scores != _NONE)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, best.ids[a, k], best.scores[a, k])],
                                         names=["anchor", "id", "score"])

    by_score = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = (blocks.mapInArrow(positives, "anchor long, id long, score long")
              .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= POSITIVES)
              .toArrow())  # POSITIVES rows for each anchor of the block at most
    of_anchors = spark.sparkContext.broadcast(tuple(chosen[c].to_numpy() for c in ("anchor", "place", "id", "score")))

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix = shared.value
        anchor, place, positive_ids, positive_scores = of_anchors.value
        low, high = np.ones((2, POSITIVES, len(ids)), dtype=np.int64)
        high -= 1  # an empty range where there is no positive
        low[place - 1, anchor] = -(-LOWEST * positive_scores // 100)
        high[place - 1, anchor] = HIGHEST * positive_scores // 100
        own, best = product.residues(matrix), [Best(len(ids), NEGATIVES) for _ in range(POSITIVES)]
        for row_ids, row_labels, rows in _matrices(batches, dim):
            for tile in _tiles(len(rows), _ROWS):
                of_rows = product.residues(rows[tile])
                for at in _tiles(len(ids), _ANCHORS):
                    scores = product.multiply([r[at] for r in own], of_rows)
                    scores[labels[at, None] == row_labels[tile]] = _NONE
                    for k in range(POSITIVES):
                        least = np.maximum(low[k, at], best[k].scores[at, -1])
                        a, r = np.nonzero((scores >= least[:, None]) & (scores <= high[k, at, None]))
                        best[k].offer(a + at.start, scores[a, r], row_ids[tile][r])
        scores, found = (np.stack([getattr(b, of) for b in best])[place - 1, anchor] for of in ("scores", "ids"))
        p, k = np.nonzero(scores != _NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (ids[anchor[p]], positive_ids[p], positive_scores[p], found[p, k], scores[p, k])],
            names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return blocks.mapInArrow(negatives, "anchor_id long, positive_id long, positive_score long, "
                                        "negative_id long, negative_score long")
