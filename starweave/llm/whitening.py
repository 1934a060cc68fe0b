"""Whitening of embeddings along the leading eigenvectors of their covariance.

The covariance matrix is never formed. It is only multiplied with blocks of
vectors, by one pass over the embeddings for each block, centred before
multiplying. A Jacobi-Davidson iteration finds the leading eigenvectors from
such products: it keeps a small subspace, takes the best approximations in it
(Rayleigh-Ritz), locks those that are exact to double precision, and extends
the subspace by corrections that MINRES finds for the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.components import saved
from starweave.llm.vectors import of_common_length

#: Components that the embeddings are projected on.
COMPONENTS = 16
#: Steps of the inner solver for each correction.
INNER_STEPS = 4
#: The subspace is cut back to its best part at so many times the components.
MAX_SUBSPACE = 6
#: Residuals count as zero below this part of the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
#: Eigenvalues below this part of the largest are rounding errors of zero.
LEAST_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Columns scaled to length 1; columns of zeros stay."""
    size = np.linalg.norm(vectors, axis=0)
    return vectors / np.where(size > 1e-150, size, 1)


def orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    vectors = unit(vectors)
    for _ in range(2):  # twice is enough for full precision
        vectors = vectors - basis @ (basis.T @ vectors)
        left, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, size > 1e-10]
    return vectors


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of
    ``right``; all columns share the products."""
    norm = np.linalg.norm(right, axis=0)
    phi, beta = norm.copy(), norm
    v_old, v = np.zeros_like(right), unit(right)
    solution, w, w_old = (np.zeros_like(right) for _ in range(3))
    cos, sin = -np.ones_like(norm), np.zeros_like(norm)
    delta_next = epsilon = np.zeros_like(norm)
    for step in range(steps):
        new = product(v) - (beta * v_old if step else 0)
        alpha = (v * new).sum(0)
        new -= alpha * v
        beta = np.linalg.norm(new, axis=0)
        delta, gamma = cos * delta_next + sin * alpha, sin * delta_next - cos * alpha
        epsilon_old, epsilon, delta_next = epsilon, sin * beta, -cos * beta
        size = np.maximum(np.hypot(gamma, beta), 1e-300)
        cos, sin = gamma / size, beta / size
        w, w_old = (v - delta * w - epsilon_old * w_old) / size, w
        solution += cos * phi * w
        phi = sin * phi
        v_old, v = v, unit(new)
    return solution


def leading_eigenvectors(product: Product, dim: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive matrix, in
    falling order, and their unit eigenvectors as columns. Ends when all
    residuals reach double precision, or do not fall any further."""
    wanted = min(wanted, dim)
    locked, values = np.empty((dim, 0)), np.empty(0)
    start = np.random.default_rng(0).standard_normal((dim, min(dim, wanted + 4)))
    basis = orthonormal(start, locked)
    images, least, stalled = product(basis), np.inf, 0
    while True:
        small = basis.T @ images
        theta, mix = np.linalg.eigh((small + small.T) / 2)
        theta, mix = theta[::-1], mix[:, ::-1]
        missing = wanted - locked.shape[1]
        ritz = basis @ mix
        residuals = images @ mix[:, :missing] - ritz[:, :missing] * theta[:missing]
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0)
        largest = max(values.max(initial=0), theta.max(initial=0), 1e-300)
        exact = int(np.argmin(np.append(errors <= PRECISION * largest, False)))  # leading ones only
        stalled = 0 if errors.sum() < least else stalled + 1
        least = min(least, errors.sum())
        if exact == missing or stalled > 4:
            exact = missing
        images = images @ mix
        if exact:
            locked = np.hstack([locked, ritz[:, :exact]])
            values = np.append(values, theta[:exact])
            least, stalled = np.inf, 0
        if exact == missing:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        keep = slice(exact, None if ritz.shape[1] < MAX_SUBSPACE * wanted else exact + wanted + 4)
        basis, images = ritz[:, keep], images[:, keep]

        # Corrections orthogonal to all that is locked or being corrected.
        shift, fixed = theta[exact:missing], np.hstack([locked, basis[:, :missing - exact]])
        project = lambda x: x - fixed @ (fixed.T @ x)
        more = minres(lambda x: project(product(x) - shift * x), -project(residuals[:, exact:]), INNER_STEPS)
        more = orthonormal(more, np.hstack([locked, basis]))
        if more.shape[1] == 0:  # the subspace is complete: only rounding errors are left
            images = product(basis)
        else:
            basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])


@dataclass
class Mean:
    """The mean of ``n`` integer vectors, as whole numbers and the rest in n-th parts."""
    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """Integer vectors less the mean, without the rounding error of a large mean."""
        return (vectors - self.whole) - self.rest / self.n

    def deviations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances from the mean, times n squared, as exact 64-bit
        integers, and where they fit into these."""
        exact = (vectors - self.whole) * self.n - self.rest
        return (exact ** 2).sum(1), (exact.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)


def matrices(blocks: pa.Array, dim: int) -> Iterator[np.ndarray]:
    return (np.frombuffer(block, "<i8").reshape(-1, dim) for block in blocks.to_pylist())


def fit_list(vectors: DataFrame, dim: int) -> tuple[DataFrame, Mean | None]:
    """The distinct vectors, saved as blocks of rows, and their mean."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(0).flatten().to_numpy().reshape(-1, dim)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows.astype("<i8").tobytes()]), pa.array([len(rows)]),
                     pa.array([rows.sum(0)], pa.list_(pa.int64()))], names=["vectors", "n", "sums"])

    blocks = saved(vectors.distinct().mapInArrow(pack, "vectors binary, n long, sums array<long>"), "fit-list")
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return blocks, None
    sums = (blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
            .orderBy("pos").collect())  # one row per dimension
    whole, rest = zip(*(divmod(int(r["sum"]), n) for r in sums))
    return blocks, Mean(n, np.array(whole), np.array(rest))


def summed(blocks: DataFrame, mean: Mean, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``compute(centred rows)``, a small matrix."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(mean.centre(rows)) for batch in batches for rows in matrices(batch.column(0), len(mean.whole)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part"])

    rows = (blocks.select("vectors").mapInArrow(partial, "part array<double>").select(F.posexplode("part"))
            .groupBy("pos").agg(F.sum("col").alias("sum")).toArrow())
    result = np.empty(rows.num_rows)
    result[rows["pos"].to_numpy()] = rows["sum"].to_numpy()
    return result


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``
    for every vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of integers
    (quantised embeddings); other columns are ignored. Mean and covariance are
    those of the ``n`` distinct vectors, so copies do not bend them.
    ``component`` counts the eigenvectors from 1 by falling eigenvalue,
    ``whitened`` is the centred vector's projection on it in standard
    deviations, ``explained`` its share of the variance. ``deviation`` is the
    exact squared distance from the mean, times n squared (null beyond 64
    bits), and ``identity_error`` the largest entry of the covariance of
    ``whitened`` less the identity.

    Null vectors, vectors with a null entry and those that have not the most
    frequent length give no row. Components without variance are left out, so
    a table of equal vectors gives no row either. Repeated rows are repeated.
    """
    spark = vectors.sparkSession
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<long>").alias("embedding"))
            .where(F.forall("embedding", lambda x: x.isNotNull())))
    rows, dim = of_common_length(rows, "embedding")
    blocks, mean = fit_list(rows.select("embedding"), dim)
    values, directions, trace, error = np.empty(0), np.empty((dim, 0)), 1.0, 0.0
    if mean:
        def covariance_times(block: np.ndarray) -> np.ndarray:
            return summed(blocks, mean, lambda x: x.T @ (x @ block)).reshape(block.shape) / mean.n

        trace = summed(blocks, mean, lambda x: np.array([(x ** 2).sum()]))[0] / mean.n
        values, directions = leading_eigenvectors(covariance_times, dim, components)
        varied = values > LEAST_VARIANCE * trace
        values, directions = values[varied], directions[:, varied]
        if len(values):
            scaled = directions / np.sqrt(values)
            moments = summed(blocks, mean, lambda x: (x @ scaled).T @ (x @ scaled)).reshape(len(values), -1) / mean.n
            error = float(np.abs(moments - np.eye(len(values))).max())
    model = spark.sparkContext.broadcast((mean, directions / np.sqrt(values), values / trace))  # components x dimensions

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scaled, explained = model.value
        count = len(explained)
        for batch in batches if count else ():
            x = batch.column(1).flatten().to_numpy().reshape(-1, dim)
            deviation, fits = mean.deviations(x)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), mean.n)), pa.array(deviation[each], mask=~fits[each]),
                 pa.array((mean.centre(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")
