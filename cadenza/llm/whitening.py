"""Whitened embeddings: leading principal components of a table of vectors, found without forming its covariance.

The components are those of the distinct vectors, so that copies weigh nothing. A Chebyshev polynomial of
the covariance V damps all but the leading directions of a block of vectors Q: each step of its recurrence is
one distributed pass that sums Xᵀ(XQ) over centred rows X. QR and a Rayleigh-Ritz step then give estimates of
the components, and the passes go on until their residuals certify them. The driver only holds matrices of
one row per dimension.

Vectors are compared and centred as whole numbers, floor(64 * entry) + 1,000,000, which keeps sums exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.persist import materialize

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
BLOCK_VALUES = 1 << 19
LANCZOS_STEPS = 8
MAX_DEGREE = 10
MAX_CYCLES = 60
# A residual this small next to the largest eigenvalue is the rounding of the sums themselves.
RESIDUAL = 1e-13
OUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_number_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x): the usable rows with their vectors as whole numbers.

    Left out are null vectors, those with null or non-finite entries, and empty ones.
    """
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.coalesce((F.size(entries) > 0) & finite, F.lit(False)))
    x = F.transform(entries, lambda c: F.floor(c * STEPS_PER_UNIT).cast("long") + OFFSET)
    return rows.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))


def _matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


@dataclass
class CentredVectors:
    """Distinct vectors in written blocks, with their number and exact sums per dimension."""

    blocks: DataFrame
    n: int
    sums: list[int]

    @staticmethod
    def write(x: DataFrame, dimension: int) -> CentredVectors:
        """Store each distinct vector of column ``x`` once, many to a block."""
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = max(1, BLOCK_VALUES // dimension)
            for batch in batches:
                values = _matrix(batch.column(0), dimension)
                cut = [values[at:at + rows] for at in range(0, len(values), rows)]
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.array([len(b) for b in cut], pa.int64()),
                    "sums": pa.array([b.sum(0).tolist() for b in cut], pa.list_(pa.int64())),
                    "block": pa.array([b.astype("<i8").tobytes() for b in cut], pa.binary())})

        blocks = materialize(x.distinct().mapInArrow(pack, "rows long, sums array<long>, block binary"), "distinct-vectors")
        totals = (blocks.select("rows", F.posexplode("sums").alias("at", "part")).groupBy("at")
                  .agg(F.sum("rows").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("at").collect())
        return CentredVectors(blocks.select("block"), totals[0].n if totals else 0, [int(r.total) for r in totals])

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that takes the exact mean from rows of whole numbers before they become doubles."""
        n = self.n
        whole = np.array([s // n for s in self.sums], np.int64)
        rest = np.array([(s % n) / n for s in self.sums])
        return lambda x: (x - whole) - rest

    def _sum(self, add: Callable[[np.ndarray], np.ndarray], shape: tuple) -> np.ndarray:
        """The sum over all blocks of ``add(centred rows)``, added up in parallel, over the number of rows."""
        centre, dimension = self.centre(), len(self.sums)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch.column(0):
                    total += add(centre(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, dimension)))
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

        rows = self.blocks.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        out = np.zeros(shape)
        out.ravel()[rows["at"].to_numpy()] = rows["value"].to_numpy()
        return out / self.n

    def times_covariance(self, q: np.ndarray) -> np.ndarray:
        """V q in one pass over the vectors."""
        return self._sum(lambda x: x.T @ (x @ q), q.shape)

    def variance(self) -> np.ndarray:
        """The variance of each dimension."""
        return self._sum(lambda x: np.einsum("ij,ij->j", x, x), (len(self.sums),))


def spectrum_floor(times: Callable[[np.ndarray], np.ndarray], dimension: int, steps: int, rng: np.random.Generator) -> float:
    """A value below which V, never negative, has no eigenvalue, from a few Lanczos steps."""
    v = rng.standard_normal(dimension)
    basis, diagonal, beside = [v / np.linalg.norm(v)], [], []
    for _ in range(min(steps, dimension)):
        w = times(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ w)
        known = np.array(basis)
        w -= known.T @ (known @ w)
        w -= known.T @ (known @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(w / beside[-1])
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(ritz[0] - beside[-1]))


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], dimension: int, count: int,
                         seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of V, their unit eigenvectors E as columns, and V E.

    ``times`` multiplies V with a matrix. A block of twice as many vectors goes through the filter. Raises
    ArithmeticError if the residuals stay too large.
    """
    rng = np.random.default_rng(seed)
    size = min(dimension, 2 * count)
    low = spectrum_floor(times, dimension, LANCZOS_STEPS, rng) if size < dimension else 0.0
    block = rng.standard_normal((dimension, size))
    for _ in range(MAX_CYCLES):
        q, _ = np.linalg.qr(block / np.linalg.norm(block, axis=0))
        image = times(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:count]
        if size == dimension or residual.max() <= RESIDUAL * values[0]:
            return values[:count], q[:, :count], image[:, :count]

        # Damp what lies between the floor and the smallest estimate; the first step's product is known already.
        high = max(values[-1], low + 1e-9 * values[0])
        middle, half = (high + low) / 2, (high - low) / 2
        top = max((values[0] - middle) / half, 1 + 1e-9)
        growth = np.log(top + np.sqrt(top * top - 1))
        degree = int(np.clip(np.log(1e8) / growth, 2, MAX_DEGREE))
        scale = 1 / top
        before, block = q, (image - middle * q) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 * top - scale)
            before, block = block, (times(block) - middle * block) * (2 * following / half) - scale * following * before
            scale = following
    raise ArithmeticError("the components did not reach the residual asked for")


def squared_deviation(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """The sum over dimensions of (n x - S)² for each row, exactly; None where a 64-bit number cannot hold it."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], object)
    apart = x - whole
    bound = (int(np.abs(apart).max(initial=0)) + 1) * n
    if x.shape[1] * bound * bound < 1 << 63:
        return ((apart * n - rest.astype(np.int64)) ** 2).sum(1)
    exact = ((apart.astype(object) * n - rest) ** 2).sum(1)
    return np.array([v if v < 1 << 63 else None for v in exact], object)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Each usable vector's coordinates along the leading components, scaled to unit variance.

    One row per vector and component, numbered from 1 by falling variance: ``n`` distinct vectors, the vector's
    exact squared ``deviation`` from their mean (null beyond 64 bits), its ``whitened`` coordinate, the share of
    the variance that the component has ``explained``, and ``identity_error``, the largest entry of the whitened
    covariance minus the identity.

    Null vectors, those with null or non-finite entries, and those of another length than most have no rows. Repeated
    rows give repeated results. There are at most as many components as directions with variance: none for an
    empty table or for copies of one vector.
    """
    spark = vectors.sparkSession
    rows = whole_number_vectors(vectors, id_col, vector_col)
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return spark.createDataFrame([], OUT)
    rows = rows.where(F.size("x") == length.d)
    fitted = CentredVectors.write(rows.select("x"), length.d)
    variance = fitted.variance().sum()
    if variance == 0:
        return spark.createDataFrame([], OUT)
    values, axes, image = leading_eigenvectors(fitted.times_covariance, length.d, min(components, length.d))
    kept = values > 1e-12 * variance
    values, axes, image = values[kept], axes[:, kept], image[:, kept]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ (image / np.sqrt(values)) - np.eye(len(values))).max())
    n, sums, centre, explained = fitted.n, fitted.sums, fitted.centre(), values / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column(1), len(sums))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(np.arange(len(x)).repeat(k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, n, np.int64)),
                "deviation": pa.array(squared_deviation(x, n, sums).repeat(k), pa.int64(), from_pandas=True),
                "whitened": pa.array((centre(x) @ scaled).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(x) * k, error))})

    return rows.mapInArrow(project, OUT)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All vectors of a folder's ``embeddings`` table, whitened along up to 16 components."""
    return whiten(spark.read.parquet(f"{base}/embeddings.parquet"))
