"""Whitening of vectors by shifted CholeskyQR.

The rows of the table, less their mean, form a tall matrix A. Its principal components follow
from A = QR without ever holding A in one place:

1. Every task sums the products of its rows' coordinates (a Gram matrix, as wide as a vector).
   The Cholesky factor of their total is a first R; a small shift keeps it defined.
2. Rows times the inverse of R are nearly orthonormal. Two more passes of the same kind, each
   starting from the rows as the passes before leave them, remove what rounding and the shift
   left, and the product of their factors is R to double precision.
3. The singular value decomposition of R gives the components and their variances.

The driver only sees matrices of vector width. Vectors hold whole numbers, so that means and
distances from them are exact however Spark splits the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import read

PASSES = 3
COMPONENTS = 32
#: Steps per unit and the number of coordinate 0 when real coordinates become whole numbers,
#: and the steps from 0 beyond which a coordinate can't take part.
STEPS, ZERO, FARTHEST = 64, 1_000_000, 2**40
#: Variance, as a share of the largest, up to which a direction counts as having none.
FLAT = 1e-12


def whole_steps(vector: Column) -> Column:
    """Real coordinates as numbers of steps; NULL if the vector is NULL, empty or has a
    coordinate that is NULL, not finite or more than FARTHEST steps from 0."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * STEPS < FARTHEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0),
                  F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ZERO))


@dataclass(frozen=True)
class Centre:
    """The mean of ``count`` whole-number vectors, kept as their exact sums."""

    count: int
    sums: np.ndarray

    def rows(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of a batch less the mean, and how far each is from it: the sum of
        (count * x - sum)**2, exact, or -1 if that exceeds a 64-bit number."""
        whole, rest = np.divmod(self.sums, self.count)
        vectors = batch.column("vector").flatten().to_numpy().reshape(-1, len(whole))
        moved = vectors - whole
        near = moved - rest / self.count
        fits = ((near * self.count) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
        exact = np.where(fits[:, None], moved, 0) * self.count - rest
        return near, np.where(fits, (np.where(fits[:, None], exact, 0) ** 2).sum(1), -1)


@dataclass(frozen=True)
class Whitening:
    """Unit ``components`` (columns) by falling ``variances`` around ``centre``. ``total`` is
    the variance of all directions together."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total: float

    def whitened(self, near: np.ndarray) -> np.ndarray:
        return near @ (self.components / np.sqrt(self.variances))


def _summed(vectors: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of what ``measure`` gives for each, an array whose size does not
    depend on the rows. Tasks send their own sum, Spark adds them up cell by cell."""
    number = pa.int64() if kind == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total, number)], ["cell", "value"])

    cells = vectors.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(
        F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")).alias("value"))
    return np.array([int(r.value) if kind == "long" else r.value for r in cells.orderBy("cell").collect()])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """An upper triangular R with R'R = gram + shift. The shift grows until rounding leaves the
    sum positive definite."""
    scale = np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, scale)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors`` (vector: array<long> of one length, never NULL). None if
    there is no row or all are equal. Directions without variance are left out."""
    sums = _summed(vectors, lambda b: np.append(
        b.column("vector").flatten().to_numpy().reshape(b.num_rows, -1).sum(0), b.num_rows), "long")
    if not len(sums):
        return None
    centre = Centre(int(sums[-1]), sums[:-1])
    width, factors = len(sums) - 1, []
    for turn in range(PASSES):
        def gram(batch: pa.RecordBatch, factors: tuple[np.ndarray, ...] = tuple(factors)) -> np.ndarray:
            rows = centre.rows(batch)[0].T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            return rows @ rows.T

        total = _summed(vectors, gram, "double").reshape(width, width)
        if not np.trace(total):
            return None
        factors.append(_factor(total, 0 if turn else width**2 * np.finfo(float).eps * np.trace(total)))
    whole = np.linalg.multi_dot(factors[::-1])
    _, sizes, directions = np.linalg.svd(whole)
    variances = sizes**2 / centre.count
    kept = min(components, int(np.count_nonzero(variances > FLAT * variances[0])))
    return Whitening(centre, directions[:kept].T, variances[:kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured on all
    of them."""
    def gram(batch: pa.RecordBatch) -> np.ndarray:
        rows = model.whitened(model.centre.rows(batch)[0])
        return rows.T @ rows

    width = len(model.variances)
    covariance = _summed(vectors, gram, "double").reshape(width, width) / model.centre.count
    return float(np.abs(covariance - np.eye(width)).max())


def usable_vectors(table: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """id and vector (whole steps) of the rows that can take part: see ``whole_steps``. Where
    lengths differ, only the most frequent one counts (of equally frequent ones the longest)."""
    rows = table.select(F.col(vector_id).alias("id"), whole_steps(F.col(vector)).alias("vector")).where(
        "vector is not null")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def whiten(table: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector: its id, deviation (squared distance from the mean times the
    square of the number of vectors, exact; NULL beyond 64 bits), whitened (array<double>, one
    entry per component), and the same in every row: n, explained (each component's share of the
    variance) and identity_error.

    ``table`` needs the two columns named; others are ignored and repeated rows each count. If
    it has no usable row, or only equal ones, there is nothing to whiten and no row is returned.
    """
    rows = usable_vectors(table, vector_id, vector)
    model = fit(rows, components)
    key = table.schema[vector_id].dataType.simpleString()
    if model is None:
        return table.sparkSession.createDataFrame(
            [], f"{vector_id} {key}, deviation long, whitened array<double>, n long, explained array<double>, "
                "identity_error double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, deviation = model.centre.rows(batch)
            values = model.whitened(near)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviation, mask=deviation < 0),
                 pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], [vector_id, "deviation", "whitened"])

    return rows.mapInArrow(run, f"{vector_id} {key}, deviation long, whitened array<double>").select(
        "*", F.lit(model.centre.count).cast("long").alias("n"),
        F.array(*[F.lit(float(v / model.total)) for v in model.variances]).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the strongest principal components, scaled to variance 1:
    one row per vector and component."""
    rows = whiten(read(spark, data_dir, "embeddings"))
    return rows.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "n", "deviation", "explained",
                       "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
