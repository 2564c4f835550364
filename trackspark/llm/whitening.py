"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix A. A pass over them sums the
Gram matrix of the rows; its Cholesky factor R makes the next pass's rows nearly
orthogonal through a triangular solve, and so on: A = Q R with R the product of all
factors. The singular value decomposition of R gives the principal components and
their variances. A small shift of its diagonal keeps each Gram matrix solvable when columns
are constant or dependent, and what is left to orthogonalise after the last pass enters
R by its root, so the shift doesn't change the result.

Each pass sends one small matrix per task through a shuffle; the driver holds
matrices of the vectors' length squared and never a vector of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import stored

#: Components that are kept.
COMPONENTS = 8
#: Times that the rows are orthogonalised, and the shift of a Gram matrix's diagonal by length and trace: more than its rounding errors.
PASSES, SHIFT = 3, 11 * float(np.finfo(float).eps)
#: Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-13
#: Embedding entries are counted in steps of 1/1024 from -100,000 on.
STEPS, ORIGIN = 1024, 100_000


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)


def _summed(vectors: DataFrame, column: str, length: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices that ``part`` makes of blocks of vectors: one matrix per task is shuffled, by its rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0), length)) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "entries"])

    def add(table: pa.Table) -> pa.Table:
        entries = table.column("entries").combine_chunks()
        total = entries.flatten().to_numpy(zero_copy_only=False).reshape(len(entries), -1).sum(0)
        return pa.table({"line": table.column("line")[:1], "entries": pa.array([total], pa.list_(pa.float64()))})

    kind = "line int, entries array<double>"
    lines = vectors.select(column).mapInArrow(partial, kind).groupBy("line").applyInArrow(add, kind).collect()
    return np.array([row.entries for row in sorted(lines, key=lambda row: row.line)])


@dataclass
class Whitening:
    """A fitted transformation of vectors of ``length`` numbers."""

    length: int
    n: int
    centre: np.ndarray  # two lines: whole numbers near the mean, and what is missing from them
    components: np.ndarray  # unit vectors as lines, by falling variance; those without variance are left out
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Share of each component in the total variance."""
        return self.variances / self.total_variance

    def white(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors projected on the components, each of variance 1."""
        return ((vectors - self.centre[0]) - self.centre[1]) @ self.components.T / np.sqrt(self.variances)


def fit(vectors: DataFrame, column: str, length: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``vectors``, whose arrays of finite doubles in ``column`` have ``length`` entries.

    Without rows, or if all are equal, there are no components. ``vectors``
    should be a stored table: each pass reads it again.
    """
    sums = _summed(vectors, column, length, lambda rows: np.vstack([rows.sum(0), np.full(length, float(len(rows)))]))
    if not len(sums) or not length:
        return Whitening(length, 0, np.zeros((2, length)), np.zeros((0, length)), np.zeros(0), 0.0)
    n = int(sums[1, 0])
    near = np.round(sums[0] / n)
    centre = np.vstack([near, (sums[0] - n * near) / n])

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = (rows - centre[0]) - centre[1]
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows.T @ rows

    factors: list[np.ndarray] = []
    product, total = np.eye(length), 0.0
    for turn in range(PASSES + 1):
        left = _summed(vectors, column, length, gram)
        size = float(np.trace(left))
        total = total or size / n
        if not total or turn == PASSES:
            break
        factors.append(np.linalg.cholesky(left + np.eye(length) * SHIFT * length * size).T)
        product = factors[-1] @ product
    # What isn't orthogonal yet belongs to the triangular factor: root(left) @ product has the data's own Gram matrix.
    values, axes = np.linalg.eigh(left)
    _, singular, lines = np.linalg.svd((axes * np.sqrt(np.clip(values, 0, None))) @ axes.T @ product)
    variances = singular**2 / n
    kept = min(components, int((variances > NO_VARIANCE * max(variances[0], np.finfo(float).tiny)).sum()))
    return Whitening(length, n, centre, lines[:kept], variances[:kept], total)


def identity_error(vectors: DataFrame, column: str, fitted: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity; 0 without components."""
    if not len(fitted.components):
        return 0.0
    width = len(fitted.components)
    mean = _summed(vectors, column, fitted.length, lambda rows: fitted.white(rows).sum(0)[None])[0] / fitted.n
    spread = _summed(vectors, column, fitted.length, lambda rows: (white := fitted.white(rows) - mean).T @ white) / fitted.n
    return float(np.abs(spread - np.eye(width)).max())


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``vectors`` with the array column ``whitened``, one double per component."""
    names = vectors.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = fitted.white(_matrix(batch.column(names.index(column)), fitted.length))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(white), pa.list_(pa.float64()))], [*names, "whitened"])

    return vectors.mapInArrow(apply, vectors.withColumn("whitened", F.array(F.lit(0.0))).schema)


def whitened_steps(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings, counted in whole steps of 1/1024: one row per vector and component.

    Columns: vec_id, component (from 1), n (vectors of the fit), deviation (exact
    squared distance from the sum of all vectors, each scaled by n), whitened,
    explained, identity_error. Vectors that are null, empty, or hold null or
    non-finite entries, or ones of 2**40 or more, are left out; so are those
    whose length isn't the most frequent one, the longer of equally frequent
    ones. Components without variance have no rows. A repeated row counts and
    comes back as often as it occurs.
    """
    number = F.col("embedding").cast("array<double>")
    usable = number.isNotNull() & F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 40)))
    steps = F.transform(number, lambda c: F.floor(c * STEPS) + ORIGIN)
    counted = stored(embeddings.where(usable).select("vec_id", steps.alias("steps")), "vector-steps")
    lengths = counted.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    length = lengths[0]["length"] if lengths else 0
    same = counted.where(F.size("steps") == length)
    fitted = fit(same, "steps", length, components)
    error = identity_error(same, "steps", fitted)
    sums = same.select(F.posexplode("steps").alias("place", "step")).groupBy("place").agg(F.sum("step").alias("total"))
    totals = [row["total"] for row in sums.orderBy("place").collect()]  # one number per entry of a vector
    given = F.array(*[F.lit(total).cast("long") for total in totals])
    apart = F.zip_with("steps", given, lambda step, total: step * F.lit(fitted.n).cast("long") - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda before, d: before + d * d)
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    return (
        whiten(same, "steps", fitted)
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fitted.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of all embeddings."""
    return whitened_steps(spark.read.parquet(f"{folder}/embeddings.parquet"))
