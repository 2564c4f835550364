"""k-means segmentation, elbow and silhouette sweeps.

MLlib's k-means|| chooses the first centers. From there, Lloyd steps run until
the centroids equal the means of their members, so every row sits at its nearest
centroid; one pass over the rows makes a step of all fits of a sweep. Centroids
are model-sized (k x d numbers), so the final assignment is a generated column
expression with the centroids inlined: no join, no UDF.

Silhouettes need distances between all pairs of rows. They are computed in
numpy inside tasks on blocks of bounded size: rows are split into B blocks by
a hash of their id and each task scores one (left block, right block) pair,
emitting only per-row sums of distances to each cluster. Nothing pairwise is
ever materialized as rows. The exact score costs O(n^2) work; the sampled
score scores a seeded sample against all rows and is linear in n.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.operators.sums import summed
from trackspark.session import cut_lineage


@dataclass
class KMeansResult:
    k: int
    centers: np.ndarray  # k x d, ordered by the renumbering rule
    sizes: np.ndarray
    wcss: float
    iterations: int


def squared_distance(cols: Sequence[str], center: Sequence[float]) -> Column:
    expr = None
    for c, v in zip(cols, center):
        d = F.col(c) - F.lit(float(v))
        term = d * d
        expr = term if expr is None else expr + term
    return expr


def nearest_center(cols: Sequence[str], centers: np.ndarray) -> Column:
    """0-based index of the nearest centroid (smallest index on exact ties)."""
    dists = F.array(*[squared_distance(cols, c) for c in centers])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def assign(df: DataFrame, cols: Sequence[str], centers: np.ndarray, label_col: str) -> DataFrame:
    return df.withColumn(label_col, nearest_center(cols, centers))


def _distance_to_label(cols: Sequence[str], centers: np.ndarray, label_col: str) -> Column:
    """Squared distance from a row to the centroid of its label."""
    branches = None
    for j, c in enumerate(centers):
        d = squared_distance(cols, c)
        branches = F.when(F.col(label_col) == j, d) if branches is None else branches.when(F.col(label_col) == j, d)
    return branches


def wcss(df: DataFrame, cols: Sequence[str], centers: np.ndarray, label_col: str) -> float:
    """Sum over rows of the squared distance to the centroid of the row's label."""
    value = df.agg(F.sum(_distance_to_label(cols, centers, label_col)).alias("w")).collect()[0]["w"]
    return float(value or 0.0)


def _steps(df: DataFrame, cols: Sequence[str], fits: list[np.ndarray]) -> list[np.ndarray]:
    """For every center of each fit: its nearest rows' number, sum of squared distances and sums of coordinates."""
    cols = list(cols)

    def add(pdf):
        X, out = pdf[cols].to_numpy(np.float64), []
        for centers in fits:
            squares = np.stack([((X - c) ** 2).sum(1) for c in centers], axis=1)
            at = squares.argmin(1)
            values = [None, squares[np.arange(len(X)), at], *X.T]
            out.append(np.stack([np.bincount(at, v, len(centers)) for v in values], axis=1))
        return np.concatenate(out)

    sizes = [len(centers) for centers in fits]
    return np.split(summed(df.select(*cols), add, (sum(sizes), 2 + len(cols))), np.cumsum(sizes)[:-1])


def lloyd_fixed_points(
    df: DataFrame, cols: Sequence[str], starts: Sequence[np.ndarray], max_iter: int = 1300
) -> list[tuple[np.ndarray, np.ndarray, int, float]]:
    """Lloyd steps from each of ``starts`` until the centroids are the means of their members.

    Returns (centers, sizes, steps, wcss) of each. One pass over the rows makes a
    step of all fits that still move; the centroid tables stay on the driver (k x d
    numbers). The within-cluster sum of squares around the final means comes from
    the last pass by the parallel-axis identity
    sum |x - c|^2 = sum |x - m|^2 + n |m - c|^2, so it needs no pass of its own.
    """
    moving, done = dict(enumerate(starts)), {}
    for step in range(1, max_iter + 1):
        for i, sums in zip(list(moving), _steps(df, cols, list(moving.values()))):
            centers, sizes = moving[i], sums[:, 0].round().astype(np.int64)
            means = np.where(sizes[:, None] > 0, sums[:, 2:] / np.maximum(sizes, 1)[:, None], centers)
            shift = ((means - centers) ** 2).sum(1)
            total = max(float(sums[:, 1].sum() - (sizes * shift).sum()), 0.0)
            moving[i] = means
            # Sums over many rows carry rounding noise in proportion to the coordinates.
            if np.max(np.abs(means - centers), initial=0.0) <= 1e-11 * (1.0 + float(np.max(np.abs(means), initial=0.0))):
                done[i] = moving.pop(i), sizes, step, total
        if not moving:
            return [done[i] for i in range(len(starts))]
    raise RuntimeError(f"k-means with k = {[len(c) for c in moving.values()]} reached no fixed point in {max_iter} steps")


def _renumber(centers: np.ndarray, sizes: np.ndarray):
    """Order clusters by size (largest first), then by centroid coordinates."""
    order = sorted(range(len(centers)), key=lambda j: (-int(sizes[j]), tuple(np.round(centers[j], 12))))
    return centers[order], sizes[order]


def prepare_points(df: DataFrame, cols: Sequence[str], partitions: int, id_col: str = "row_id") -> DataFrame:
    """Fix the layout of the fit input: a set number of hash partitions, sorted by id.

    MLlib's k-means|| sampling depends on partitioning, so a fixed layout is
    what makes a seeded fit reproducible. The result is checkpointed, since
    every fit of a sweep rereads it.
    """
    from pyspark.ml.feature import VectorAssembler

    laid = df.select(id_col, *cols).repartition(partitions, id_col).sortWithinPartitions(id_col)
    vec = VectorAssembler(inputCols=list(cols), outputCol="features").transform(laid)
    return cut_lineage(vec)


def fit_sweep(points: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 42) -> dict[int, KMeansResult]:
    """k-means for each of ``ks`` on prepared points (see :func:`prepare_points`), each run to a fixed point."""
    from pyspark.ml.clustering import KMeans

    starts = []
    for k in ks:
        # No iterations: MLlib chooses the first centers, and all fits take their steps together.
        model = KMeans(k=k, seed=seed, maxIter=0, initMode="k-means||", featuresCol="features").fit(points)
        starts.append(np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()]))
    fits = {}
    for k, (centers, sizes, steps, total) in zip(ks, lloyd_fixed_points(points, cols, starts)):
        fits[k] = KMeansResult(k, *_renumber(centers, sizes), total, steps)
    return fits


def fit_kmeans(points: DataFrame, cols: Sequence[str], k: int, seed: int = 42) -> KMeansResult:
    """k-means for a single ``k``."""
    return fit_sweep(points, cols, [k], seed)[k]


def one_cluster_wcss(points: DataFrame, cols: Sequence[str]) -> float:
    """Exact k = 1 cost: n times the sum of population variances."""
    aggs = [F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)] + [F.count(F.lit(1)).alias("n")]
    r = points.agg(*aggs).collect()[0]
    return float(r["n"]) * float(sum(float(r[f"v{i}"] or 0.0) for i in range(len(cols))))


# ---------------------------------------------------------------------------
# Silhouette.


def _silhouette_partials(
    features: list[str], label_cols: list[str], offsets: list[int], width: int
):
    """Task function: distance sums from each left row to every cluster of the right rows."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["_side"] == 0]
        right = pdf[pdf["_side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"row_id": pd.Series([], dtype="int64"), "sums": pd.Series([], dtype=object)})
        x = left[features].to_numpy(dtype=np.float64)
        y = right[features].to_numpy(dtype=np.float64)
        sq = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2.0 * (x @ y.T)
        np.maximum(sq, 0.0, out=sq)
        d = np.sqrt(sq, out=sq)
        # Sums per cluster of every labeling in one product: column off + lab
        # of the indicator matrix marks the right rows with that label.
        member = np.zeros((len(y), width))
        rows = np.arange(len(y))
        for col, off in zip(label_cols, offsets):
            member[rows, off + right[col].to_numpy(dtype=np.int64)] = 1.0
        out = d @ member
        return pd.DataFrame({"row_id": left["row_id"].to_numpy(dtype=np.int64), "sums": list(out)})

    return run


def silhouette_scores(
    points: DataFrame,
    features: Sequence[str],
    labelings: Sequence[tuple[str, str, int]],
    sample: int | None = None,
    seed: int = 42,
    block_rows: int = 2048,
    id_col: str = "row_id",
) -> DataFrame:
    """Mean silhouette of several labelings of the same points, in one blocked pass.

    ``labelings`` holds (name, label column, number of labels); labels are
    0-based integers. With ``sample`` = None every row is scored (exact);
    otherwise ``sample`` rows chosen by a seeded hash are scored against all
    rows. s = (b - a) / max(a, b), with a the mean distance to the other
    members of the row's cluster and b the smallest mean distance to another
    cluster; a row alone in its cluster scores 0. Returns (labeling,
    silhouette, n, n_scored); the score is null with fewer than two clusters.
    """
    spark = points.sparkSession
    feats = list(features)
    label_cols = [c for _, c, _ in labelings]
    offsets, width = [], 0
    for _, _, k in labelings:
        offsets.append(width)
        width += k
    base = points.select(F.col(id_col).alias("row_id"), *feats, *label_cols)
    base = cut_lineage(base)
    n = base.count()
    if n == 0:
        schema = "labeling string, silhouette double, n long, n_scored long"
        return spark.createDataFrame([(name, None, 0, 0) for name, _, _ in labelings], schema)

    h = F.xxhash64(F.lit(seed), F.col("row_id"))
    if sample is None or sample >= n:
        left = base
        n_left = n
    else:
        left = base.withColumn("_h", h).orderBy("_h", "row_id").limit(int(sample)).drop("_h")
        n_left = int(sample)
    n_right_blocks = max(1, math.ceil(n / block_rows))
    n_left_blocks = max(1, math.ceil(n_left / block_rows))

    right_rows = base.select(
        "*",
        F.pmod(h, F.lit(n_right_blocks)).alias("_rb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_left_blocks - 1))).alias("_lb"),
        F.lit(1).alias("_side"),
    )
    left_rows = left.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(n_right_blocks - 1))).alias("_rb"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col("row_id")), F.lit(n_left_blocks)).alias("_lb"),
        F.lit(0).alias("_side"),
    )
    schema = T.StructType(
        [T.StructField("row_id", T.LongType()), T.StructField("sums", T.ArrayType(T.DoubleType()))]
    )
    partial = (
        left_rows.unionByName(right_rows)
        .groupBy("_lb", "_rb")
        .applyInPandas(_silhouette_partials(feats, label_cols, offsets, width), schema)
    )
    # One sum per label, so that partial sums are combined before the shuffle.
    totals = partial.groupBy("row_id").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    sizes_rows = []
    size_aggs = []
    for idx, (name, col, k) in enumerate(labelings):
        for lab in range(k):
            size_aggs.append(F.count_if(F.col(col) == lab).alias(f"s{idx}_{lab}"))
    size_row = base.agg(*size_aggs).collect()[0]
    sizes = {}
    for idx, (name, col, k) in enumerate(labelings):
        sizes[idx] = [int(size_row[f"s{idx}_{lab}"]) for lab in range(k)]
        sizes_rows.append(sum(1 for s in sizes[idx] if s > 0))

    scored = totals.join(left.select("row_id", *label_cols), "row_id")
    results = []
    for idx, (name, col, k) in enumerate(labelings):
        off = offsets[idx]
        own = F.col(col)
        own_size = F.element_at(F.array(*[F.lit(s) for s in sizes[idx]]), own + 1)
        own_sum = F.element_at(F.col("sums"), own + off + 1)
        a = own_sum / (own_size - 1)
        others = []
        for lab in range(k):
            if sizes[idx][lab] == 0:
                continue
            mean_d = F.element_at(F.col("sums"), F.lit(off + lab + 1)) / F.lit(float(sizes[idx][lab]))
            others.append(F.when(own != lab, mean_d))
        b = F.least(*others) if len(others) > 1 else (others[0] if others else F.lit(None))
        s = F.when(own_size <= 1, F.lit(0.0)).otherwise(
            F.when(F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)).otherwise(F.lit(0.0))
        )
        results.append(F.avg(s).alias(f"r{idx}"))
    row = scored.agg(*results, F.count(F.lit(1)).alias("_scored")).collect()[0]
    out = []
    for idx, (name, _, _) in enumerate(labelings):
        val = row[f"r{idx}"] if sizes_rows[idx] >= 2 else None
        out.append((name, None if val is None else float(val), int(n), int(row["_scored"])))
    return spark.createDataFrame(out, "labeling string, silhouette double, n long, n_scored long")
