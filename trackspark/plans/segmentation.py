"""The segmentation chain: clean and scale the model features, cluster, reduce.

prepare -> scale -> k-means sweep (k = 1..10) -> final k = 7 -> PCA. Each
stage writes its tables under a fresh folder of the shared checkpoint area
and later stages read them back, so a lost executor never forces the chain
to start over. Within one session, the fitted stages of a data folder are
kept and reused by every job that needs them (the sweep is fitted once, not
once per report).
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators import clustering, evaluation, pca
from trackspark.operators.cleaning import cleaned_features
from trackspark.operators.features import apply_scaler, check_feature_schema, fit_scaler, scaler_params
from trackspark.operators.quality import cleaning_audit
from trackspark.schema import FEAT15, INDEX_COL, LABEL_COL, Z15
from trackspark.session import read_text, table_version, work_dir, write_text
from trackspark.sources.catalog import parquet_sink, read_catalog, read_table

FINAL_K = 7
ELBOW_KS = list(range(1, 11))
SILHOUETTE_KS = list(range(2, 11))
SEED = 42
# Rows in one partition of a k-means fit; small tables get a few partitions all the same.
FIT_ROWS, LEAST_FIT_PARTITIONS = 250_000, 8


@dataclass
class Prepared:
    """Outputs of the preparation stage."""

    folder: str
    cleaned: DataFrame
    scaled: DataFrame
    stats: DataFrame
    params: list[tuple[str, float, float]]
    audit: DataFrame
    paths: dict[str, str]


@dataclass
class Segmentation:
    """Outputs of the clustering stage."""

    prepared: Prepared
    fits: dict[int, clustering.KMeansResult]
    one_cluster_wcss: float
    labels: DataFrame
    paths: dict[str, str]
    silhouettes: DataFrame | None = None
    extras: dict = field(default_factory=dict)


_CACHE: dict[tuple, object] = {}


def cache_key(spark: SparkSession, step: str, data_dir: str) -> tuple:
    """What results are kept under: they hold as long as the folder's catalogue stays the same."""
    return (spark.sparkContext.applicationId, step, data_dir, table_version(spark, data_dir, "track_catalog"))


def fit_partitions(rows: DataFrame) -> int:
    """Partitions for a fit over ``rows``: they depend on the number of rows alone, so seeded fits repeat."""
    return max(LEAST_FIT_PARTITIONS, -(-rows.count() // FIT_ROWS))


def prepare_tables(spark: SparkSession, raw: DataFrame, out_dir: str) -> Prepared:
    """Check the schema, drop incomplete rows, fit and apply the scaler, write all three tables."""
    check_feature_schema(raw, FEAT15)
    audit = cleaning_audit(raw, FEAT15, exclude=[INDEX_COL])
    cleaned = cleaned_features(raw, FEAT15)
    paths = {
        "cleaned": os.path.join(out_dir, "cleaned.parquet"),
        "scaled": os.path.join(out_dir, "scaled.parquet"),
        "scaler": os.path.join(out_dir, "scaler.parquet"),
        "audit": os.path.join(out_dir, "cleaning_audit.parquet"),
    }
    parquet_sink(audit, paths["audit"])
    parquet_sink(cleaned, paths["cleaned"])
    cleaned = spark.read.parquet(paths["cleaned"])
    stats = fit_scaler(cleaned, FEAT15)
    parquet_sink(stats, paths["scaler"])
    stats = spark.read.parquet(paths["scaler"])
    params = scaler_params(stats)
    scaled = apply_scaler(cleaned, params, keep=["row_id"], finite_only=False)
    parquet_sink(scaled, paths["scaled"])
    return Prepared(
        out_dir, cleaned, spark.read.parquet(paths["scaled"]), stats, params,
        spark.read.parquet(paths["audit"]), paths,
    )


def prepared_for(spark: SparkSession, data_dir: str) -> Prepared:
    key = cache_key(spark, "prepared", data_dir)
    if key not in _CACHE:
        _CACHE[key] = prepare_tables(spark, read_catalog(spark, data_dir), work_dir(spark, "prepare"))
    return _CACHE[key]


def segment(spark: SparkSession, prepared: Prepared, out_dir: str, ks=ELBOW_KS, final_k: int = FINAL_K) -> Segmentation:
    """Fit the k-means sweep, label the rows with the final k and write the clustered table."""
    points = clustering.prepare_points(prepared.scaled, Z15, fit_partitions(prepared.scaled)).persist(StorageLevel.MEMORY_AND_DISK)
    wanted = sorted({k for k in ks if k >= 2} | {final_k})
    fits = clustering.fit_sweep(points, Z15, wanted, SEED)
    k1 = clustering.one_cluster_wcss(points, Z15)
    points.unpersist()
    final = fits[final_k]
    labels = clustering.assign(prepared.scaled, Z15, final.centers, LABEL_COL).select("row_id", LABEL_COL)
    paths = {
        "labels": os.path.join(out_dir, "labels.parquet"),
        "clustered": os.path.join(out_dir, "clustered.parquet"),
        "centroids": os.path.join(out_dir, "centroids.json"),
    }
    parquet_sink(labels, paths["labels"])
    labels = spark.read.parquet(paths["labels"])
    clustered = prepared.cleaned.join(labels, "row_id", "inner")
    parquet_sink(clustered, paths["clustered"])
    save_centroids(spark, paths["centroids"], final)
    return Segmentation(prepared, fits, k1, labels, paths)


def save_centroids(spark: SparkSession, path: str, fit: clustering.KMeansResult) -> None:
    """Write the centroids with their feature names (a model-sized JSON document)."""
    about = {"features": Z15, "k": fit.k, "centers": fit.centers.tolist(), "sizes": fit.sizes.tolist()}
    write_text(spark, path, json.dumps(about))


def load_centroids(spark: SparkSession, path: str) -> np.ndarray:
    return np.array(json.loads(read_text(spark, path))["centers"], dtype=float)


def segmentation_for(spark: SparkSession, data_dir: str) -> Segmentation:
    key = cache_key(spark, "segmentation", data_dir)
    if key not in _CACHE:
        _CACHE[key] = segment(spark, prepared_for(spark, data_dir), work_dir(spark, "segment"))
    return _CACHE[key]


def silhouettes_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouettes of the k = 2..10 clusterings, all scored in one blocked pass."""
    seg = segmentation_for(spark, data_dir)
    if seg.silhouettes is None:
        points = seg.prepared.scaled
        for k in SILHOUETTE_KS:
            points = clustering.assign(points, Z15, seg.fits[k].centers, f"_k{k}")
        labelings = [(str(k), f"_k{k}", k) for k in SILHOUETTE_KS]
        scores = clustering.silhouette_scores(points, Z15, labelings)
        seg.silhouettes = scores.select(
            F.col("labeling").cast("int").alias("k"), "silhouette"
        ).cache()
    return seg.silhouettes


# ---------------------------------------------------------------------------
# Jobs.


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows standardized with population statistics: (row_id, z_<feature>...)."""
    return prepared_for(spark, data_dir).scaled


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scaler: feature, position, n, mean, scale."""
    return prepared_for(spark, data_dir).stats.select("feature", "position", "n", "mean", "scale")


def _finite_sql(cols) -> str:
    return " AND ".join(f"coalesce(isfinite({c}), false)" for c in cols)


SCALER_STATISTICS_SQL = (
    "WITH c AS (SELECT * FROM track_catalog WHERE " + _finite_sql(FEAT15) + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i + 1} AS position, count(*) AS n, avg({c}) AS mean, "
        f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM c"
        for i, c in enumerate(FEAT15)
    )
)

PREPARE_FEATURES_SQL = (
    "WITH c AS (SELECT * FROM track_catalog WHERE " + _finite_sql(FEAT15) + "), "
    "s AS (SELECT " + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
        for c in FEAT15
    ) + " FROM c) SELECT row_index AS row_id, " + ", ".join(
        f"({c} - m_{c}) / s_{c} AS z_{c}" for c in FEAT15
    ) + " FROM c, s"
)


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; redelivered copies are identical, so any copy will do."""
    return requests.dropDuplicates([key])


def scale_requests(requests: DataFrame, params) -> DataFrame:
    """Scale request features by name with stored statistics; non-finite inputs give null."""
    return apply_scaler(distinct_requests(requests), params, keep=["request_id"], finite_only=True)


def scale_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked tracks of the request log, scaled with the catalogue's stored scaler."""
    params = prepared_for(spark, data_dir).params
    return scale_requests(read_table(spark, data_dir, "like_requests"), params)


SCALE_REQUEST_FEATURES_SQL = (
    "WITH c AS (SELECT * FROM track_catalog WHERE " + _finite_sql(FEAT15) + "), "
    "s AS (SELECT " + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
        for c in FEAT15
    ) + " FROM c), r AS (SELECT DISTINCT ON (request_id) * FROM like_requests) "
    "SELECT request_id, " + ", ".join(
        f"CASE WHEN isfinite({c}) THEN ({c} - m_{c}) / s_{c} END AS z_{c}" for c in FEAT15
    ) + " FROM r, s"
)


def segment_stability(spark: SparkSession, data_dir: str, other_seed: int = SEED + 1) -> DataFrame:
    """Adjusted Rand index between the final segmentation and a refit with another seed.

    Both labelings are computed on the same complete rows from their
    centroids (column arithmetic, no join). Values near 1 mean the segments
    do not depend on the random start.
    """
    seg = segmentation_for(spark, data_dir)
    points = clustering.prepare_points(seg.prepared.scaled, Z15, fit_partitions(seg.prepared.scaled))
    other = clustering.fit_kmeans(points, Z15, FINAL_K, other_seed)
    both = clustering.assign(seg.prepared.scaled, Z15, seg.fits[FINAL_K].centers, "_a")
    both = clustering.assign(both, Z15, other.centers, "_b")
    return evaluation.adjusted_rand_index(both, "_a", "_b").select(
        F.lit(FINAL_K).alias("k"), F.lit(SEED).alias("seed_a"), F.lit(other_seed).alias("seed_b"), "n_rows", "ari"
    )


def kmeans_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven k-means segments of the scaled features: (row_id, Cluster_KMeans).

    The elbow and silhouette curves that support the choice of k are computed with it.
    """
    silhouettes_for(spark, data_dir)
    return segmentation_for(spark, data_dir).labels


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10."""
    seg = segmentation_for(spark, data_dir)
    rows = [(1, seg.one_cluster_wcss)] + [(k, seg.fits[k].wcss) for k in ELBOW_KS if k >= 2]
    return spark.createDataFrame(rows, "k int, wcss double")


def silhouette_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the k-means clustering for k = 2..10."""
    return silhouettes_for(spark, data_dir)


def _pca_for(spark: SparkSession, data_dir: str):
    key = cache_key(spark, "pca", data_dir)
    if key not in _CACHE:
        prepared = prepared_for(spark, data_dir)
        model = pca.fit_pca(prepared.scaled, Z15, 5)
        path = os.path.join(work_dir(spark, "pca"), "components.parquet")
        parquet_sink(pca.project(prepared.scaled, model), path)
        _CACHE[key] = (model, spark.read.parquet(path))
    return _CACHE[key]


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the five leading principal components of the scaled features."""
    return _pca_for(spark, data_dir)[1]


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance of each of the five leading components, with running total."""
    return pca.explained_variance(spark, _pca_for(spark, data_dir)[0])
