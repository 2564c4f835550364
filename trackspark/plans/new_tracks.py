"""Jobs for tracks that arrive after the models were fitted, and for tracks that resemble a liked one.

New tracks come as raw CSV exports. They are compared with the catalogue first, then
placed in its stored segments; nothing is fitted again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.functions.numeric import finite_or_null
from trackspark.functions.text import clean_text_col
from trackspark.operators import clustering
from trackspark.operators.changes import changed_keys, save_fingerprints
from trackspark.operators.cleaning import cleaned_features
from trackspark.operators.features import NUMERIC_TYPES, apply_scaler, scaler_params
from trackspark.operators.running_distinct import add_files, counts, start_counts
from trackspark.plans import segmentation
from trackspark.plans.ingest import csv_export_rows
from trackspark.schema import FEAT15, INDEX_COL, LABEL_COL, Z15
from trackspark.session import work_dir
from trackspark.sources.catalog import drop_index_column, parquet_sink, read_catalog, read_table, select_existing


def save_segmenter(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the scaler (features in order) and the segment centroids fitted on the catalogue."""
    seg = segmentation.segmentation_for(spark, data_dir)
    parquet_sink(seg.prepared.stats, os.path.join(folder, "scaler.parquet"))
    segmentation.save_centroids(spark, os.path.join(folder, "centroids.json"), seg.fits[segmentation.FINAL_K])


def label_with_saved(spark: SparkSession, rows: DataFrame, folder: str, label: str = LABEL_COL) -> DataFrame:
    """Add the segment of each row, from its raw features and the copies saved in ``folder`` alone.

    Rows whose features aren't all finite must be left out before.
    """
    params = scaler_params(spark.read.parquet(os.path.join(folder, "scaler.parquet")))
    centers = segmentation.load_centroids(spark, os.path.join(folder, "centroids.json"))
    scaled = apply_scaler(rows, params, keep=rows.columns, finite_only=False)
    return clustering.assign(scaled, Z15, centers, label).select(*rows.columns, label)


def _saved_segmenter(spark: SparkSession, data_dir: str) -> str:
    folder = work_dir(spark, "segmenter")
    save_segmenter(spark, data_dir, folder)
    return folder


def kmeans_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete track's segment by the fitted model and by its saved and reloaded copy."""
    seg = segmentation.segmentation_for(spark, data_dir)
    again = label_with_saved(spark, seg.prepared.cleaned.select("row_id", *FEAT15), _saved_segmenter(spark, data_dir), "reloaded_cluster")
    return seg.labels.join(again.select("row_id", "reloaded_cluster"), "row_id")


def segment_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of the raw exports with the stored segment whose centroid is nearest.

    Records without fifteen finite model features have no segment and are left out.
    """
    finite = F.greatest(*[finite_or_null(c).isNull().cast("int") for c in FEAT15]) == 0
    return label_with_saved(spark, csv_export_rows(spark, data_dir).where(finite), _saved_segmenter(spark, data_dir))


def _as_text(column: str, kind: T.DataType) -> Column:
    """A column's value in a form that is the same for equal values of both tables; missing values are null."""
    if not isinstance(kind, NUMERIC_TYPES):
        return F.col(column).cast("string")
    number = F.col(column).cast("double")
    return F.when(~F.isnan(number), number + F.lit(0.0)).cast("string")


def drift_report(catalog: DataFrame, new: DataFrame) -> DataFrame:
    """Per common column: shares of missing values, new values the catalogue lacks, and the shift of the mean.

    ``shift`` is in population standard deviations of the catalogue column, over finite values; it is
    null where that deviation is 0 and for columns that aren't numeric.
    """
    kinds = {f.name: f.dataType for f in catalog.schema.fields if f.name in new.columns and f.name != INDEX_COL}

    def values(df: DataFrame, is_new: bool) -> DataFrame:
        cells = [
            F.struct(
                F.lit(c).alias("column"),
                _as_text(c, kind).alias("value"),
                (finite_or_null(c).cast("double") if isinstance(kind, NUMERIC_TYPES) else F.lit(None).cast("double")).alias("number"),
            )
            for c, kind in kinds.items()
        ]
        return df.select(F.inline(F.array(*cells))).withColumn("is_new", F.lit(is_new))

    both = values(catalog, False).unionByName(values(new, True))
    # One row per distinct value comes first: frequent values are combined before they are shuffled.
    new_row, old_row = F.col("is_new"), ~F.col("is_new")
    per_value = both.groupBy("column", "value").agg(F.count_if(new_row).alias("n_new"), F.count_if(old_row).alias("n_old"), F.first("number").alias("number"))
    missing = F.col("value").isNull()

    def mean(n: str) -> Column:
        return F.try_divide(F.sum(F.col("number") * F.col(n)), F.sum(F.when(F.col("number").isNotNull(), F.col(n))))

    def missing_share(n: str) -> Column:
        return F.try_divide(F.sum(F.when(missing, F.col(n)).otherwise(0)), F.sum(n))

    sums = per_value.groupBy("column").agg(
        missing_share("n_old").alias("missing_catalog"),
        missing_share("n_new").alias("missing_new"),
        F.count_if(~missing & (F.col("n_old") == 0)).alias("n_unseen"),
        mean("n_old").alias("mean_catalog"),
        mean("n_new").alias("mean_new"),
    )
    deviations = [F.stddev_pop(finite_or_null(c)) if isinstance(kind, NUMERIC_TYPES) else F.lit(None).cast("double") for c, kind in kinds.items()]
    spread = catalog.agg(F.array(*[F.struct(F.lit(c).alias("column"), d.alias("deviation")) for c, d in zip(kinds, deviations)]).alias("all"))
    shift = F.when(F.col("deviation") != 0, (F.col("mean_new") - F.col("mean_catalog")) / F.col("deviation"))
    report = spread.select(F.inline("all")).join(sums, "column", "left").withColumn("shift", shift)
    return report.withColumn("n_unseen", F.coalesce("n_unseen", F.lit(0))).drop("deviation")


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw exports differ from the catalogue, column by column."""
    return drift_report(read_catalog(spark, data_dir), csv_export_rows(spark, data_dir))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks, by title and artist, that would be added, removed or changed if the raw exports replaced the catalogue."""
    catalog, new = read_catalog(spark, data_dir), csv_export_rows(spark, data_dir)
    columns = select_existing(new, drop_index_column(catalog).columns).columns
    folder = work_dir(spark, "versions")
    paths = [os.path.join(folder, name) for name in ("catalog", "exports")]
    for rows, path in zip((catalog, new), paths):
        save_fingerprints(rows, ["Title", "Artist"], columns, path)
    return changed_keys(spark, *paths, ["Title", "Artist"]).withColumnRenamed("n_old", "n_catalog")


def incremental_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist summary after each export file that is added to the catalogue, every file being read once."""
    path = os.path.join(work_dir(spark, "summary"), "counts")
    names = {"artists": "Artist", "albums": "Album", "tracks": "Track"}

    def cleaned(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(*more, *[clean_text_col(c).alias(name) for name, c in names.items()])

    start_counts(cleaned(read_catalog(spark, data_dir)), list(names), path)
    files = read_table(spark, data_dir, "track_csv_lines").select("file_name")
    add_files(spark, cleaned(csv_export_rows(spark, data_dir), "file_name"), files, list(names), path)
    return counts(spark, list(names), path).withColumn("tracks_per_artist", F.try_divide("n_rows", "n_artists"))
