"""Operators over labelled tracks: sizes, profiles, rescaled profiles, label joins, box plots.

Profiles are one row per segment, so min/max rescaling across segments is
a window over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackspark.operators.quantiles import box_outliers, box_stats


class AlignmentError(ValueError):
    """Raised when features and labels do not cover the same rows."""


def cluster_sizes(df: DataFrame, label: str) -> DataFrame:
    """(Cluster, n): rows per label, the label shown as text."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col(label).cast("string").alias("Cluster"), "n")
    )


def cluster_profiles(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each (unscaled) column per label."""
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(*[F.avg(c).alias(c) for c in cols])


def minmax_profiles(profiles: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) across segments per column; 0 when constant or missing.

    The profiles table has one row per segment, so the unpartitioned window
    holds at most k rows.
    """
    whole = Window.partitionBy()
    outs = []
    for c in cols:
        lo, hi = F.min(c).over(whole), F.max(c).over(whole)
        outs.append(F.coalesce(F.when(hi > lo, (F.col(c) - lo) / (hi - lo)), F.lit(0.0)).alias(c))
    return profiles.select(F.col(label).cast("string").alias("Cluster"), *outs)


def unpivot_metrics(profiles: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Wide profiles to (Cluster, metric, value), nulls kept."""
    return profiles.select(
        F.col(label).cast("string").alias("Cluster"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])),
    )


def members(df: DataFrame, label: str, value: int, cols: Sequence[str]) -> DataFrame:
    """Rows of one segment (a filter the Parquet scan can take)."""
    return df.where(F.col(label) == F.lit(value)).select(*cols)


def attach_labels(df: DataFrame, labels: DataFrame, on: str = "row_id") -> DataFrame:
    """Rows of ``df`` with their label; rows without a label are left out."""
    return df.join(labels, on, "inner")


def align_features_labels(features: DataFrame, labels: DataFrame, on: str = "row_id") -> DataFrame:
    """Pair features with labels by row identity; raise when either side has rows the other lacks."""
    only_features = features.select(on).join(labels.select(on), on, "left_anti").limit(1).count()
    only_labels = labels.select(on).join(features.select(on), on, "left_anti").limit(1).count()
    if only_features or only_labels:
        raise AlignmentError(
            "feature and label rows differ: "
            f"{'features without labels' if only_features else ''}"
            f"{' and ' if only_features and only_labels else ''}"
            f"{'labels without features' if only_labels else ''}"
        )
    return labels.join(features, on, "inner")


def _long_features(df: DataFrame, label: str, cols: Sequence[str], id_col: str) -> DataFrame:
    return df.select(
        label,
        id_col,
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])),
    )


def feature_box_stats(df: DataFrame, label: str, cols: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """Box-plot statistics of every column within every segment."""
    long = _long_features(df, label, cols, id_col)
    return box_stats(long, [label, "column"], "value")


def feature_outliers(df: DataFrame, label: str, cols: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """(label, column, row id, value) of the points drawn beyond the whiskers."""
    long = _long_features(df, label, cols, id_col)
    stats = box_stats(long, [label, "column"], "value")
    return box_outliers(long, stats, [label, "column"], "value").select(label, "column", id_col, "value")


def artist_segment_mix(df: DataFrame, artist: str, label: str) -> DataFrame:
    """(artist, segment, n_tracks, n_artist_tracks, share) for artists with more than one row.

    Rows are first counted per (artist, segment), so even an artist holding a
    large part of the table reaches the per-artist step as at most one row per
    segment; the per-artist totals are summed from those counts.
    """
    pairs = df.where(F.col(artist).isNotNull()).groupBy(artist, label).agg(F.count(F.lit(1)).alias("n_tracks"))
    totals = pairs.groupBy(artist).agg(F.sum("n_tracks").alias("n_artist_tracks")).where(F.col("n_artist_tracks") > 1)
    return pairs.join(totals, artist, "inner").select(
        artist, F.col(label).alias("segment"), "n_tracks", "n_artist_tracks",
        (F.col("n_tracks") / F.col("n_artist_tracks")).alias("share"),
    )
