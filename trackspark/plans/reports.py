"""Reports and dashboards as materialized tables.

A dashboard only ever needs aggregates, so each report computes its section
tables on the cluster, writes them as Parquet under one report folder and
returns an index of what it wrote: (section, name, path, n_rows). A
front end reads those small tables instead of the catalogue.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackspark.operators import explore, quality, segments, stats
from trackspark.operators.quantiles import box_stats
from trackspark.plans import profiling, segmentation
from trackspark.schema import AUDIO9, DENSITY6, ENGAGE4, FEAT15, HEATMAP14, INDEX_COL, LABEL_COL, RADAR6
from trackspark.session import work_dir
from trackspark.sources.catalog import parquet_sink, read_catalog

INDEX_SCHEMA = "section string, name string, path string, n_rows long"


def materialize(spark: SparkSession, folder: str, sections: list[tuple[str, str, Callable[[], DataFrame]]]) -> DataFrame:
    """Write every (section, name, builder) table under ``folder`` and index them."""
    rows = []
    for section, name, build in sections:
        path = os.path.join(folder, section, f"{name}.parquet")
        parquet_sink(build(), path)
        n = spark.read.parquet(path).count()
        rows.append((section, name, path, n))
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview, statistics, distributions, artist and album counts, rankings, group means, correlations."""
    raw = read_catalog(spark, data_dir)
    view = profiling.clean_catalog_view(spark, data_dir)
    sections = [
        ("overview", "shape", lambda: quality.table_overview(raw)),
        ("overview", "schema", lambda: quality.schema_census(raw)),
        ("overview", "missing", lambda: quality.null_counts(raw)),
        ("statistics", "describe", lambda: explore.describe_numeric(view, FEAT15 + ["Duration_min"])),
        ("distributions", "histograms", lambda: stats.histogram(view, AUDIO9 + ["Duration_min"], 30)),
        ("distributions", "density_curves", lambda: stats.kde_curve(view, AUDIO9 + ["Duration_min"], 200, 30)),
        ("artists", "top_artists", lambda: explore.top_values(view, "Artist", 10)),
        ("artists", "tracks_per_artist", lambda: explore.value_counts(view, "Artist")),
        ("artists", "top_artist_duration_box", lambda: box_stats(profiling._top_artist_rows(spark, data_dir), ["Artist"], "Duration_min")),
        ("albums", "album_type_shares", lambda: explore.value_shares(raw, "Album_type")),
        ("rankings", "top_tracks", lambda: explore.top_rows_per_metric(view, ["Views", "Stream", "Danceability", "Energy", "Speechiness", "Instrumentalness"], 5)),
        ("rankings", "top_channels", lambda: explore.top_groups_by_sum(view, "Channel", "Views", 10, "total_views")),
        ("groups", "by_official_video", lambda: explore.group_means(raw, "official_video", {"mean_views": "Views", "mean_likes": "Likes", "mean_comments": "Comments"})),
        ("groups", "by_licensed", lambda: explore.group_means(raw, "Licensed", {"mean_views": "Views", "mean_likes": "Likes", "mean_stream": "Stream"})),
        ("keys", "key_distribution", lambda: explore.key_distribution(raw)),
        ("correlations", "engagement", lambda: stats.correlation_matrix(raw, ["Views", "Likes", "Comments"])),
        ("correlations", "all_numeric", lambda: stats.correlation_matrix(view, FEAT15 + ["Duration_min"])),
        ("correlations", "stream_ranking", lambda: stats.corr_with_target(raw, AUDIO9, "Stream")),
        ("scatter", "points", lambda: explore.scatter_points(view, [("Views", "Stream"), ("Danceability", "Energy"), ("Loudness", "Energy")])),
    ]
    return materialize(spark, work_dir(spark, "exploratory-report"), sections)


def quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary cards, column profiles, top lists and the per-feature charts of the quality dashboard."""
    raw = read_catalog(spark, data_dir)
    view = profiling.clean_catalog_view(spark, data_dir)
    sections = [
        ("cards", "quality", lambda: quality.quality_summary(raw, exclude=[INDEX_COL])),
        ("cards", "overview", lambda: quality.table_overview(raw)),
        ("cards", "artists", lambda: explore.catalog_summary(view)),
        ("cards", "headline_means", lambda: profiling.headline_means(spark, data_dir)),
        ("columns", "profile", lambda: quality.column_profile(raw, order_col=INDEX_COL)),
        ("columns", "missing_ranking", lambda: quality.null_ranking(quality.null_counts(raw))),
        ("columns", "duplicates", lambda: quality.duplicate_count(raw, exclude=[INDEX_COL])),
        ("top", "artists", lambda: explore.top_values(view, "Artist", 10)),
        ("top", "tracks_by_metric", lambda: profiling.top_complete_tracks(spark, data_dir)),
        # Every dropdown choice at once: one histogram table for all audio features,
        # one 2-D grid for every feature pair, both correlation panels.
        ("charts", "feature_histograms", lambda: stats.histogram(raw, AUDIO9, 30)),
        ("charts", "feature_pair_density", lambda: stats.density_grid(raw, DENSITY6, 20)),
        ("charts", "key_distribution", lambda: explore.key_distribution(raw)),
        ("charts", "engagement_correlations", lambda: stats.correlation_matrix(raw, ENGAGE4, listwise=True)),
        ("charts", "audio_correlations", lambda: stats.correlation_matrix(raw, AUDIO9, listwise=True)),
    ]
    return materialize(spark, work_dir(spark, "quality-dashboard"), sections)


def cluster_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes, radar and heat map profiles, mean engagement per segment and the profile table."""
    seg = segmentation.segmentation_for(spark, data_dir)
    clustered = seg.prepared.cleaned.join(seg.labels, "row_id")
    profiles = segments.cluster_profiles(clustered, LABEL_COL, FEAT15)
    sections = [
        ("segments", "sizes", lambda: segments.cluster_sizes(clustered, LABEL_COL)),
        ("segments", "profiles", lambda: profiles),
        ("segments", "radar", lambda: segments.minmax_profiles(profiles, LABEL_COL, RADAR6)),
        ("segments", "heatmap", lambda: segments.minmax_profiles(profiles, LABEL_COL, HEATMAP14)),
        ("segments", "engagement", lambda: segments.unpivot_metrics(profiles, LABEL_COL, ENGAGE4)),
        ("segments", "box_stats", lambda: segments.feature_box_stats(clustered, LABEL_COL, FEAT15)),
    ]
    return materialize(spark, work_dir(spark, "cluster-dashboard"), sections)

