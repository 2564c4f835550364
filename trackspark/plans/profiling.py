"""Catalogue profiling jobs: the cleaned view, data quality cards and exploratory tables.

Each job takes a session and the folder holding ``track_catalog.parquet`` and
returns a lazy DataFrame. Where a job's result can be stated in plain SQL, the
statement sits beside it as ``<NAME>_SQL``: DuckDB SQL over the raw table
``track_catalog``, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators import explore, quality
from trackspark.operators.quantiles import box_outliers, box_stats
from trackspark.schema import FEAT15, INDEX_COL, TOP_METRICS6
from trackspark.sources.catalog import catalog_view, read_catalog, with_row_id

# ---------------------------------------------------------------------------
# SQL helpers: the same cleaning rules, stated for DuckDB.
#
# NaN is tested as "not finite and not infinite" rather than with isnan():
# Parquet min/max statistics leave NaN out, and DuckDB folds isnan() to false
# from those statistics, which would miss real NaN values.


def _clean_sql(col: str) -> str:
    return f"translate({col}, '$\\_', 'S/ ')"


def _nan_null_sql(col: str) -> str:
    return f"CASE WHEN (NOT isfinite({col}) AND NOT isinf({col})) THEN NULL ELSE {col} END"


_RAW_COLUMNS = [
    ("row_index", "bigint"), ("Artist", "string"), ("Url_audio", "string"), ("Track", "string"),
    ("Album", "string"), ("Album_type", "string"), ("Uri", "string"), ("Danceability", "double"),
    ("Energy", "double"), ("Key", "double"), ("Loudness", "double"), ("Speechiness", "double"),
    ("Acousticness", "double"), ("Instrumentalness", "double"), ("Liveness", "double"),
    ("Valence", "double"), ("Tempo", "double"), ("Duration_ms", "double"), ("Url_video", "string"),
    ("Title", "string"), ("Channel", "string"), ("Views", "double"), ("Likes", "double"),
    ("Comments", "double"), ("Description", "string"), ("Licensed", "boolean"),
    ("official_video", "boolean"), ("Stream", "double"),
]


def _missing_sql(col: str, typ: str) -> str:
    if typ == "double":
        return f'("{col}" IS NULL OR (NOT isfinite("{col}") AND NOT isinf("{col}")))'
    return f'("{col}" IS NULL)'


def _finite_sql(cols: list[str]) -> str:
    return " AND ".join(f'coalesce(isfinite("{c}"), false)' for c in cols)


# ---------------------------------------------------------------------------
# The cleaned view.


def clean_catalog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row with text cleaned, NaN as null and duration in minutes."""
    return catalog_view(read_catalog(spark, data_dir))


CLEAN_CATALOG_VIEW_SQL = "SELECT row_index AS row_id, " + ", ".join(
    (
        f"{_clean_sql(c)} AS {c}"
        if c in ("Artist", "Track", "Album", "Title", "Channel")
        else (f"{_nan_null_sql(c)} AS {c}" if t == "double" else c)
    )
    for c, t in _RAW_COLUMNS[1:]
) + f", {_nan_null_sql('Duration_ms')} / 60000.0 AS Duration_min FROM track_catalog"


# ---------------------------------------------------------------------------
# Data quality.


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and logical size of the catalogue."""
    return quality.table_overview(read_catalog(spark, data_dir))


def _bytes_sql(c: str, t: str) -> str:
    if t == "string":
        return f'coalesce(sum(strlen("{c}")), 0)'
    width = 1 if t == "boolean" else 8
    return f'count("{c}") * {width}'


TABLE_OVERVIEW_SQL = (
    "SELECT count(*) AS n_rows, "
    + f"{len(_RAW_COLUMNS)} AS n_cols, CAST("
    + " + ".join(_bytes_sql(c, t) for c, t in _RAW_COLUMNS)
    + " AS DOUBLE) / 1048576.0 AS logical_mb FROM track_catalog"
)


def schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, kind, kind frequency and non-missing values of every column."""
    return quality.schema_census(read_catalog(spark, data_dir))


def _kind(t: str) -> str:
    return {"bigint": "numeric", "double": "numeric", "string": "text", "boolean": "boolean"}[t]


SCHEMA_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, '{_kind(t)}' AS kind, "
    f"{sum(1 for _, t2 in _RAW_COLUMNS if _kind(t2) == _kind(t))} AS n_of_kind, "
    f"count_if(NOT {_missing_sql(c, t)}) AS non_null FROM track_catalog"
    for c, t in _RAW_COLUMNS
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per catalogue column."""
    return quality.null_counts(read_catalog(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({_missing_sql(c, t)}) AS n_null FROM track_catalog"
    for c, t in _RAW_COLUMNS
)


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, from fewest to most."""
    return quality.null_ranking(quality.null_counts(read_catalog(spark, data_dir)))


NULL_RANKING_SQL = (
    'SELECT "column", n_null, CAST(row_number() OVER (ORDER BY n_null, "column") AS INTEGER) AS rank '
    f"FROM ({NULL_COUNTS_SQL}) WHERE n_null > 0"
)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row on every column but the leftover index."""
    return quality.duplicate_count(read_catalog(spark, data_dir), exclude=[INDEX_COL])


_DUP_COLS = ", ".join(f'"{c}"' for c, _ in _RAW_COLUMNS[1:])
DUPLICATE_ROW_COUNT_SQL = (
    "SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT "
    + _DUP_COLS
    + " FROM track_catalog)) AS BIGINT) AS n_duplicates FROM track_catalog"
)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells, columns with gaps and completeness over all but the index."""
    return quality.quality_summary(read_catalog(spark, data_dir), exclude=[INDEX_COL])


_Q_COLS = _RAW_COLUMNS[1:]
QUALITY_SUMMARY_SQL = (
    "SELECT CAST(" + " + ".join(f"m{i}" for i in range(len(_Q_COLS))) + " AS BIGINT) AS null_cells, "
    "CAST(" + " + ".join(f"(m{i} > 0)::INT" for i in range(len(_Q_COLS))) + " AS INTEGER) AS cols_with_nulls, "
    f"CASE WHEN n > 0 THEN 100.0 * (1 - ("
    + " + ".join(f"m{i}" for i in range(len(_Q_COLS)))
    + f") / (n * {len(_Q_COLS)}.0)) END AS completeness_pct FROM (SELECT count(*) AS n, "
    + ", ".join(f"count_if({_missing_sql(c, t)}) AS m{i}" for i, (c, t) in enumerate(_Q_COLS))
    + " FROM track_catalog)"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, gaps, completeness grade and a preview per column."""
    return quality.column_profile(read_catalog(spark, data_dir), order_col=INDEX_COL)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column before and after keeping rows complete on the model features."""
    return quality.cleaning_audit(read_catalog(spark, data_dir), FEAT15, exclude=[INDEX_COL])


CLEANING_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({_missing_sql(c, t)}) AS nulls_before, "
    f"count_if({_missing_sql(c, t)} AND {_finite_sql(FEAT15)}) AS nulls_after FROM track_catalog"
    for c, t in _Q_COLS
)


def feature_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fifteen model features exist as numeric columns; fail naming any that do not."""
    from trackspark.operators.features import check_feature_schema

    return check_feature_schema(read_catalog(spark, data_dir), FEAT15)


# ---------------------------------------------------------------------------
# Summaries and group statistics.

_DESCRIBE_COLS = FEAT15 + ["Duration_min"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the model features and duration in minutes."""
    return explore.describe_numeric(clean_catalog_view(spark, data_dir), _DESCRIBE_COLS)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric, with sketch quartiles for very large inputs."""
    return explore.describe_numeric(clean_catalog_view(spark, data_dir), _DESCRIBE_COLS, approx=True)


def _describe_one_sql(name: str, expr: str) -> str:
    v = f"CASE WHEN (NOT isfinite({expr}) AND NOT isinf({expr})) THEN NULL ELSE {expr} END"
    return (
        f"SELECT '{name}' AS \"column\", count({v}) AS count, avg({v}) AS mean, "
        f"stddev_samp({v}) AS std, min({v}) AS min, "
        f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM track_catalog"
    )


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    [_describe_one_sql(c, f'"{c}"') for c in FEAT15]
    + [_describe_one_sql("Duration_min", '"Duration_ms" / 60000.0')]
)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists, albums, tracks and rows per artist after text cleaning."""
    return explore.catalog_summary(clean_catalog_view(spark, data_dir)).select(
        "n_artists", "n_albums", "n_tracks", "tracks_per_artist"
    )


CATALOG_SUMMARY_SQL = (
    f"SELECT count(DISTINCT {_clean_sql('Artist')}) AS n_artists, "
    f"count(DISTINCT {_clean_sql('Album')}) AS n_albums, "
    f"count(DISTINCT {_clean_sql('Track')}) AS n_tracks, "
    f"CASE WHEN count(DISTINCT {_clean_sql('Artist')}) > 0 THEN "
    f"count(*) / count(DISTINCT {_clean_sql('Artist')}) END AS tracks_per_artist FROM track_catalog"
)


def approx_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist card from approximate distinct counts (about 1% relative error)."""
    return explore.catalog_summary(clean_catalog_view(spark, data_dir), exact=False)


def headline_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averages behind the dashboard's headline cards."""
    raw = read_catalog(spark, data_dir)
    return explore.column_means(
        raw,
        {
            "mean_views": "Views",
            "mean_stream": "Stream",
            "mean_likes": "Likes",
            "mean_comments": "Comments",
            "mean_duration_min": F.col("Duration_ms") / F.lit(60000.0),
            "mean_energy": "Energy",
            "mean_danceability": "Danceability",
            "mean_valence": "Valence",
        },
    )


HEADLINE_MEANS_SQL = "SELECT " + ", ".join(
    f"avg({_nan_null_sql(e)}) AS {n}"
    for n, e in [
        ("mean_views", "Views"), ("mean_stream", "Stream"), ("mean_likes", "Likes"),
        ("mean_comments", "Comments"), ("mean_duration_min", "(Duration_ms / 60000.0)"),
        ("mean_energy", "Energy"), ("mean_danceability", "Danceability"), ("mean_valence", "Valence"),
    ]
) + " FROM track_catalog"


def tracks_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaned artist name."""
    return explore.value_counts(clean_catalog_view(spark, data_dir), "Artist")


TRACKS_PER_ARTIST_SQL = (
    f"SELECT {_clean_sql('Artist')} AS Artist, count(*) AS n FROM track_catalog "
    "WHERE Artist IS NOT NULL GROUP BY 1"
)


def album_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each album type among rows that have one."""
    return explore.value_shares(read_catalog(spark, data_dir), "Album_type")


ALBUM_TYPE_SHARES_SQL = (
    "SELECT Album_type, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM track_catalog "
    "WHERE Album_type IS NOT NULL GROUP BY Album_type"
)


def top_channels_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten channels with the most total views."""
    return explore.top_groups_by_sum(
        clean_catalog_view(spark, data_dir), "Channel", "Views", 10, "total_views"
    )


TOP_CHANNELS_BY_VIEWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_views DESC, Channel) AS INTEGER) AS rank, "
    "Channel, total_views FROM ("
    f"SELECT {_clean_sql('Channel')} AS Channel, coalesce(sum({_nan_null_sql('Views')}), 0.0) AS total_views "
    "FROM track_catalog WHERE Channel IS NOT NULL GROUP BY 1) "
    "ORDER BY total_views DESC, Channel LIMIT 10"
)


def engagement_by_official_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views, likes and comments of official versus other videos."""
    return explore.group_means(
        read_catalog(spark, data_dir),
        "official_video",
        {"mean_views": "Views", "mean_likes": "Likes", "mean_comments": "Comments"},
    )


ENGAGEMENT_BY_OFFICIAL_VIDEO_SQL = (
    f"SELECT official_video, avg({_nan_null_sql('Views')}) AS mean_views, "
    f"avg({_nan_null_sql('Likes')}) AS mean_likes, avg({_nan_null_sql('Comments')}) AS mean_comments "
    "FROM track_catalog WHERE official_video IS NOT NULL GROUP BY 1"
)


def engagement_by_licensed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views, likes and streams of licensed versus unlicensed videos."""
    return explore.group_means(
        read_catalog(spark, data_dir),
        "Licensed",
        {"mean_views": "Views", "mean_likes": "Likes", "mean_stream": "Stream"},
    )


ENGAGEMENT_BY_LICENSED_SQL = (
    f"SELECT Licensed, avg({_nan_null_sql('Views')}) AS mean_views, "
    f"avg({_nan_null_sql('Likes')}) AS mean_likes, avg({_nan_null_sql('Stream')}) AS mean_stream "
    "FROM track_catalog WHERE Licensed IS NOT NULL GROUP BY 1"
)


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks and mean engagement per album type, official video and licence, with all subtotals."""
    means = {"mean_views": "Views", "mean_likes": "Likes", "mean_comments": "Comments", "mean_stream": "Stream"}
    return explore.mean_cube(read_catalog(spark, data_dir), ["Album_type", "official_video", "Licensed"], means, "n_tracks")


ENGAGEMENT_CUBE_SQL = (
    "SELECT grouping(Album_type) = 0 AS by_album_type, grouping(official_video) = 0 AS by_official_video, grouping(Licensed) = 0 AS by_licensed, "
    "Album_type, official_video, Licensed, count(*) AS n_tracks, "
    + ", ".join(f"avg({_nan_null_sql(c)}) AS mean_{c.lower()}" for c in ("Views", "Likes", "Comments", "Stream"))
    + " FROM track_catalog GROUP BY CUBE (Album_type, official_video, Licensed)"
)


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per musical key, with its note name."""
    return explore.key_distribution(read_catalog(spark, data_dir))


KEY_DISTRIBUTION_SQL = (
    "SELECT Key, CASE WHEN Key >= 0 AND Key <= 11 AND Key = floor(Key) THEN "
    "['C','C#','D','D#','E','F','F#','G','G#','A','A#','B'][CAST(Key AS INTEGER) + 1] "
    "ELSE CAST(Key AS VARCHAR) END AS name, count(*) AS n FROM track_catalog "
    "WHERE Key IS NOT NULL AND NOT (NOT isfinite(Key) AND NOT isinf(Key)) GROUP BY Key"
)


# ---------------------------------------------------------------------------
# Rankings and samples.


def top_tracks_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five top rows for each of six popularity and audio metrics."""
    return explore.top_rows_per_metric(clean_catalog_view(spark, data_dir), TOP_METRICS6, 5)


def _top_per_metric_sql(metrics: list[str], n: int) -> str:
    parts = []
    for m in metrics:
        parts.append(
            f"SELECT '{m}' AS metric, row_index AS row_id, {_clean_sql('Artist')} AS Artist, "
            f"{_clean_sql('Track')} AS Track, {_nan_null_sql(m)} AS value FROM track_catalog"
        )
    return (
        "SELECT metric, CAST(rank AS INTEGER) AS rank, row_id, Artist, Track, value FROM ("
        "SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, row_id) AS rank "
        f"FROM ({' UNION ALL '.join(parts)})) WHERE rank <= {n}"
    )


TOP_TRACKS_BY_METRIC_SQL = _top_per_metric_sql(TOP_METRICS6, 5)


def top_complete_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten by each engagement metric, then entries without artist, track or metric dropped."""
    top = explore.top_rows_per_metric(
        clean_catalog_view(spark, data_dir), ["Views", "Likes", "Comments", "Stream"], 10
    )
    return top.where(
        F.col("Artist").isNotNull() & F.col("Track").isNotNull() & F.col("value").isNotNull()
    )


TOP_COMPLETE_TRACKS_SQL = (
    "SELECT * FROM (" + _top_per_metric_sql(["Views", "Likes", "Comments", "Stream"], 10) + ") "
    "WHERE Artist IS NOT NULL AND Track IS NOT NULL AND value IS NOT NULL"
)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with the most catalogue rows."""
    return explore.top_values(clean_catalog_view(spark, data_dir), "Artist", 10)


TOP_ARTISTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, Artist) AS INTEGER) AS rank, Artist, n FROM ("
    f"SELECT {_clean_sql('Artist')} AS Artist, count(*) AS n FROM track_catalog "
    "WHERE Artist IS NOT NULL GROUP BY 1) ORDER BY n DESC, Artist LIMIT 10"
)


def sample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five catalogue rows drawn with seed 42."""
    raw = with_row_id(read_catalog(spark, data_dir))
    return explore.sample_rows(raw.select("row_id", "Artist", "Track", "Title"), 5, 42)


def repeated_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of artists with more than one row."""
    view = clean_catalog_view(spark, data_dir).select("row_id", "Artist", "Duration_min")
    return explore.keep_repeated_groups(view, "Artist", 2).select("row_id", "Artist", "Duration_min")


_ARTIST_ROWS_SQL = (
    f"SELECT row_index AS row_id, {_clean_sql('Artist')} AS Artist, "
    f"{_nan_null_sql('Duration_ms')} / 60000.0 AS Duration_min FROM track_catalog"
)
REPEATED_ARTIST_ROWS_SQL = (
    f"SELECT row_id, Artist, Duration_min FROM ({_ARTIST_ROWS_SQL}) r "
    f"WHERE Artist IN (SELECT Artist FROM ({_ARTIST_ROWS_SQL}) WHERE Artist IS NOT NULL "
    "GROUP BY Artist HAVING count(*) >= 2)"
)


def _top_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    view = clean_catalog_view(spark, data_dir).select("row_id", "Artist", "Duration_min")
    repeated = explore.keep_repeated_groups(view, "Artist", 2)
    return explore.keep_top_groups(repeated, "Artist", 20).select("row_id", "Artist", "Duration_min")


def top_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the twenty most frequent artists among those with more than one row."""
    return _top_artist_rows(spark, data_dir)


TOP_ARTIST_ROWS_SQL = (
    f"SELECT row_id, Artist, Duration_min FROM ({_ARTIST_ROWS_SQL}) r WHERE Artist IN ("
    f"SELECT Artist FROM ({_ARTIST_ROWS_SQL}) WHERE Artist IS NOT NULL GROUP BY Artist "
    "HAVING count(*) >= 2 ORDER BY count(*) DESC, Artist LIMIT 20)"
)


def top_artist_duration_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of duration in minutes for the top twenty artists."""
    return box_stats(_top_artist_rows(spark, data_dir), ["Artist"], "Duration_min")


def top_artist_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks a duration box plot of the top artists draws beyond its whiskers."""
    rows = _top_artist_rows(spark, data_dir)
    stats = box_stats(rows, ["Artist"], "Duration_min")
    return box_outliers(rows, stats, ["Artist"], "Duration_min").select(
        "Artist", "row_id", "Duration_min"
    )


_BOX_SQL = (
    "WITH r AS (" + TOP_ARTIST_ROWS_SQL + " ), v AS (SELECT * FROM r WHERE Duration_min IS NOT NULL), "
    "q AS (SELECT Artist, count(*) AS n, quantile_cont(Duration_min, 0.25) AS q1, "
    "quantile_cont(Duration_min, 0.5) AS median, quantile_cont(Duration_min, 0.75) AS q3 "
    "FROM v GROUP BY Artist), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)"
)
TOP_ARTIST_DURATION_BOX_SQL = (
    _BOX_SQL + " SELECT f.Artist, f.n, f.q1, f.median, f.q3, "
    "min(CASE WHEN v.Duration_min >= f.lo_f THEN v.Duration_min END) AS whisker_lo, "
    "max(CASE WHEN v.Duration_min <= f.hi_f THEN v.Duration_min END) AS whisker_hi "
    "FROM f JOIN v ON f.Artist = v.Artist GROUP BY f.Artist, f.n, f.q1, f.median, f.q3"
)
TOP_ARTIST_DURATION_OUTLIERS_SQL = (
    _BOX_SQL + " SELECT v.Artist, v.row_id, v.Duration_min FROM v JOIN f ON v.Artist = f.Artist "
    "WHERE v.Duration_min < f.lo_f OR v.Duration_min > f.hi_f"
)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete value pair behind the three scatter plots."""
    raw = with_row_id(read_catalog(spark, data_dir))
    return explore.scatter_points(
        raw, [("Views", "Stream"), ("Danceability", "Energy"), ("Loudness", "Energy")]
    )


SCATTER_POINTS_SQL = " UNION ALL ".join(
    f"SELECT '{x}|{y}' AS pair, row_index AS row_id, {x} AS x, {y} AS y FROM track_catalog "
    f"WHERE {x} IS NOT NULL AND NOT (NOT isfinite({x}) AND NOT isinf({x})) AND {y} IS NOT NULL AND NOT (NOT isfinite({y}) AND NOT isinf({y}))"
    for x, y in [("Views", "Stream"), ("Danceability", "Energy"), ("Loudness", "Energy")]
)

