"""Correlation and distribution jobs over the catalogue, with their DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.functions.numeric import duration_minutes
from trackspark.operators import stats
from trackspark.schema import AUDIO9, DENSITY6, ENGAGE4, FEAT15
from trackspark.sources.catalog import read_catalog


def _fin(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _corr_sql(cols: list[str], listwise: bool) -> str:
    where = (" WHERE " + " AND ".join(f"coalesce(isfinite({c}), false)" for c in cols)) if listwise else ""
    inner = "SELECT " + ", ".join(f"{_fin(c)} AS {c}" for c in cols) + " FROM track_catalog" + where
    parts = []
    for x in cols:
        for y in cols:
            parts.append(
                f"SELECT '{x}' AS col_x, '{y}' AS col_y, CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
                f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr FROM v"
            )
    return f"WITH v AS ({inner}) " + " UNION ALL ".join(parts)


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the fifteen features, each cell over the rows where that pair is finite."""
    return stats.correlation_matrix(read_catalog(spark, data_dir), FEAT15)


PAIRWISE_CORRELATIONS_SQL = _corr_sql(FEAT15, listwise=False)


def engagement_correlations_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of views, likes, comments and streams over rows finite in all four."""
    return stats.correlation_matrix(read_catalog(spark, data_dir), ENGAGE4, listwise=True)


ENGAGEMENT_CORRELATIONS_FINITE_SQL = _corr_sql(ENGAGE4, listwise=True)


def audio_correlations_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the nine audio features over rows finite in all nine."""
    return stats.correlation_matrix(read_catalog(spark, data_dir), AUDIO9, listwise=True)


AUDIO_CORRELATIONS_FINITE_SQL = _corr_sql(AUDIO9, listwise=True)


def stream_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features ranked by their signed correlation with streams."""
    return stats.corr_with_target(read_catalog(spark, data_dir), AUDIO9, "Stream")


STREAM_FEATURE_RANKING_SQL = (
    "WITH v AS (SELECT " + ", ".join(f"{_fin(c)} AS {c}" for c in AUDIO9 + ["Stream"]) + " FROM track_catalog), "
    "c AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CASE WHEN regr_sxx(Stream, {c}) * regr_syy(Stream, {c}) > 0 THEN "
        f"regr_sxy(Stream, {c}) / sqrt(regr_sxx(Stream, {c}) * regr_syy(Stream, {c})) END AS corr FROM v"
        for c in AUDIO9
    ) + ") SELECT feature, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c"
)

_HIST_COLS = AUDIO9 + ["Duration_min"]


def _with_minutes(df: DataFrame) -> DataFrame:
    return df.withColumn("Duration_min", duration_minutes("Duration_ms"))


def audio_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of each audio feature and of duration in minutes."""
    return stats.histogram(_with_minutes(read_catalog(spark, data_dir)), _HIST_COLS, 30)


def _long_finite_sql(cols: list[str]) -> str:
    exprs = {c: c for c in cols}
    exprs["Duration_min"] = "(Duration_ms / 60000.0)"
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {exprs[c]} AS value FROM track_catalog WHERE coalesce(isfinite({exprs[c]}), false)"
        for c in cols
    )


def _bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    return f"least(greatest(CAST(floor(({v} - {lo}) * {bins}.0 / ({hi} - {lo})) AS INTEGER), 0), {bins - 1})"


AUDIO_HISTOGRAMS_SQL = (
    f"WITH l AS ({_long_finite_sql(_HIST_COLS)}), "
    "r AS (SELECT \"column\", CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo, "
    "CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM l GROUP BY 1), "
    f"c AS (SELECT l.\"column\", {_bin_sql('l.value', 'r.lo', 'r.hi', 30)} AS bin, count(*) AS n "
    "FROM l JOIN r USING (\"column\") GROUP BY 1, 2), "
    "g AS (SELECT \"column\", lo, hi, CAST(b AS INTEGER) AS bin FROM r, range(30) t(b)) "
    "SELECT g.\"column\", g.bin, g.lo + g.bin * (g.hi - g.lo) / 30.0 AS lo, "
    "g.lo + (g.bin + 1) * (g.hi - g.lo) / 30.0 AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n "
    "FROM g LEFT JOIN c ON g.\"column\" = c.\"column\" AND g.bin = c.bin"
)


def audio_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves (200 points) over the audio histograms."""
    return stats.kde_curve(_with_minutes(read_catalog(spark, data_dir)), _HIST_COLS, 200, 30)


AUDIO_DENSITY_CURVES_SQL = (
    f"WITH l AS ({_long_finite_sql(_HIST_COLS)}), "
    "s AS (SELECT \"column\", count(*) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx "
    "FROM l GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(value) > 0), "
    "h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s), "
    "g AS (SELECT h.*, CAST(p AS INTEGER) AS point, mn + p * (mx - mn) / 199.0 AS x FROM h, range(200) t(p)), "
    "k AS (SELECT g.\"column\", g.point, any_value(g.x) AS x, any_value(g.n) AS n, any_value(g.bw) AS bw, "
    "any_value(g.mn) AS mn, any_value(g.mx) AS mx, "
    "sum(exp(-0.5 * ((g.x - l.value) / g.bw) * ((g.x - l.value) / g.bw))) AS ks "
    "FROM g JOIN l ON g.\"column\" = l.\"column\" GROUP BY 1, 2) "
    "SELECT \"column\", point, x, ks / (n * bw * sqrt(2 * pi())) AS density, "
    "ks / (n * bw * sqrt(2 * pi())) * n * (mx - mn) / 30.0 AS scaled_count FROM k"
)


def feature_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 histograms for every ordered pair of six dashboard audio features."""
    return stats.density_grid(read_catalog(spark, data_dir), DENSITY6, 20)


def _pair_sql(x: str, y: str) -> str:
    return (
        f"SELECT '{x}' AS x, '{y}' AS y, xv, yv FROM (SELECT {x} AS xv, {y} AS yv FROM track_catalog "
        f"WHERE coalesce(isfinite({x}), false) AND coalesce(isfinite({y}), false))"
    )


FEATURE_PAIR_DENSITY_SQL = (
    "WITH l AS (" + " UNION ALL ".join(_pair_sql(a, b) for a in DENSITY6 for b in DENSITY6 if a != b) + "), "
    "r AS (SELECT x, y, CASE WHEN min(xv) = max(xv) THEN min(xv) - 0.5 ELSE min(xv) END AS xlo, "
    "CASE WHEN min(xv) = max(xv) THEN max(xv) + 0.5 ELSE max(xv) END AS xhi, "
    "CASE WHEN min(yv) = max(yv) THEN min(yv) - 0.5 ELSE min(yv) END AS ylo, "
    "CASE WHEN min(yv) = max(yv) THEN max(yv) + 0.5 ELSE max(yv) END AS yhi FROM l GROUP BY 1, 2) "
    f"SELECT l.x, l.y, {_bin_sql('l.xv', 'r.xlo', 'r.xhi', 20)} AS x_bin, {_bin_sql('l.yv', 'r.ylo', 'r.yhi', 20)} AS y_bin, "
    "count(*) AS n FROM l JOIN r ON l.x = r.x AND l.y = r.y GROUP BY 1, 2, 3, 4"
)

