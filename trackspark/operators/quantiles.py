"""Exact and approximate quantiles, box-plot statistics and box-plot outliers.

Exact quantiles use linear interpolation at position ``q * (n - 1)`` of the
sorted values. They are computed without buffering a whole group in one task:
values are first collapsed to (group, value, count) with map-side combining,
then running counts locate the two values around each target position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.operators.ranking import running_totals


def _value_at_rank(rank_expr, value_col: str = "_v"):
    """max(value) over the value-count rows whose rank span covers ``rank_expr``."""
    return F.max(
        F.when(
            (F.col("_lo") <= rank_expr) & (rank_expr < F.col("_lo") + F.col("_c")),
            F.col(value_col),
        )
    )


def exact_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    qs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Per group of ``keys``: n (non-null values) and one column per quantile.

    Null values are skipped. Groups without values get no row.
    """
    keys = list(keys)
    vals = (
        long_df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = running_totals(vals, keys, ["_v"], weight="_c", before_col="_lo", total_col="_n")
    aggs = [F.max("_n").alias("n")]
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        r0 = F.floor(pos)
        r1 = F.least(r0 + 1, F.col("_n") - 1)
        aggs.append(_value_at_rank(r0).alias(f"_q{i}_lo"))
        aggs.append(_value_at_rank(r1).alias(f"_q{i}_hi"))
        aggs.append(F.max(pos - r0).alias(f"_q{i}_f"))
    grouped = ranked.groupBy(*keys).agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"_q{i}_lo"), F.col(f"_q{i}_hi"), F.col(f"_q{i}_f")
        outs.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return grouped.select(*keys, F.col("n").cast("long").alias("n"), *outs)


def approx_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    qs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """As :func:`exact_quantiles`, from a bounded-memory sketch (rank error about n / accuracy)."""
    keys = list(keys)
    grouped = (
        long_df.where(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value_col, [float(q) for q in qs], accuracy).alias("_qs"),
        )
    )
    return grouped.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)],
    )


def box_stats(long_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Box-plot statistics per group: n, q1, median, q3 and the two whiskers.

    Whiskers are the most extreme values still within 1.5 IQR of the box.
    """
    keys = list(keys)
    quart = exact_quantiles(long_df, keys, value_col, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = quart.withColumns(
        {
            "_lo_f": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi_f": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    vals = long_df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).alias("_v"))
    whiskers = (
        vals.join(fences.select(*keys, "_lo_f", "_hi_f"), on=keys, how="inner")
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo_f"), F.col("_v"))).alias("whisker_lo"),
            F.max(F.when(F.col("_v") <= F.col("_hi_f"), F.col("_v"))).alias("whisker_hi"),
        )
    )
    return quart.join(whiskers, on=keys, how="inner").select(
        *keys, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi"
    )


def box_outliers(
    long_df: DataFrame, stats: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rows of ``long_df`` beyond 1.5 IQR of their group's box in ``stats``."""
    keys = list(keys)
    fences = stats.select(
        *keys,
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lo_f"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_hi_f"),
    )
    return (
        long_df.where(F.col(value_col).isNotNull())
        .join(fences, on=keys, how="inner")
        .where((F.col(value_col) < F.col("_lo_f")) | (F.col(value_col) > F.col("_hi_f")))
        .drop("_lo_f", "_hi_f")
    )
