"""Correlations and distributions: Pearson matrices, histograms, density curves, 2-D grids.

All of these are single-pass aggregates. Pearson correlation uses the
regression moments (``regr_sxx``, ``regr_syy``, ``regr_sxy``), which skip a
row when either value is null, so pairwise deletion comes for free and a
constant column gives null instead of a division error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.functions.numeric import all_finite, finite_or_null


def _pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    return F.when(sxx * syy > 0, sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, cols: Sequence[str], listwise: bool = False) -> DataFrame:
    """(col_x, col_y, corr) for every ordered pair, diagonal included.

    Pairwise (default): each cell uses the rows where both values are finite.
    Listwise: only rows finite in all columns take part. Null when fewer than
    two rows qualify or a column is constant over them.

    Each row is expanded inline into the upper-triangle pairs and aggregated
    by pair: three moments per pair keep the aggregate inside generated code
    (one very wide aggregate of hundreds of moments does not), and map-side
    combining leaves one partial row per pair and task. The lower triangle is
    the mirror image.
    """
    base = df.where(all_finite(cols)) if listwise else df
    vals = base.select(*[finite_or_null(c).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    long = vals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(cols[i]).alias("col_x"),
                        F.lit(cols[j]).alias("col_y"),
                        F.col(f"c{i}").alias("x"),
                        F.col(f"c{j}").alias("y"),
                    )
                    for i, j in pairs
                ]
            )
        )
    )
    upper = long.groupBy("col_x", "col_y").agg(
        _pearson(F.regr_sxy("y", "x"), F.regr_sxx("y", "x"), F.regr_syy("y", "x")).alias("corr")
    )
    # Every (col_x, col_y) pair is present even with no rows: the aggregate
    # above yields a row per pair only if some row exists, so pairs come from
    # the column list instead.
    names = df.sparkSession.createDataFrame(
        [(cols[i], cols[j]) for i, j in pairs], "col_x string, col_y string"
    )
    upper = names.join(upper, ["col_x", "col_y"], "left")
    lower = upper.where(F.col("col_x") != F.col("col_y")).select(
        F.col("col_y").alias("col_x"), F.col("col_x").alias("col_y"), "corr"
    )
    return upper.unionByName(lower)


def corr_with_target(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """(feature, corr, rank): pairwise correlation with ``target``, ranked by signed value.

    Nulls rank last; ties by feature name.
    """
    t = finite_or_null(target)
    aggs = []
    for i, c in enumerate(cols):
        x = finite_or_null(c)
        aggs.append(_pearson(F.regr_sxy(t, x), F.regr_sxx(t, x), F.regr_syy(t, x)).alias(f"r{i}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("corr")) for i, c in enumerate(cols)]
    long = row.select(F.inline(F.array(*structs)))
    from pyspark.sql import Window

    # One row per feature: the unpartitioned window is bounded by the column count.
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def _finite_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) for every finite value of the listed columns."""
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), finite_or_null(c).alias("value")) for c in cols])
        )
    )
    return long.where(F.col("value").isNotNull())


def _edges(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Histogram range: [min, max], widened by 0.5 each side when min = max."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin of v in [lo, hi]; the maximum falls in the last bin."""
    raw = F.floor((v - lo) * F.lit(float(bins)) / (hi - lo)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """(column, bin, lo, hi, n) with empty bins filled; finite values only."""
    long = _finite_long(df, cols)
    ranges = long.groupBy("column").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    lo, hi = _edges(F.col("_mn"), F.col("_mx"))
    ranges = ranges.select("column", lo.alias("_lo"), hi.alias("_hi"))
    # One row per column: broadcasting the ranges is bounded by the column count.
    binned = long.join(F.broadcast(ranges), "column").select(
        "column", bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(
        "column", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * width).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


#: Width of a density cell in bandwidths, and how many moments of its values are kept.
#: A value is at most u = 1/4 bandwidth from its cell's middle, and moment k adds at most
#: 1.09 u^k / sqrt(k!) to its kernel, so what is left out stays below 2e-14 of the kernel's height.
CELL_WIDTH, MOMENTS = 0.5, 14


def kde_curve(df: DataFrame, cols: Sequence[str], points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian density over each column's histogram range (column, point, x, density, scaled_count).

    Bandwidth by Scott's rule, h = s * n^(-1/5) with the sample deviation s;
    the grid runs from min to max inclusive; scaled_count = density * n * bin
    width. Values are first condensed to a few moments per cell of half a
    bandwidth, which add up over tasks; only the cells meet the grid, where a
    series of Hermite polynomials gives the sum of their values' kernels.
    """
    long = _finite_long(df, cols)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("value").alias("_s"),
        F.min("value").alias("_mn"),
        F.max("value").alias("_mx"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    # One row per column: the statistics table is bounded by the column count.
    cell = F.floor((F.col("value") - F.col("_mn")) / (F.col("_h") * CELL_WIDTH))
    middle = F.col("_mn") + (F.col("cell") + 0.5) * F.col("_h") * CELL_WIDTH
    placed = long.join(F.broadcast(stats), "column").withColumn("cell", cell).withColumn("_u1", (F.col("value") - middle) / F.col("_h"))
    for k in (2, 4, 8):
        placed = placed.withColumn(f"_u{k}", F.col(f"_u{k // 2}") * F.col(f"_u{k // 2}"))
    powers = [reduce(mul, [F.col(f"_u{b}") for b in (1, 2, 4, 8) if k & b], F.lit(1.0)) for k in range(MOMENTS)]
    moments = F.array(*[F.sum(power) / float(math.factorial(k)) for k, power in enumerate(powers)])
    cells = placed.groupBy("column", "cell").agg(moments.alias("_moments")).join(F.broadcast(stats), "column")

    step = (F.col("_mx") - F.col("_mn")) / F.lit(float(points - 1))
    on_grid = cells.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    on_grid = on_grid.withColumn("_t", (F.col("_mn") + F.col("point") * step - middle) / F.col("_h"))

    def add(before: Column, moment: Column) -> Column:
        """Add a moment times its polynomial; the next one is t * this one - k * the last one."""
        now, last, k = before["now"], before["last"], before["k"]
        return F.struct((before["sum"] + moment * now).alias("sum"), (F.col("_t") * now - k * last).alias("now"), now.alias("last"), (k + 1).alias("k"))

    first = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("now"), F.lit(0.0).alias("last"), F.lit(0.0).alias("k"))
    kernels = F.exp(F.lit(-0.5) * F.col("_t") * F.col("_t")) * F.aggregate("_moments", first, add, lambda end: end["sum"])
    sums = on_grid.groupBy("column", "point").agg(F.sum(kernels).alias("_k"))
    out = sums.join(F.broadcast(stats), "column")
    density = F.greatest(F.col("_k"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return out.select(
        "column",
        F.col("point").cast("int").alias("point"),
        (F.col("_mn") + F.col("point") * step).alias("x"),
        density.alias("density"),
        (density * F.col("_n") * (F.col("_mx") - F.col("_mn")) / F.lit(float(bins))).alias("scaled_count"),
    )


def density_grid(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """(x, y, x_bin, y_bin, n): 2-D histograms for every ordered pair of distinct columns.

    Per pair, rows where both values are finite; each axis is binned over its
    own range within those rows. Each unordered pair is counted once and
    mirrored, since both orders use the same rows and ranges.
    """
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("x"),
                        F.lit(b).alias("y"),
                        finite_or_null(a).alias("xv"),
                        finite_or_null(b).alias("yv"),
                    )
                    for a, b in pairs
                ]
            )
        )
    ).where(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    ranges = long.groupBy("x", "y").agg(
        F.min("xv").alias("_xmn"), F.max("xv").alias("_xmx"), F.min("yv").alias("_ymn"), F.max("yv").alias("_ymx")
    )
    xlo, xhi = _edges(F.col("_xmn"), F.col("_xmx"))
    ylo, yhi = _edges(F.col("_ymn"), F.col("_ymx"))
    ranges = ranges.select("x", "y", xlo.alias("_xlo"), xhi.alias("_xhi"), ylo.alias("_ylo"), yhi.alias("_yhi"))
    # One row per column pair: bounded by the number of pairs.
    cells = (
        long.join(F.broadcast(ranges), ["x", "y"])
        .select(
            "x",
            "y",
            bin_index(F.col("xv"), F.col("_xlo"), F.col("_xhi"), bins).alias("x_bin"),
            bin_index(F.col("yv"), F.col("_ylo"), F.col("_yhi"), bins).alias("y_bin"),
        )
        .groupBy("x", "y", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mirrored = cells.select(
        F.col("y").alias("x"), F.col("x").alias("y"), F.col("y_bin").alias("x_bin"), F.col("x_bin").alias("y_bin"), "n"
    )
    return cells.unionByName(mirrored)
