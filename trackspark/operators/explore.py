"""Exploratory aggregates: counts, shares, group means, top-k lists and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions.numeric import key_name, nan_to_null_col, stable_hash
from trackspark.operators.quantiles import approx_quantiles, exact_quantiles
from trackspark.session import cut_lineage


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """(value, n): rows per non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """(value, pct): share of each non-null value among rows that have one."""
    counts = value_counts(df, col, "_n")
    # The total is a single scalar row; the cross join multiplies nothing.
    total = counts.agg(F.sum("_n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, (F.lit(100.0) * F.col("_n") / F.col("_total")).alias("pct")
    )


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    Planned as a partial top-k in every task followed by a final top-k of at
    most n rows per task, so no task sorts the whole input.
    """
    top = df.orderBy(*order).limit(n)
    # ``top`` has at most n rows, so the unpartitioned window is bounded.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups_by_sum(
    df: DataFrame, key: str, value: str, n: int = 10, total_name: str = "total"
) -> DataFrame:
    """The n groups of non-null ``key`` with the largest sum of ``value``.

    NaN and null are skipped; an all-missing group sums to 0; ties by key.
    """
    sums = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(F.sum(nan_to_null_col(value)), F.lit(0.0)).alias(total_name))
    )
    return ranked_top(sums, [F.col(total_name).desc(), F.col(key).asc()], n).select(
        "rank", key, total_name
    )


def top_values(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The n most frequent non-null values, ties by value; with rank."""
    counts = value_counts(df, col)
    return ranked_top(counts, [F.col("n").desc(), F.col(col).asc()], n).select("rank", col, "n")


def group_means(df: DataFrame, key: str, cols: Mapping[str, str]) -> DataFrame:
    """Per non-null ``key``: means of the mapped columns (output name -> column), NaN skipped."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.avg(nan_to_null_col(c)).alias(out) for out, c in cols.items()])
    )


def column_means(df: DataFrame, cols: Mapping[str, Column | str]) -> DataFrame:
    """One row of null-skipping means; NaN counts as missing."""
    aggs = []
    for out, c in cols.items():
        expr = F.col(c) if isinstance(c, str) else c
        aggs.append(F.avg(nan_to_null_col(expr)).alias(out))
    return df.agg(*aggs)


def key_distribution(df: DataFrame, key: str = "Key") -> DataFrame:
    """(Key, name, n): tracks per musical key value, with the note name."""
    vals = df.select(nan_to_null_col(key).alias(key))
    return value_counts(vals, key).select(key, key_name(key).alias("name"), "n")


def top_rows_per_metric(
    df: DataFrame,
    metrics: Sequence[str],
    n: int,
    id_col: str = "row_id",
    keep: Sequence[str] = ("Artist", "Track"),
) -> DataFrame:
    """Per metric, the first n rows by the metric descending (missing last, ties by id).

    One scan feeds all metrics; the per-metric limit is applied inside each
    task before the shuffle (window group limit), so the shuffle carries at most
    n rows per metric and task.
    """
    long = df.select(
        id_col,
        *keep,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), nan_to_null_col(m).alias("value"))
                    for m in metrics
                ]
            )
        ),
    )
    w = Window.partitionBy("metric").orderBy(F.col("value").desc_nulls_last(), F.col(id_col).asc())
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("metric", F.col("rank").cast("int").alias("rank"), id_col, *keep, "value")
    )


def sample_rows(df: DataFrame, n: int, seed: int, id_col: str = "row_id") -> DataFrame:
    """min(n, rows) distinct rows drawn by a seeded hash of the row id.

    The draw depends only on the seed and the ids, never on partitioning.
    """
    h = stable_hash(seed, id_col)
    return df.withColumn("_h", h).orderBy("_h", id_col).limit(n).drop("_h")


def keep_repeated_groups(df: DataFrame, key: str, min_count: int = 2) -> DataFrame:
    """Rows whose non-null key occurs at least ``min_count`` times (HAVING + semi join).

    The keys are materialized first: a join that reads an aggregate directly
    can't split a key that holds a large share of the rows.
    """
    counts = cut_lineage(value_counts(df, key, "_n").where(F.col("_n") >= min_count).select(key))
    return df.join(counts, on=key, how="left_semi")


def keep_top_groups(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows of the n most frequent keys (ties by key); the key list is at most n rows."""
    top = top_values(df, key, n).select(key)
    return df.join(F.broadcast(top), on=key, how="left_semi")


def catalog_summary(
    df: DataFrame, artist: str = "Artist", album: str = "Album", track: str = "Track", exact: bool = True,
    rsd: float = 0.01,
) -> DataFrame:
    """Distinct artists, albums and tracks, and rows per artist."""
    if exact:
        def distinct(c):
            return F.countDistinct(c)
    else:
        def distinct(c):
            return F.approx_count_distinct(c, rsd)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct(artist).cast("long").alias("n_artists"),
        distinct(album).cast("long").alias("n_albums"),
        distinct(track).cast("long").alias("n_tracks"),
    ).withColumn(
        "tracks_per_artist",
        F.when(F.col("n_artists") > 0, F.col("n_rows") / F.col("n_artists")),
    )


def describe_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column; NaN and null skipped.

    Moments come from one wide aggregate; quartiles come from
    :func:`exact_quantiles` (or a bounded sketch when ``approx``).
    """
    vals = df.select(*[nan_to_null_col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        c = F.col(f"c{i}")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"a{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    moments = vals.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column"),
                        F.col(f"n{i}").cast("long").alias("count"),
                        F.col(f"a{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"),
                        F.col(f"hi{i}").alias("max"),
                    )
                    for i, name in enumerate(cols)
                ]
            )
        )
    )
    long = vals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column"), F.col(f"c{i}").alias("value"))
                    for i, name in enumerate(cols)
                ]
            )
        )
    )
    quant = approx_quantiles if approx else exact_quantiles
    quarts = quant(long, ["column"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n")
    return moments.join(quarts, on="column", how="left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def scatter_points(df: DataFrame, pairs: Sequence[tuple[str, str]], id_col: str = "row_id") -> DataFrame:
    """(pair, row_id, x, y) for every row where both values are present (NaN is missing).

    One scan feeds all pairs.
    """
    long = df.select(
        F.col(id_col).alias("row_id"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f"{x}|{y}").alias("pair"),
                        nan_to_null_col(x).alias("x"),
                        nan_to_null_col(y).alias("y"),
                    )
                    for x, y in pairs
                ]
            )
        ),
    )
    return long.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("pair", "row_id", "x", "y")


def mean_cube(df: DataFrame, keys: Sequence[str], means: dict[str, str], count: str = "n_rows") -> DataFrame:
    """Row counts and means for every subset of ``keys``, from all of them down to none.

    ``means`` maps output names to columns; null and NaN values don't take part.
    ``by_<key>`` in lower case tells whether a row is grouped by the key, so a
    subtotal isn't mistaken for a null value. The rows are read and combined once;
    only one row per combination of all keys is grouped again.
    """
    sums = {out: (F.sum(finite := F.when(~F.isnan(c), F.col(c))), F.count(finite)) for out, c in means.items()}
    parts = [column.alias(f"_{kind}_{out}") for out, pair in sums.items() for kind, column in zip(("sum", "n"), pair)]
    combined = df.groupBy(*keys).agg(F.count("*").alias(count), *parts)
    total = {out: F.try_divide(F.sum(f"_sum_{out}"), F.sum(f"_n_{out}")).alias(out) for out in means}
    cube = combined.cube(*keys).agg(*[(F.grouping(k) == 0).alias(f"by_{k.lower()}") for k in keys], F.sum(count).alias(count), *total.values())
    return cube.select(*[f"by_{k.lower()}" for k in keys], *keys, count, *means)
