"""Exact positions and running totals within groups, without one task per group.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to one task. With a skewed key (one artist, one label or one export file can
hold a third of all rows) that task holds a third of the table. Instead the
rows are range-partitioned on (group, order), so a large group is spread over
many partitions; each partition computes its local running totals, and the
per-partition subtotals (at most one row per partition and group) give the
offsets that make the totals global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.session import cut_lineage


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _null_safe_on(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & left[n].eqNullSafe(right[n])
    return cond


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: Column | str | None = None,
    before_col: str = "_before",
    total_col: str = "_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the sum of ``weight`` over earlier rows of its group and the group total.

    Rows are ordered by ``order`` within each group of ``keys``; with the
    default weight of 1 ``before_col`` is the row's 0-based rank. Rows that tie
    on ``order`` get distinct but arbitrary consecutive ranks, so callers pass a
    total order when ranks must be reproducible.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_expr = F.lit(1).cast("long") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight
    )
    keys = list(keys)
    order_cols = _cols(order)
    ranged = (
        df.withColumn("_w", w_expr)
        .repartitionByRange(n_parts, *[F.col(k) for k in keys], *order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    # Freeze the partition each row landed in: both the per-partition
    # subtotals and the row-level totals below must see the same assignment.
    ranged = cut_lineage(ranged)

    inside = Window.partitionBy("_pid", *keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))

    blocks = ranged.groupBy("_pid", *keys).agg(F.sum("_w").alias("_bsum"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    blocks = blocks.select(
        F.col("_pid").alias("_bpid"),
        *[F.col(k).alias(f"_bk_{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_boff"),
        F.sum("_bsum").over(whole).alias(total_col),
    )
    cond = F.col("_pid") == F.col("_bpid")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_bk_{i}"))
    joined = local.join(blocks, cond, "inner")
    return joined.withColumn(before_col, F.col("_boff") + F.col("_local")).drop(
        "_w", "_pid", "_local", "_bpid", "_boff", *[f"_bk_{i}" for i in range(len(keys))]
    )


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "_rank",
    size_col: str = "_group_n",
    partitions: int | None = None,
) -> DataFrame:
    """0-based rank of each row within its group, plus the group's size."""
    return running_totals(df, keys, order, None, rank_col, size_col, partitions)
