"""As-of joins: each row with the latest earlier row of another table that has its key.

Both tables are put in one order by key and time and dealt to tasks by ranges of it, so
the events of one busy key spread over several tasks. Within a task the last value is
carried forward; what a key's earlier ranges end with comes from a table of at most
one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackspark.session import cut_lineage


def last_before(events: DataFrame, earlier: DataFrame, key: str, time: str, tie: str, out: str, partitions: int | None = None) -> DataFrame:
    """``events`` with the struct column ``out``: the latest row of ``earlier`` with the same ``key`` and a smaller ``time``.

    Of rows at the same time the one with the greatest ``tie`` counts. ``out`` holds
    all columns of ``earlier`` and is null if there is no such row, also where the
    key or time is null. One row per row of ``events``.
    """
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = F.struct(*[F.col(c) for c in earlier.columns])
    marks = earlier.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_side"), F.col(tie).alias("_tie"), found.alias("_found")
    )
    rows = events.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), F.struct(*[F.col(c) for c in events.columns]).alias("_row"))
    order = ["_time", "_side", "_tie"]  # at the same time, events come first: they don't see what is as late as they are
    dealt = rows.unionByName(marks, allowMissingColumns=True).repartitionByRange(n, "_key", *order).withColumn("_part", F.spark_partition_id())
    dealt = cut_lineage(dealt)  # which task a row is in must not change between the two reads below

    inside = Window.partitionBy("_part", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = dealt.withColumn("_found", F.last("_found", ignorenulls=True).over(inside)).where("_side = 0")
    ends = dealt.groupBy("_key", "_part").agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), F.struct("_time", "_tie"))).alias("_end"))
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_part", F.last("_end", ignorenulls=True).over(before).alias("_carried")).where("_carried is not null")
    joined = local.join(carried, ["_key", "_part"], "left")
    return joined.select("_row.*", F.when(F.col("_time").isNotNull(), F.coalesce("_found", "_carried")).alias(out))
