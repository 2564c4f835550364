"""What the corpus operators share: intermediate tables, joins that survive hot keys, link components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.session import checkpoint_dir

#: Rows that one Arrow batch brings into a Python task hold at most about this many bytes of text.
BATCH_BYTES = 8 << 20
#: Column that tells rows apart whose ids are null or repeated.
ROW = "_row_number"


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the folder that driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus-work/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The table cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before. Columns keep their types and order.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored with a number of its own for each row in the column ROW."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose whole number in ``column`` is also in that column of ``ids``.

    The set is stored as masks, each for 64 neighbouring numbers. For dense ids
    that is a small part of a list's size, so Spark can broadcast it for much
    larger tables, and then long rows aren't shuffled to find out which of them stay.
    """
    block = F.shiftright(column, 6)
    bit = f"CAST(`{column}` & 63 AS int)"
    masks = stored(ids.groupBy(block.alias("_block")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("_mask")), "id-masks")
    return rows.join(masks, (block == F.col("_block")) & F.expr(f"shiftright(_mask, {bit}) & 1 = 1"), "left_semi")


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each; no row is split or dropped."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        rows = batch.num_rows
        if not rows:
            continue
        parts = max(1, -(-values.nbytes // limit))
        step = -(-rows // parts)
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a long, b long): one row (id, component_id) per linked id.

    ``component_id`` is the smallest id that links reach. Alternating large-star
    and small-star steps: every id hands its neighbours the smallest id it
    knows, until each component is a star around its smallest id. Each step is
    written to the shared folder, so no list of links or members is ever held
    by one task or by the driver.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        nearest = both.groupBy("id").agg(F.min("low").alias("low"), F.count("*").alias("n"))
        nodes = stored(nearest.select("id", F.least("low", "id").alias("least"), (F.col("low") < F.col("id")).alias("outer"), "n"), "nodes")
        # In a star, an id with a smaller neighbour has no other one.
        if not nodes.agg(F.bool_or(F.expr("outer and n > 1"))).first()[0]:
            return nodes.select("id", F.col("least").alias("component_id"))
        large = both.where("low > id").join(nodes.select("id", "least"), "id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        large = stored(large.where("id <> low").distinct(), "large-star")
        least = stored(large.groupBy("id").agg(F.min("low").alias("least")), "least")
        small = large.join(least, "id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        edges = stored(
            small.unionByName(least.select("id", F.col("least").alias("low"))).where("id <> low").distinct(),
            "small-star",
        )
