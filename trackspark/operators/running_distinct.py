"""Distinct counts over files that keep being added, each of which is read once.

For every file the table keeps sketches of all distinct values up to it. Sketches of
later files are merged with the last ones kept, so neither earlier files nor the
base table are read again. The counts are estimates: their standard error is about 1.2%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Logarithm of the number of registers in a sketch.
REGISTERS = 13


def _sketches(columns: Sequence[str]) -> list[Column]:
    return [F.count("*").alias("n_rows"), *[F.hll_sketch_agg(c, REGISTERS).alias(c) for c in columns]]


def start_counts(rows: DataFrame, columns: Sequence[str], path: str) -> None:
    """Begin a table of counts at ``path`` with ``rows``, under a null file name."""
    rows.agg(F.lit(None).cast("string").alias("file_name"), F.lit(0).cast("long").alias("step"), *_sketches(columns)).write.parquet(path)


def add_files(spark: SparkSession, rows: DataFrame, files: DataFrame, columns: Sequence[str], path: str) -> None:
    """Count the new ``files`` (file_name), one after another by name, after those counted before.

    ``rows`` has the files' rows with file_name. Files without rows keep the counts before them.
    """
    last = spark.read.parquet(path).orderBy(F.desc("step")).limit(1)
    own = files.select("file_name").distinct().join(rows.groupBy("file_name").agg(*_sketches(columns)), "file_name", "left")
    place = F.row_number().over(Window.orderBy("file_name")).cast("long")
    # One row per file from here on.
    steps = own.withColumn("step", place + last.select("step").scalar()).withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = last.withColumn("new", F.lit(False)).unionByName(steps.withColumn("new", F.lit(True)))
    merged = [F.sum("n_rows").over(so_far).alias("n_rows"), *[F.hll_union_agg(c).over(so_far).alias(c) for c in columns]]
    both.select("file_name", "step", "new", *merged).where("new").drop("new").write.mode("append").parquet(path)


def counts(spark: SparkSession, columns: Sequence[str], path: str) -> DataFrame:
    """Rows and estimated distinct values up to each added file: (file_name, n_rows, n_<column>...)."""
    table = spark.read.parquet(path).where("step > 0")
    return table.select("file_name", "n_rows", *[F.hll_sketch_estimate(c).alias(f"n_{c}") for c in columns])
