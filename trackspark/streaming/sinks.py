"""An exactly-once micro-batch sink: one overwrite per batch id.

Structured Streaming replays a micro-batch after a failure with the same
batch id. Writing each batch to its own ``batch_id=<id>`` folder in
overwrite mode makes the replay replace, not duplicate, what the failed
attempt wrote. Readers see the table as the union of all batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All committed batches of a batch-folder table, without the batch id column."""
    batches = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "batch_id=*"))
    if not batches.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(batches):
        if schema is None:
            raise FileNotFoundError(table_dir)
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(f"{schema}, batch_id bigint") if schema else spark.read
    return reader.parquet(table_dir).drop("batch_id")
