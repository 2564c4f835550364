"""Continuous ingestion of CSV export files as they land.

Each landed file holds the lines of one export file (file_name, line_no,
line). The file source remembers which files it has processed in its
checkpoint, so every export is parsed exactly once across stops and
restarts; each micro-batch appends its parsed rows and its per-file status
through the batch-id sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackspark.sources.csv_exports import file_status, parse_exports
from trackspark.streaming.sinks import read_batches, write_batch

LINES_SCHEMA = "file_name string, line_no bigint, line binary"


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; rows go to ``output_dir/rows``, statuses to ``output_dir/status``."""
    rows_dir = os.path.join(output_dir, "rows")
    status_dir = os.path.join(output_dir, "status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_exports(batch)
        write_batch(parsed, rows_dir, batch_id)
        status = file_status(batch, spark.read.parquet(os.path.join(rows_dir, f"batch_id={batch_id}")))
        write_batch(status.withColumn("ok", F.col("n_rows") > 0), status_dir, batch_id)

    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(output_dir, "rows"))


def failed_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Export files that kept no record, as reported by the batches so far."""
    return read_batches(spark, os.path.join(output_dir, "status")).where(~F.col("ok"))
