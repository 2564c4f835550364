"""Answer recommendation requests continuously as they arrive in the request log.

Requests are read as a file stream. A watermark on ``requested_at`` lets a
request arrive up to ``lateness`` late, and ``dropDuplicatesWithinWatermark``
drops redelivered request ids while keeping the dedup state bounded by that
window. Each micro-batch is answered by the same batch operators the batch
jobs use, against a static candidate pool prepared once, and appended
through the batch-id sink; the checkpoint makes a restart resume without
repeats or gaps.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackspark.streaming.sinks import read_batches, write_batch


def start_request_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    answer: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "3 days",
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering the requests landing in ``source_dir``; answers go to ``output_dir``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    deduped = stream.withWatermark("requested_at", lateness).dropDuplicatesWithinWatermark(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer(batch), output_dir, batch_id)

    writer = deduped.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answers(spark: SparkSession, output_dir: str, schema: str | None = None) -> DataFrame:
    return read_batches(spark, output_dir, schema)


def stream_paths(base: str) -> dict[str, str]:
    return {
        "landing": os.path.join(base, "landing"),
        "output": os.path.join(base, "answers"),
        "checkpoint": os.path.join(base, "checkpoint"),
    }
