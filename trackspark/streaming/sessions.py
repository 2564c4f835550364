"""Visits of users to the recommender, from the logs of both kinds of requests as they arrive.

A session ends when its user makes no request for half an hour. Late requests can extend
a session or join two, so a session is reported once, when nothing that belongs to it may
arrive any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackspark.streaming.sinks import write_batch

#: What sessions need to know of a request; the logs may hold more columns.
REQUEST_SCHEMA = "request_id bigint, user_id bigint, requested_at timestamp, received_at timestamp"
#: A session goes on for this long after each request, and requests may be this late.
PAUSE, LATENESS = "30 minutes", "3 days"


def sessions(likes: DataFrame, segment_requests: DataFrame) -> DataFrame:
    """(user_id, started_at, ended_at, n_likes, n_segment_requests) of streams or tables of requests.

    Redelivered requests count once, and those received more than LATENESS after
    they were made don't count.
    """
    both = likes.withColumn("_like", F.lit(1)).unionByName(segment_requests.withColumn("_like", F.lit(0)))
    in_time = both.where(F.col("received_at") <= F.col("requested_at") + F.expr(f"INTERVAL {LATENESS}")).withWatermark("requested_at", LATENESS)
    once = in_time.dropDuplicatesWithinWatermark(["request_id"]) if in_time.isStreaming else in_time.dropDuplicates(["request_id"])
    found = once.groupBy("user_id", F.session_window("requested_at", PAUSE)).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"), F.sum("_like").alias("n_likes"), F.sum(1 - F.col("_like")).alias("n_segment_requests")
    )
    return found.select("user_id", "started_at", "ended_at", "n_likes", "n_segment_requests")


def start_session_stream(spark: SparkSession, likes_dir: str, segment_requests_dir: str, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start reading both request logs; finished sessions go to ``output_dir``.

    A session is written once a request LATENESS younger than its end has arrived.
    """
    logs = [spark.readStream.schema(REQUEST_SCHEMA).parquet(path) for path in (likes_dir, segment_requests_dir)]
    writer = sessions(*logs).writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda batch, batch_id: write_batch(batch, output_dir, batch_id))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
