"""Requests of both kinds, made ready for recommendations that never repeat."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators.features import apply_scaler
from trackspark.plans import classification, segmentation
from trackspark.schema import Z15
from trackspark.sources.catalog import parquet_sink
from trackspark.streaming.fresh import track_lists, with_liked_place

SEED = 44


def save_track_lists(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Store the catalogue's track lists in ``folder``; streams go on with the same lists after a restart."""
    path = os.path.join(folder, "track_lists.parquet")
    parquet_sink(track_lists(classification.segment_candidates(spark, data_dir), SEED), path)
    return spark.read.parquet(path)


def requests_with_segments(spark: SparkSession, data_dir: str, likes: DataFrame, segment_requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Both kinds of requests, as streams or tables: request_id, user_id, received_at, cluster, liked_segments, liked_place.

    A like's segment is predicted from the liked track's features; it is null if one is missing.
    """
    about = ["request_id", "user_id", "received_at", "Title", "Artist"]
    scaled = apply_scaler(likes, segmentation.prepared_for(spark, data_dir).params, keep=about, finite_only=True)
    complete = F.greatest(*[F.col(z).isNull().cast("int") for z in Z15]) == 0
    filled = scaled.withColumn("complete", complete).fillna(0.0, subset=Z15)
    model = classification.training_for(spark, data_dir).models["Extra Trees"]
    predicted = model.predict(filled, [*about, "complete"], "segment")
    liked = with_liked_place(predicted.withColumn("cluster", F.when(F.col("complete"), F.col("segment"))), lists)
    columns = ["request_id", "user_id", "received_at", "cluster", "liked_segments", "liked_place"]
    return liked.select(columns).unionByName(segment_requests.select(columns[:4]), allowMissingColumns=True)
