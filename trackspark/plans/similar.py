"""Tracks that sound and perform most like a liked one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators.features import apply_scaler
from trackspark.operators.neighbours import nearest_neighbours
from trackspark.plans import segmentation
from trackspark.schema import Z15
from trackspark.sources.catalog import read_table

#: Neighbours per liked track.
NEIGHBOURS = 5


def _kind() -> Column:
    """A number for title and artist together; null if either is missing."""
    return F.when(F.col("Title").isNotNull() & F.col("Artist").isNotNull(), F.xxhash64("Title", "Artist"))


def similar_tracks(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` complete catalogue tracks nearest to each liked track by its fifteen scaled features.

    Rows with the liked track's own title and artist are left out. Requests that
    lack a feature have no rows. Requests for the same track are answered once.
    """
    prepared = segmentation.prepared_for(spark, data_dir)
    likes = segmentation.distinct_requests(read_table(spark, data_dir, "like_requests"))
    liked = apply_scaler(likes, prepared.params, keep=["request_id", "Title", "Artist"], finite_only=True).dropna(subset=Z15)
    liked = liked.select("request_id", F.array(*Z15).alias("vector"), _kind().alias("kind"))
    tracks = liked.groupBy("vector", "kind").agg(F.min("request_id").alias("id"))
    catalog = apply_scaler(prepared.cleaned, prepared.params, keep=["row_id", "Title", "Artist"], finite_only=False)
    points = catalog.select(F.col("row_id").alias("id"), F.array(*Z15).alias("vector"), _kind().alias("kind"))
    near = nearest_neighbours(tracks, points, k)
    asked = liked.alias("l").join(tracks.alias("t"), F.col("l.vector").eqNullSafe(F.col("t.vector")) & F.col("l.kind").eqNullSafe(F.col("t.kind")))
    found = asked.select("request_id", F.col("t.id").alias("query")).join(near, "query").withColumnRenamed("id", "row_id")
    return found.join(catalog.select("row_id", "Title", "Artist"), "row_id").select("request_id", "rank", "row_id", "distance", "Title", "Artist")
