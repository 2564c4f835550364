"""Recommendations that never repeat: each user's state says how far they have got in every list.

Tracks are listed by the set of segments that they have rows in, in a random but fixed
order. A user goes through each list from a place of their own, so all that was given to
them is known from one number per list; besides these, their state holds the liked
tracks that are still ahead and, for a limited time, the requests already answered.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from trackspark.operators.ranking import rank_within_groups
from trackspark.streaming.sinks import write_batch

#: Days for which a user's answered requests are remembered, to drop redelivered ones.
REMEMBERED_DAYS = 30
#: Keyed processors need this state store. State that expires would ask for one empty batch after another, without an end.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
PICKS = "request_id long, user_id long, cluster int, rank int, segments long, place long"


def track_lists(candidates: DataFrame, seed: int) -> DataFrame:
    """The lists: (segments, place, of, Title, Artist, rows).

    ``candidates`` has row_id, cluster (0 to 62), Title and Artist; rows with equal
    title and artist are one track, and rows without either are tracks of their own.
    ``segments`` has a bit for each of a track's segments and names its list, ``of`` is the
    list's length, and ``rows`` maps each segment to the track's row there.
    """
    lone = F.when(F.col("Title").isNull() | F.col("Artist").isNull(), F.col("row_id"))
    per_segment = candidates.withColumn("lone", lone).groupBy("Title", "Artist", "lone", "cluster").agg(F.min("row_id").alias("row_id"))
    tracks = per_segment.groupBy("Title", "Artist", "lone").agg(
        F.bit_or(F.expr("shiftleft(1L, cluster)")).alias("segments"), F.min("row_id").alias("first"), F.map_from_entries(F.collect_list(F.struct("cluster", "row_id"))).alias("rows")
    )
    listed = rank_within_groups(tracks, ["segments"], [F.xxhash64(F.lit(seed), "first"), "first"], "place", "of")
    return listed.select("segments", "place", "of", "Title", "Artist", "rows")


class FreshPicks(StatefulProcessor):
    """Answers one user's requests in order of arrival with places in the track lists."""

    def __init__(self, sizes: dict[int, int], picks: int):
        self.sizes, self.picks = sizes, picks

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.passed = handle.getMapState("passed", "segments long", "places long")
        self.liked = handle.getMapState("liked", "segments long, place long", "liked boolean")
        self.answered = handle.getMapState("answered", "request_id long", "answered boolean", ttlDurationMs=REMEMBERED_DAYS * 86_400_000)

    def _ahead(self, user: int, segments: int, place: int) -> int:
        """How many places of the list this user sees before ``place``."""
        return (place - (user * 2_654_435_761 + segments)) % self.sizes[segments]

    def _next(self, user: int, cluster: int) -> Iterator[tuple[int, int]]:
        """Places of the segment's lists that the user hasn't passed, tracks of this segment alone first."""
        for segments in sorted((s for s in self.sizes if s >> cluster & 1), key=lambda s: (s != 1 << cluster, s)):
            size, start = self.sizes[segments], user * 2_654_435_761 + segments
            passed = self.passed.getValue((segments,))[0] if self.passed.containsKey((segments,)) else 0
            while passed < size:
                place = (start + passed) % size
                passed += 1
                self.passed.updateValue((segments,), (passed,))
                if self.liked.containsKey((segments, place)):
                    self.liked.removeKey((segments, place))
                else:
                    yield segments, place

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        user = int(key[0])
        found = []
        for r in pd.concat(rows).sort_values(["received_at", "request_id"]).itertuples():
            if self.answered.containsKey((int(r.request_id),)):
                continue
            self.answered.updateValue((int(r.request_id),), (True,))
            if not pd.isna(r.liked_segments):
                segments, place = int(r.liked_segments), int(r.liked_place)
                passed = self.passed.getValue((segments,))[0] if self.passed.containsKey((segments,)) else 0
                if self._ahead(user, segments, place) >= passed:
                    self.liked.updateValue((segments, place), (True,))
            if pd.isna(r.cluster) or not 0 <= r.cluster < 63:
                continue
            for rank, (segments, place) in zip(range(1, self.picks + 1), self._next(user, int(r.cluster))):
                found.append((int(r.request_id), user, int(r.cluster), rank, segments, place))
        if found:
            yield pd.DataFrame(found, columns=[c.split()[0] for c in PICKS.split(", ")])


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries under SETTINGS; the session's own come back afterwards."""
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def with_liked_place(likes: DataFrame, lists: DataFrame) -> DataFrame:
    """``likes`` with the place of the liked track, by exact title and artist: liked_segments, liked_place, null if it has none."""
    named = lists.where("Title is not null and Artist is not null").select(
        F.col("Title").alias("_title"), F.col("Artist").alias("_artist"), F.col("segments").alias("liked_segments"), F.col("place").alias("liked_place")
    )
    return likes.join(named, (F.col("Title") == F.col("_title")) & (F.col("Artist") == F.col("_artist")), "left").drop("_title", "_artist")


def start_fresh_stream(requests: DataFrame, lists: DataFrame, output_dir: str, checkpoint_dir: str, picks: int = 5, available_now: bool = True) -> StreamingQuery:
    """Answer the stream ``requests`` with up to ``picks`` tracks each; answers go to ``output_dir``.

    ``requests`` has request_id, user_id, received_at, cluster, liked_segments and
    liked_place. A request without a segment gets no answer, but its like still counts.
    ``lists`` is a stored table from :func:`track_lists` that stays the same across restarts.
    """
    spark = requests.sparkSession
    sizes = {r.segments: r.of for r in lists.select("segments", "of").distinct().collect()}  # one row per set of segments
    places = requests.groupBy("user_id").transformWithStateInPandas(FreshPicks(sizes, picks), PICKS, "append", "ProcessingTime")

    def answer(batch: DataFrame, batch_id: int) -> None:
        row: Column = F.element_at("rows", F.col("cluster"))
        found = batch.join(lists, ["segments", "place"])
        write_batch(found.select("request_id", "user_id", "cluster", "rank", row.alias("row_id"), "Title", "Artist"), output_dir, batch_id)

    writer = places.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(answer)
    with _keyed_state(spark):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
