"""What users do: the segments they ask for before they like something, and tracks on the rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.operators.asof import last_before
from trackspark.operators.ranking import rank_within_groups
from trackspark.plans import classification, segmentation
from trackspark.session import cut_lineage
from trackspark.sources.catalog import read_table

#: Days of the recent period and of the one before it that a track's trend compares.
RECENT_DAYS, PRIOR_DAYS = 7, 28


def preference_before_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each like with its predicted segment and the segment that its user last asked for before it.

    Requests count by when they were made, not by when they arrived. The segment
    asked for stands as sent, whether or not it exists.
    """
    log = read_table(spark, data_dir, "like_requests")
    likes = segmentation.distinct_requests(log).select("request_id", "user_id", "requested_at")
    asked = segmentation.distinct_requests(read_table(spark, data_dir, "cluster_requests")).where("cluster is not null")
    joined = last_before(likes, asked.select("request_id", "user_id", "requested_at", "cluster"), "user_id", "requested_at", "request_id", "asked")
    return joined.join(classification.predict_requests(spark, data_dir, log), "request_id", "left").select(
        "request_id",
        "user_id",
        F.col("requested_at").alias("liked_at"),
        "cluster",
        F.col("asked.request_id").alias("preference_id"),
        F.col("asked.cluster").alias("preferred_cluster"),
        F.col("asked.requested_at").alias("preferred_at"),
    )


def trend_per_day(likes: DataFrame, recent: int = RECENT_DAYS, prior: int = PRIOR_DAYS) -> DataFrame:
    """Likes per Uri in the ``recent`` days up to each day and in the ``prior`` days before them.

    ``likes`` has request_id, Uri and requested_at, redelivered copies included.
    There is a row for each day with a like in its recent period, up to the last day
    of the log. ``trend`` is the ratio of the daily means, null without earlier likes.
    """
    day = F.to_date("requested_at")
    last = likes.agg(F.max(day)).scalar()
    daily = likes.where("Uri is not null").groupBy("Uri", day.alias("day")).agg(F.count_distinct("request_id").alias("n"))
    # Days without likes of their own count too: each day with likes reaches as far as the recent period does.
    reached = F.sequence("day", F.least(F.date_add("day", recent - 1), last))
    days = daily.select("Uri", F.col("day").alias("liked"), "n", F.explode(reached).alias("day"))
    days = days.groupBy("Uri", "day").agg(F.sum(F.when(F.col("day") == F.col("liked"), F.col("n")).otherwise(0)).alias("n"))
    by_day = Window.partitionBy("Uri").orderBy(F.unix_date("day"))  # one row per day at most
    counted = days.select(
        "Uri",
        "day",
        F.sum("n").over(by_day.rangeBetween(1 - recent, 0)).alias(f"likes_{recent}d"),
        F.coalesce(F.sum("n").over(by_day.rangeBetween(1 - recent - prior, -recent)), F.lit(0)).alias(f"likes_prior_{prior}d"),
    )
    return counted.withColumn("trend", F.try_divide(F.col(f"likes_{recent}d") / recent, F.col(f"likes_prior_{prior}d") / prior))


def trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track and day, the likes of the last week against those of the four weeks before."""
    return trend_per_day(read_table(spark, data_dir, "like_requests"))


TRENDING_TRACKS_SQL = """
WITH likes AS (SELECT DISTINCT request_id, Uri, CAST(requested_at AT TIME ZONE 'UTC' AS date) AS day FROM like_requests),
daily AS (SELECT Uri, day, count(*) AS n FROM likes WHERE Uri IS NOT NULL GROUP BY Uri, day),
shown AS (SELECT DISTINCT Uri, CAST(day + CAST(i AS int) AS date) AS day FROM daily, range(7) t(i) WHERE day + CAST(i AS int) <= (SELECT max(day) FROM likes)),
counted AS (
    SELECT s.Uri, s.day, CAST(coalesce(sum(n) FILTER (d.day > s.day - 7), 0) AS bigint) AS likes_7d, CAST(coalesce(sum(n) FILTER (d.day <= s.day - 7), 0) AS bigint) AS likes_prior_28d
    FROM shown s JOIN daily d ON d.Uri = s.Uri AND d.day BETWEEN s.day - 34 AND s.day GROUP BY s.Uri, s.day)
SELECT *, CASE WHEN likes_prior_28d > 0 THEN (likes_7d / 7) / (likes_prior_28d / 28) END AS trend FROM counted
"""


#: Tracks in a user's playlist, and the seed of their order.
PLAYLIST_TRACKS, PLAYLIST_SEED = 5, 42


def playlists(votes: DataFrame, liked: DataFrame, candidates: DataFrame, n: int = PLAYLIST_TRACKS, seed: int = PLAYLIST_SEED) -> DataFrame:
    """Up to ``n`` tracks that each user hasn't liked, from the segment they lean to: (user_id, cluster, rank, row_id, Title, Artist).

    ``votes`` has (user_id, cluster), one row per vote; the most frequent segment that
    ``candidates`` (row_id, cluster, Title, Artist) has wins, the smaller one of a tie.
    ``liked`` has (user_id, Title, Artist). A segment's tracks are in a random order, which
    each user enters at a place of their own; as many more than ``n`` are looked at as
    the user has liked in that segment, so enough are left.
    """
    listed = cut_lineage(rank_within_groups(candidates, ["cluster"], [F.xxhash64(F.lit(seed), "row_id"), "row_id"], "place", "of"))
    sizes = listed.groupBy("cluster").agg(F.max("of").alias("of"))  # one row per segment
    counts = votes.join(F.broadcast(sizes), "cluster").groupBy("user_id", "cluster", "of").agg(F.count("*").alias("votes"))
    leaning = counts.groupBy("user_id").agg(F.min_by(F.struct("cluster", "of"), F.struct(-F.col("votes"), "cluster")).alias("to")).select("user_id", "to.*")
    known = liked.join(leaning, "user_id").join(listed.drop("of", "row_id"), ["cluster", "Title", "Artist"]).select("user_id", "place").distinct()
    start = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.col("of"))
    look = F.least(F.coalesce("n_known", F.lit(0)) + n, "of")
    places = leaning.join(known.groupBy("user_id").agg(F.count("*").alias("n_known")), "user_id", "left").select(
        "user_id", "cluster", F.posexplode(F.transform(F.sequence(F.lit(0).cast("long"), look - 1), lambda k: (start + k) % F.col("of"))).alias("turn", "place")
    )
    left = places.join(known, ["user_id", "place"], "left_anti")
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("turn"))).where(F.col("rank") <= n)
    return ranked.join(listed, ["cluster", "place"]).select("user_id", "cluster", "rank", "row_id", "Title", "Artist")


def user_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's playlist from the segment of most of their likes and segment requests."""
    log = read_table(spark, data_dir, "like_requests")
    likes = segmentation.distinct_requests(log).select("request_id", "user_id").join(classification.predict_requests(spark, data_dir, log), "request_id")
    asked = segmentation.distinct_requests(read_table(spark, data_dir, "cluster_requests"))
    votes = likes.select("user_id", "cluster").unionByName(asked.select("user_id", "cluster"))
    return playlists(votes, log.select("user_id", "Title", "Artist").distinct(), classification.segment_candidates(spark, data_dir))
