"""Batch recommendation: random tracks from a request's segment, with exclusions.

Picks are "uniformly random, seeded": candidates are ordered by a seeded hash
of their row id, so the draw depends only on the seed and the data. Requests
are never joined to whole segments, and no pool grows with the data.

A liked-track request wants the first n candidates of its segment, in hash
order, whose (Title, Artist) differs from the liked pair. Each segment offers
its first 2n candidates. A pair holding at most n of those 2n leaves at least
n others, so requests for such pairs are answered exactly from them. Only a
pair holding more than n of the 2n can be short, and a segment has at most one
such "hot" pair; for it the segment offers a second pool: its first n
candidates of any other pair. Pools are thus at most 3n rows per segment,
however many copies of one track the catalogue holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def same_track(left_title, left_artist, right_title, right_artist):
    """Exact title and artist equality; a null on either side never matches."""
    return F.coalesce((left_title == right_title) & (left_artist == right_artist), F.lit(False))


def liked_matches(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, row_id) for catalogue rows with the request's exact Title and Artist."""
    req = requests.select("request_id", F.col("Title").alias("_t"), F.col("Artist").alias("_a")).where(
        F.col("_t").isNotNull() & F.col("_a").isNotNull()
    )
    cat = catalog.select("row_id", "Title", "Artist").where(F.col("Title").isNotNull() & F.col("Artist").isNotNull())
    return req.join(cat, (req["_t"] == cat["Title"]) & (req["_a"] == cat["Artist"]), "inner").select(
        "request_id", "row_id"
    )


def exclude_liked(candidates: DataFrame, liked: DataFrame) -> DataFrame:
    """Candidates minus every row with a liked (Title, Artist); null never matches."""
    l = liked.select(F.col("Title").alias("_lt"), F.col("Artist").alias("_la"))
    return candidates.join(l, same_track(candidates["Title"], candidates["Artist"], l["_lt"], l["_la"]), "left_anti")


def hash_pool(candidates: DataFrame, cluster: str, size: int, seed: int) -> DataFrame:
    """The first ``size`` candidates of each segment in seeded-hash order, with 0-based rank.

    The limit is applied inside each task before the shuffle (window group
    limit), so the shuffle moves at most ``size`` rows per segment and task.
    """
    h = F.xxhash64(F.lit(seed), F.col("row_id"))
    w = Window.partitionBy(cluster).orderBy(F.col("_h"), F.col("row_id"))
    return (
        candidates.withColumn("_h", h)
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= size)
        .drop("_h")
    )


def hot_pairs(base: DataFrame, n: int, cluster: str) -> DataFrame:
    """(segment, _ht, _ha): pairs holding more than n rows of a 2n-row base pool; one per segment at most."""
    return (
        base.where(F.col("Title").isNotNull() & F.col("Artist").isNotNull())
        .groupBy(cluster, "Title", "Artist")
        .agg(F.count(F.lit(1)).alias("_m"))
        .where(F.col("_m") > n)
        .select(cluster, F.col("Title").alias("_ht"), F.col("Artist").alias("_ha"))
    )


def like_pool(candidates: DataFrame, n: int = 5, seed: int = 42, cluster: str = "cluster") -> DataFrame:
    """The bounded per-segment pool liked-track requests draw from (at most 3n rows per segment).

    Columns: row_id, segment, Title, Artist, _pos, _kind (0 base, 1 hot-pair
    fallback) and the segment's hot pair (_ht, _ha), null when it has none.
    """
    cands = candidates.select("row_id", cluster, "Title", "Artist")
    base = hash_pool(cands, cluster, 2 * n, seed)
    # At most one row per segment, so the hot table is model-sized (segments, not rows).
    hot_rows = hot_pairs(base, n, cluster).collect()
    base = base.withColumn("_kind", F.lit(0))
    if not hot_rows:
        null = F.lit(None).cast("string")
        return base.withColumn("_ht", null).withColumn("_ha", null)
    spark = candidates.sparkSession
    hot = spark.createDataFrame(hot_rows, hot_pairs(base, n, cluster).schema)
    fallback = cands.join(F.broadcast(hot), cluster, "inner").where(
        ~same_track(F.col("Title"), F.col("Artist"), F.col("_ht"), F.col("_ha"))
    )
    fallback = hash_pool(fallback, cluster, n, seed).withColumn("_kind", F.lit(1))
    base = base.join(F.broadcast(hot), cluster, "left")
    cols = ["row_id", cluster, "Title", "Artist", "_pos", "_kind", "_ht", "_ha"]
    return base.select(*cols).unionByName(fallback.select(*cols))


def answer_like(requests: DataFrame, pool: DataFrame, n: int = 5, cluster: str = "cluster") -> DataFrame:
    """(request_id, cluster, rank, row_id, Title, Artist) from a pool of :func:`like_pool`."""
    req = requests.select(
        "request_id", F.col(cluster).alias("_c"), F.col("Title").alias("_lt"), F.col("Artist").alias("_la")
    ).where(F.col("_c").isNotNull())
    hot_request = same_track(F.col("_lt"), F.col("_la"), F.col("_ht"), F.col("_ha"))
    usable = F.when(
        F.col("_kind") == 0, ~hot_request & ~same_track(F.col("Title"), F.col("Artist"), F.col("_lt"), F.col("_la"))
    ).otherwise(hot_request)
    joined = req.join(pool, req["_c"] == pool[cluster], "inner").where(usable)
    # One window group per request, holding at most 3n pool rows.
    w = Window.partitionBy("request_id").orderBy("_pos")
    return (
        joined.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("request_id", F.col("_c").cast("int").alias("cluster"), "rank", "row_id", "Title", "Artist")
    )


def recommend_excluding_liked(
    requests: DataFrame, candidates: DataFrame, n: int = 5, seed: int = 42, cluster: str = "cluster"
) -> DataFrame:
    """(request_id, cluster, rank, row_id, Title, Artist): up to n picks per request.

    ``requests`` carries request_id, cluster and the liked Title and Artist;
    ``candidates`` carries row_id, cluster, Title and Artist.
    """
    return answer_like(requests, like_pool(candidates, n, seed, cluster), n, cluster)


def cluster_pool(
    candidates: DataFrame, profiles: DataFrame, n: int = 5, seed: int = 43, cluster: str = "cluster",
    prefix: str = "mean_",
) -> DataFrame:
    """Per segment: its seeded draw of up to n tracks with rank, joined to its profile."""
    pool = hash_pool(candidates.select("row_id", cluster, "Title", "Artist"), cluster, n, seed)
    pool = pool.withColumn("rank", F.col("_pos").cast("int")).drop("_pos")
    feats = [c for c in profiles.columns if c != cluster]
    prof = profiles.select(F.col(cluster), *[F.col(c).alias(prefix + c) for c in feats])
    return pool.join(prof, cluster, "inner").select(
        F.col(cluster).cast("int").alias(cluster), "rank", "row_id", "Title", "Artist", *[prefix + c for c in feats]
    )


def answer_cluster(requests: DataFrame, pool: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Every request gets its segment's pool rows (at most n per segment)."""
    req = requests.select("request_id", F.col(cluster).cast("int").alias(cluster)).where(F.col(cluster).isNotNull())
    rest = [c for c in pool.columns if c != cluster]
    return req.join(pool, cluster, "inner").select("request_id", cluster, *rest)


def recommend_from_cluster(
    requests: DataFrame,
    candidates: DataFrame,
    profiles: DataFrame,
    n: int = 5,
    seed: int = 43,
    cluster: str = "cluster",
    prefix: str = "mean_",
) -> DataFrame:
    """(request_id, cluster, rank, row_id, Title, Artist, mean_<feature>...) per request.

    Every request for a segment gets the same seeded draw of up to n tracks
    and the segment's profile. Pool and profiles are at most n and 1 rows per
    segment.
    """
    return answer_cluster(requests, cluster_pool(candidates, profiles, n, seed, cluster, prefix), cluster)
