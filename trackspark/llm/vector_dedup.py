"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points in order. Vectors that
point the same way have mostly the same nearest points, so an inverted list of
each reference point brings them together. Pairs that share enough points are
verified by their exact cosine. Equal vectors are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import components, stored

#: Vectors are linked from this cosine on.
COSINE = 0.93
#: Nearest reference points that describe a vector, and how many of them a pair must share to be verified.
NEAREST, SHARED = 12, 3
#: One reference point for so many vectors keeps the inverted lists short; there are at least and at most so many.
VECTORS_PER_PIVOT, PIVOTS = 32, (256, 16_384)
#: No two reference points have this cosine. Else the nearest ones of a large group's members would all lie
#: inside the group, where each member's own noise decides which they are.
APART = 0.8


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, n: int = NEAREST) -> np.ndarray:
    """Numbers of each vector's ``n`` nearest reference points by angle, nearest first."""
    close = vectors @ (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).T
    n = min(n, close.shape[1])
    some = np.argpartition(-close, n - 1, axis=1)[:, :n]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(close, some, 1), axis=1, kind="stable"), 1)


def spread_pivots(drawn: np.ndarray) -> np.ndarray:
    """As many reference points as were drawn, none of them near another.

    Drawn points near an earlier one are replaced by random directions. There are
    fewer points only if vectors are so short that no more have room.
    """
    points = np.vstack([drawn, np.random.default_rng(len(drawn)).normal(size=drawn.shape)])
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    free, kept = np.ones(len(units), bool), []
    for k in range(len(units)):
        if free[k]:
            kept.append(k)
            if len(kept) == len(drawn):
                break
            free[k + 1 :] &= units[k + 1 :] @ units[k] < APART
    return points[kept]


def _index(classes: DataFrame) -> DataFrame:
    """Inverted lists: (kind, pivot, id), where vectors of one ``kind`` may be compared.

    Reference points are vectors drawn by hash, at most PIVOTS[1] of all lengths, spread out.
    """
    draw = min(PIVOTS[1], max(PIVOTS[0], classes.count() // VECTORS_PER_PIVOT))
    rows = classes.orderBy(F.xxhash64("id"), "id").select("vector").limit(draw).collect()
    points: dict[int, np.ndarray] = {}
    for row in rows:
        points.setdefault(len(row.vector), []).append(row.vector)
    shared = classes.sparkSession.sparkContext.broadcast({n: spread_pivots(np.array(p)) for n, p in points.items()})  # at most PIVOTS[1] vectors

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, sizes = batch.column("vector"), np.asarray(batch.column("vector").value_lengths())
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                for part in np.array_split(at, -(-len(at) // 1000)):
                    # Rare lengths have few reference points or none; axes make up for them, so that pairs can share enough.
                    pivots = shared.value.get(size, np.zeros((0, size)))
                    if len(pivots) < NEAREST:
                        pivots = np.vstack([pivots, np.eye(size), -np.eye(size)])
                    near = nearest_pivots(_matrix(vectors.take(pa.array(part))), pivots)
                    owner = pa.array(np.repeat(part, near.shape[1]))
                    yield pa.RecordBatch.from_arrays([batch.column("kind").take(owner), pa.array(near.ravel().astype(np.int32)), batch.column("id").take(owner)], ["kind", "pivot", "id"])

    return classes.select("kind", "id", "vector").mapInArrow(describe, "kind string, pivot int, id long")


def _verified(pairs: DataFrame, classes: DataFrame, cosine: float) -> DataFrame:
    """Pairs (a, b) whose exact cosine, in double precision, is at least ``cosine``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("vector_a").value_lengths())
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                a, b = _matrix(some.column("vector_a")), _matrix(some.column("vector_b"))
                near = (a * b).sum(1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
                yield some.select(["a", "b"]).filter(pa.array(near >= cosine))

    for end in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(end), F.col("vector").alias(f"vector_{end}")), end)
    return pairs.mapInArrow(verify, "a long, b long")


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of equal label.

    Columns: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id that links reach), kept (whether that is the vector
    itself). Vectors that are null, zero, or hold null or non-finite numbers
    link with nothing, and so do those without label; so do vectors of
    different lengths with each other. One row per input row; rows that repeat
    an id should be made distinct before.
    """
    number = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string"))).alias("kind"), number.alias("vector"))
    known = rows.where("kind is not null")
    # Equal vectors of one label are a class, under its smallest id.
    classes = stored(known.groupBy("kind", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    lists = stored(_index(classes), "pivot-lists")
    other = lists.withColumnRenamed("id", "b")
    pairs = lists.withColumnRenamed("id", "a").join(other, ["kind", "pivot"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    links = stored(_verified(pairs.where(F.col("shared") >= SHARED).select("a", "b"), classes, cosine), "vector-links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("near"))
    groups = components(links).withColumnRenamed("id", "_id")
    # Vectors without copies or links are alone, so only the others are looked up; unusable ones get keys that no class has.
    linked = classes.join(near, "id", "left").join(groups, F.col("id") == F.col("_id"), "left").where("copies > 1 or near is not null")
    summed = linked.select(
        "kind", "vector", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    every = rows.withColumn("kind", F.coalesce("kind", F.col("vec_id").cast("string")))
    found = every.join(stored(summed, "linked-classes"), ["kind", "vector"], "left")
    found = found.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
