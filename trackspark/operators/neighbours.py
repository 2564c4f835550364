"""Exact nearest neighbours of many points among many others, without comparing all pairs.

Reference points split the space into cells: each point belongs to its nearest one.
A cell's points, in order of their distance from it, are cut into blocks. From a
query's distances to the reference points the triangle inequality gives, for every
block, a distance below which none of its points can be. Each query is answered in a
few promising blocks first; of the rest it visits only those that could hold
something nearer than the k-th neighbour found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.operators.ranking import rank_within_groups
from trackspark.session import cut_lineage

#: Reference points at most. Small tables get the square root of their number of points.
REFERENCES = 1024
#: Points in a block; blocks grow where there would be more of them than BLOCKS, so that each task can hold the list of blocks.
BLOCK_POINTS, BLOCKS = 512, 1 << 16
#: Blocks in which a query is answered first, and queries that are compared with a block together.
FIRST_BLOCKS, QUERIES = 3, 1024
#: Bounds of queries and blocks that a task holds at a time.
BOUNDS = 1 << 20
#: Shares by which bounds are widened, against rounding errors.
SLACK = 1e-9


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _packed(points: DataFrame, references: np.ndarray) -> DataFrame:
    """(id, vector, kind) with vectors as bytes, their cell and their distance from its reference point."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                away = _distances(vectors, references)
                cell = away.argmin(1)
                cells = [pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(cell, pa.int64()), pa.array(away[np.arange(len(cell)), cell])]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("kind"), *cells], ["id", "kind", "vector", "cell", "away"])

    rows = points.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"), F.col("kind").cast("long"))
    return rows.mapInArrow(place, "id long, kind long, vector binary, cell long, away double")


class _Blocks:
    """Where the blocks lie, and how near to a query their points can be at least."""

    def __init__(self, references: np.ndarray, rows: list):
        self.references = references
        self.names = np.array([r.block for r in rows], np.int64)
        self.cells = np.array([r.cell for r in rows], np.int64)
        self.inner, self.outer = np.array([r.inner for r in rows]), np.array([r.outer for r in rows])

    def least(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query and block: a bound that no distance is below, and the distance to the block's reference point."""
        away = _distances(vectors, self.references)
        home = away.argmin(1)
        nearest = away[np.arange(len(home)), home][:, None]
        # Points of another cell lie beyond the plane halfway between its reference point and the query's own.
        between = _distances(self.references[home], self.references)
        plane = np.divide(away**2 - nearest**2, 2 * between, out=np.zeros_like(away), where=between > 0)
        away, plane = away[:, self.cells], plane[:, self.cells]
        return np.maximum.reduce([away - self.outer, self.inner - away, plane]) * (1 - SLACK) - SLACK, away


def _visits(queries: DataFrame, blocks: _Blocks, first: bool) -> DataFrame:
    """Queries with a block each that they have to see: the first few, or later all others that can be near enough."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BOUNDS // len(blocks.names))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                least, away = blocks.least(_vectors(batch.column("vector")))
                count = min(FIRST_BLOCKS, least.shape[1])
                promising = np.argpartition(least + away * 1e-3, count - 1)[:, :count]
                seen = np.zeros(least.shape, bool)
                np.put_along_axis(seen, promising, True, 1)
                wanted = seen if first else ~seen & (least <= batch.column("limit").to_numpy()[:, None])
                query, block = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(query)).columns, pa.array(blocks.names[block])], [*batch.schema.names, "block"])

    rows = queries.select("id", "kind", "vector", "limit")
    return rows.mapInArrow(visit, "id long, kind long, vector binary, limit double, block long")


def _answers(visits: DataFrame, blocks: DataFrame, k: int, groups: int) -> DataFrame:
    """The k nearest points of each visited block within the query's limit: (query, id, distance)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, members = batch.column("asked")[row].values, batch.column("members")[row].values
                a, b = _vectors(asked.field("vector")), _vectors(members.field("vector"))
                kind_a, kind_b = (np.array(x.field("kind").fill_null(0)) for x in (asked, members))
                distances = _distances(a, b)
                distances[(kind_a[:, None] == kind_b) & (kind_b != 0)] = np.inf
                near = np.argpartition(distances, k - 1)[:, :k] if len(b) > k else np.tile(np.arange(len(b)), (len(a), 1))
                query, member = np.repeat(np.arange(len(a)), near.shape[1]), near.ravel()
                exact = np.sqrt(((a[query] - b[member]) ** 2).sum(1))
                keep = np.isfinite(distances[query, member]) & (exact <= np.array(asked.field("limit"))[query] * (1 + SLACK) + SLACK)
                found = [asked.field("id").take(pa.array(query[keep])), members.field("id").take(pa.array(member[keep])), pa.array(exact[keep])]
                yield pa.RecordBatch.from_arrays(found, ["query", "id", "distance"])

    # Many queries may want the same block, so they come to it in groups of about QUERIES.
    asked = visits.groupBy("block", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("_group")).agg(F.collect_list(F.struct("id", "kind", "vector", "limit")).alias("asked"))
    return asked.join(blocks.select("block", "members"), "block").select("asked", "members").mapInArrow(compare, "query long, id long, distance double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query's answers: (query, near), where near lists (distance, id)."""
    return found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "id"))), 1, k).alias("near"))


def nearest_neighbours(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The ``k`` points nearest to each query: (query, rank, id, distance), rank from 1, ties by id.

    Both tables have id (long), vector (array of finite numbers, all of one
    length) and kind (long or null): a point of the query's own kind is never its
    neighbour. Ids must be unique. Queries with fewer than ``k`` possible
    neighbours get all of them.
    """
    n = points.count()
    drawn = points.orderBy(F.xxhash64("id"), "id").limit(max(1, min(REFERENCES, isqrt(n)))).select("vector").collect()
    if not drawn:
        return queries.sparkSession.createDataFrame([], "query long, rank int, id long, distance double")
    references = np.array([r.vector for r in drawn], float)
    size = max(BLOCK_POINTS, -(-n // BLOCKS))
    ranked = rank_within_groups(_packed(points, references), ["cell"], ["away", "id"], "place", "_size")
    blocks = cut_lineage(
        ranked.groupBy("cell", F.expr(f"place div {size}").alias("ring"))
        .agg(F.min("away").alias("inner"), F.max("away").alias("outer"), F.collect_list(F.struct("id", "kind", "vector")).alias("members"))
        .withColumn("block", F.shiftleft("cell", 40) + F.col("ring"))
    )
    listed = _Blocks(references, blocks.select("block", "cell", "inner", "outer").collect())  # at most BLOCKS + REFERENCES rows
    asked = cut_lineage(_packed(queries, references).withColumn("limit", F.lit(float("inf"))))
    groups = max(1, -(-asked.count() // QUERIES))

    first = cut_lineage(_best(_answers(_visits(asked, listed, True), blocks, k, groups), k))
    limits = first.select(F.col("query").alias("id"), F.when(F.size("near") == k, F.col("near")[k - 1]["distance"]).alias("_limit"))
    again = asked.join(limits, "id", "left").withColumn("limit", F.coalesce("_limit", "limit"))
    later = _answers(_visits(again, listed, False), blocks, k, groups)
    both = first.select("query", F.inline("near")).select("query", "id", "distance").unionByName(later)
    return _best(both, k).select("query", F.posexplode("near").alias("place", "one")).select("query", (F.col("place") + 1).alias("rank"), "one.id", "one.distance")
