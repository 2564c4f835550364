"""Nearest neighbours and as-of joins against brute force."""

import datetime as dt

import numpy as np
import pytest

from trackspark.operators import neighbours
from trackspark.operators.asof import last_before

DRAW = np.random.default_rng(8)
CENTRES = DRAW.normal(size=(30, 6)) * 10
POINTS = np.vstack([CENTRES[DRAW.integers(30, size=4000)] + DRAW.normal(size=(4000, 6)), np.zeros((40, 6)), np.full((1, 6), 1e4)])
KINDS = [None if k % 5 == 0 else k % 50 for k in range(len(POINTS))]
SCHEMA = "id long, vector array<double>, kind long"


def brute_force(query, kind, points, kinds, k):
    distances = np.sqrt(((points - query) ** 2).sum(1))
    distances[[kind is not None and kind == other for other in kinds]] = np.inf
    return np.sort(distances[np.isfinite(distances)])[:k]


@pytest.mark.parametrize("n,k", [(len(POINTS), 5), (len(POINTS), 1), (3, 5)])
def test_neighbours_are_the_nearest(spark, monkeypatch, n, k):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 64)
    points = spark.createDataFrame([(i, POINTS[i].tolist(), KINDS[i]) for i in range(n)], SCHEMA).repartition(4)
    asked = [(i, (POINTS[i * 7] + (i % 3) * 0.1).tolist(), KINDS[i * 7]) for i in range(300)]
    found = {}
    for row in neighbours.nearest_neighbours(spark.createDataFrame(asked, SCHEMA), points, k).collect():
        found.setdefault(row["query"], {})[row["rank"]] = (row["distance"], row["id"])
    for i, vector, kind in asked:
        expected = brute_force(np.array(vector), kind, POINTS[:n], KINDS[:n], k)
        near = found.get(i, {})
        assert sorted(near) == list(range(1, len(expected) + 1))
        assert [near[r][0] for r in sorted(near)] == pytest.approx(expected, abs=1e-9)
        assert len({point for _, point in near.values()}) == len(near)
        assert all(kind is None or KINDS[point] != kind for _, point in near.values())


def test_most_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 64)
    compared = []
    answers = neighbours._answers
    monkeypatch.setattr(neighbours, "_answers", lambda visits, *rest: compared.append(visits.count()) or answers(visits, *rest))
    points = spark.createDataFrame([(i, POINTS[i].tolist(), None) for i in range(len(POINTS))], SCHEMA)
    neighbours.nearest_neighbours(points.limit(500), points, 5).count()
    blocks = len(POINTS) / 64
    assert sum(compared) < 500 * blocks / 3


def test_no_points(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [0.0], None)], SCHEMA)
    assert neighbours.nearest_neighbours(some, none, 3).count() == neighbours.nearest_neighbours(none, some, 3).count() == 0


@pytest.mark.parametrize("partitions", [1, 16])
def test_last_before(spark, partitions):
    start = dt.datetime(2025, 1, 1)
    # Key 1 has most of the rows; times tie often; keys and times can be missing.
    keys = [None if k % 41 == 0 else 1 if k % 4 else k % 9 for k in range(1500)]
    times = [None if k % 53 == 0 else start + dt.timedelta(minutes=int(m)) for k, m in enumerate(DRAW.integers(400, size=1500))]
    events, marks = [(k, keys[k], times[k]) for k in range(500)], [(k, keys[k], times[k], k * 2) for k in range(500, 1500) if k % 3 == 0]
    found = last_before(
        spark.createDataFrame(events, "id long, who long, at timestamp"), spark.createDataFrame(marks, "id long, who long, at timestamp, value long"), "who", "at", "id", "last", partitions
    )
    rows = found.collect()
    assert len(rows) == 500
    for row in rows:
        before = [m for m in marks if None not in (m[1], m[2], row.who, row.at) and m[1] == row.who and m[2] < row.at]
        expected = max(before, key=lambda m: (m[2], m[0]), default=None)
        assert (tuple(row["last"]) if row["last"] else None) == expected
