"""Correlations, histograms, density curves, box plots and distributed running totals."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackspark.operators import stats
from trackspark.operators.quantiles import box_outliers, box_stats
from trackspark.operators.ranking import rank_within_groups, running_totals


def test_pairwise_correlation_deletes_per_pair(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (None, 9.0), (4.0, 7.0)], "x double, y double")
    cells = {(r["col_x"], r["col_y"]): r["corr"] for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert cells[("x", "y")] == pytest.approx(0.848555, abs=1e-6)
    assert cells[("y", "x")] == cells[("x", "y")]
    assert cells[("x", "x")] == pytest.approx(1.0)


def test_constant_column_gives_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    cells = {(r["col_x"], r["col_y"]): r["corr"] for r in stats.correlation_matrix(df, ["x", "c"]).collect()}
    assert cells[("x", "c")] is None and cells[("c", "c")] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (float("inf"),)], "v double")
    rows = stats.histogram(df, ["v"], 2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = stats.histogram(const, ["v"], 30).collect()
    assert sum(r["n"] for r in rows) == 2 and len(rows) == 30
    assert min(r["lo"] for r in rows) == 2.5 and max(r["hi"] for r in rows) == pytest.approx(3.5)


def test_kde_matches_numpy(spark):
    vals = [0.1, 0.4, 0.4, 0.9, 1.3, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r["point"]: r for r in stats.kde_curve(df, ["v"], 200, 30).collect()}
    arr = np.array(vals)
    h = arr.std(ddof=1) * len(arr) ** -0.2
    xs = np.linspace(arr.min(), arr.max(), 200)
    dens = np.exp(-0.5 * ((xs[:, None] - arr[None, :]) / h) ** 2).sum(1) / (len(arr) * h * math.sqrt(2 * math.pi))
    for j in (0, 57, 199):
        assert got[j]["x"] == pytest.approx(xs[j])
        assert got[j]["density"] == pytest.approx(dens[j])
        assert got[j]["scaled_count"] == pytest.approx(dens[j] * len(arr) * (arr.max() - arr.min()) / 30)


def test_density_grid_is_mirrored(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 0.0), (0.5, 0.5)], "a double, b double")
    rows = stats.density_grid(df, ["a", "b"], 2).collect()
    ab = {(r["x_bin"], r["y_bin"]): r["n"] for r in rows if r["x"] == "a"}
    ba = {(r["y_bin"], r["x_bin"]): r["n"] for r in rows if r["x"] == "b"}
    assert ab == ba and sum(ab.values()) == 3


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([("g", float(v), i) for i, v in enumerate([1, 2, 3, 4, 100])], "g string, v double, id int")
    s = box_stats(df, ["g"], "v").collect()[0]
    assert (s["q1"], s["median"], s["q3"], s["whisker_lo"], s["whisker_hi"]) == (2.0, 3.0, 4.0, 1.0, 4.0)
    out = box_outliers(df, box_stats(df, ["g"], "v"), ["g"], "v").collect()
    assert [r["v"] for r in out] == [100.0]


def test_running_totals_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # One key holds most rows, as a skewed export file or label would.
    keys = rng.choice(["hot", "a", "b"], size=500, p=[0.8, 0.1, 0.1])
    w = rng.integers(0, 5, size=500)
    rows = [(str(k), int(i), int(x)) for i, (k, x) in enumerate(zip(keys, w))]
    df = spark.createDataFrame(rows, "k string, pos long, w long").repartition(5)
    got = {r["pos"]: (r["_before"], r["_total"]) for r in running_totals(df, ["k"], ["pos"], "w", partitions=6).collect()}
    for k in set(keys):
        sub = [(p, x) for kk, p, x in rows if kk == k]
        acc, total = 0, sum(x for _, x in sub)
        for p, x in sorted(sub):
            assert got[p] == (acc, total)
            acc += x


def test_rank_within_groups(spark):
    df = spark.createDataFrame([(g, i) for g in ("x", "y") for i in range(50)], "g string, i long")
    ranked = rank_within_groups(df, ["g"], [F.col("i").desc()]).collect()
    assert all(r["_rank"] == 49 - r["i"] and r["_group_n"] == 50 for r in ranked)
