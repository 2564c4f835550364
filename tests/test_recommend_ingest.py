"""Recommendation exclusions and pools, tolerant CSV parsing, profile CSV and fallback loading."""

import csv
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trackspark.operators import recommend
from trackspark.sources.catalog import scan_with_fallback
from trackspark.sources.profiles_csv import read_profiles_csv, write_profiles_csv


def test_exclude_liked_keeps_null_rows(spark):
    cands = spark.createDataFrame([("t", "a"), (None, "a"), ("u", "a")], "Title string, Artist string")
    liked = spark.createDataFrame([("t", "a"), (None, "a")], "Title string, Artist string")
    kept = sorted((r["Title"] or "", r["Artist"]) for r in recommend.exclude_liked(cands, liked).collect())
    assert kept == [("", "a"), ("u", "a")]


def like_brute_force(rows, reqs, order, n=5):
    want = {}
    for rid, cl, title, artist in reqs:
        if cl is None:
            continue
        pool = [
            rid2 for rid2, c, t, a in rows
            if c == cl and not (title is not None and t == title and a == artist)
        ]
        want[rid] = sorted(pool, key=lambda x: (order[x], x))[:n]
    return {k: v for k, v in want.items() if v}


# Made-up catalogues. The first repeats (Title, Artist) pairs and has null
# titles; in the second one track's copies fill about two thirds of segment 0.
LIKE_CASES = {
    "repeats": [(i, i % 2, f"t{i % 7}" if i % 11 else None, f"a{i % 3}") for i in range(120)],
    "hot_pair": [
        (i, i % 2, "hot" if i % 2 == 0 and i % 3 else (f"t{i % 5}" if i % 13 else None), "a0" if i % 2 == 0 and i % 3 else f"a{i % 3}")
        for i in range(300)
    ],
}


@pytest.mark.parametrize("case", sorted(LIKE_CASES))
def test_like_recommendations_equal_brute_force(spark, case):
    rows = LIKE_CASES[case]
    cands = spark.createDataFrame(rows, "row_id long, cluster int, Title string, Artist string")
    req_rows = [
        (1, 0, "t0", "a0"), (2, 1, "t1", "a1"), (3, 0, None, "a0"), (4, None, "t2", "a2"), (5, 1, "zz", "a1"),
        (6, 0, "hot", "a0"), (7, 1, "hot", "a0"), (8, 0, "t1", "a1"), (9, 0, "hot", "a0"),
    ]
    reqs = spark.createDataFrame(req_rows, "request_id long, cluster int, Title string, Artist string")
    got = {}
    for r in recommend.recommend_excluding_liked(reqs, cands, 5, 42).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["row_id"]))
    order = {r["row_id"]: r["_h"] for r in cands.select("row_id", F.xxhash64(F.lit(42), F.col("row_id")).alias("_h")).collect()}
    want = like_brute_force(rows, req_rows, order)
    assert {k: [row for _, row in sorted(v)] for k, v in got.items()} == want
    assert all(len(v) == 5 for v in want.values())


def test_cluster_recommendations(spark):
    cands = spark.createDataFrame([(i, i % 3, f"t{i}", "a") for i in range(10)], "row_id long, cluster int, Title string, Artist string")
    profiles = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "cluster int, x double")
    reqs = spark.createDataFrame([(1, 0), (2, 0), (3, None), (4, 9)], "request_id long, cluster int")
    out = recommend.recommend_from_cluster(reqs, cands, profiles, 5, 43).collect()
    by = {}
    for r in out:
        by.setdefault(r["request_id"], []).append(r["row_id"])
    assert set(by) == {1, 2} and len(by[1]) == 4 and by[1] == by[2]
    assert all(r["mean_x"] == 1.0 for r in out)


# The lines below are made up for the test: deliberately broken CSV records.
DIRTY = [
    b",a,b",
    b'0,"x ""q"", y",1',
    b"1,short",
    b"2,long,3,4",
    b'3, "sp, c",5',
    b'4,"m',
    b'l",6',
    b"5,bad\xffbyte,7",
    b"6,NA,8",
    b"7,trail,9,",
]


def test_profiles_csv_round_trip(spark, tmp_path):
    prof = spark.createDataFrame([(1, 0.5, 2.0), (0, 1.5, None)], "Cluster_KMeans int, a double, b double")
    path = write_profiles_csv(prof, str(tmp_path / "p.csv"), "Cluster_KMeans", ["a", "b"])
    back = read_profiles_csv(spark, path, "Cluster_KMeans", ["a", "b"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, prof.collect()))


def test_scan_with_fallback(spark, small_dir, tmp_path):
    empty = str(tmp_path / "empty.parquet")
    spark.createDataFrame([], "a long").write.parquet(empty)
    csv_path = str(tmp_path / "c.csv")
    with open(csv_path, "w") as fh:
        fh.write(",x\n0,1.5\n1,2.5\n")
    got = scan_with_fallback(spark, empty, csv_path)
    assert got.count() == 2 and "row_index" in got.columns
    none = scan_with_fallback(spark, str(tmp_path / "missing"), str(tmp_path / "missing.csv"))
    assert none.count() == 0 and "Artist" in none.columns
    full = scan_with_fallback(spark, os.path.join(small_dir, "track_catalog.parquet"), None)
    assert full.count() == spark.read.parquet(os.path.join(small_dir, "track_catalog.parquet")).count()


def test_csv_copy_with_breaks_and_quotes_reads_back(spark, small_dir, tmp_path):
    catalog = spark.read.parquet(os.path.join(small_dir, "track_catalog.parquet"))
    rows = catalog.toPandas()
    assert rows.Description.str.contains("\n").any()
    # Made-up descriptions with everything that CSV has to quote.
    rows.loc[:2, "Description"] = ['say ""hi""\nthere, "you"', "a,b\r\nc", '"']
    path = str(tmp_path / "copy.csv")
    rows.rename(columns={"row_index": ""}).to_csv(path, index=False)
    got = scan_with_fallback(spark, str(tmp_path / "missing"), path)
    assert got.count() == len(rows) and dict(got.dtypes)["Views"] == "double" and dict(got.dtypes)["row_index"] in ("int", "bigint")
    found = {r.row_index: r.Description for r in got.select("row_index", "Description").collect()}
    assert [found[i] for i in rows.row_index[:3]] == ['say ""hi""\nthere, "you"', "a,b\r\nc", '"']
