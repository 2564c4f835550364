"""Quality and exploration operators on hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from trackspark.operators import explore, quality


def test_null_counts_and_means_skip_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert quality.null_counts(df).collect()[0]["n_null"] == 2
    assert explore.column_means(df, {"m": "x"}).collect()[0]["m"] == 1.0


def test_duplicates_null_equals_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert quality.duplicate_count(df).collect()[0]["n_duplicates"] == 2


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = explore.describe_numeric(df, ["x"]).collect()[0]
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and r["min"] == 1.0 and r["max"] == 10.0


def test_quartiles_survive_repartition_and_skew(spark):
    rows = [(0.0,)] * 300 + [(float(i),) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    r = explore.describe_numeric(df, ["x"]).collect()[0]
    import numpy as np

    vals = np.array([x for (x,) in rows])
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert r[name] == pytest.approx(float(np.quantile(vals, q)))


def test_value_shares(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "t string")
    got = {r["t"]: r["pct"] for r in explore.value_shares(df, "t").collect()}
    assert got == {"a": 75.0, "b": 25.0}


def test_top_groups_by_sum(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), (None, 9.0)], "k string, v double")
    got = [(r["k"], r["total"]) for r in explore.top_groups_by_sum(df, "k", "v", 10).collect()]
    assert got == [("a", 3.0), ("b", 0.0)]


def test_top_rows_ties_and_missing(spark):
    df = spark.createDataFrame([(0, 5.0), (1, 9.0), (2, 9.0), (3, None)], "row_id long, m double")
    top = explore.top_rows_per_metric(df, ["m"], 1, keep=())
    assert [r["row_id"] for r in top.collect()] == [1]
    all4 = explore.top_rows_per_metric(df, ["m"], 4, keep=()).orderBy("rank")
    assert [r["row_id"] for r in all4.collect()] == [1, 2, 0, 3]


def test_sample_rows_small_and_stable(spark):
    df = spark.createDataFrame([(i,) for i in range(3)], "row_id long")
    assert sorted(r[0] for r in explore.sample_rows(df, 5, 42).collect()) == [0, 1, 2]
    big = spark.createDataFrame([(i,) for i in range(1000)], "row_id long")
    a = [r[0] for r in explore.sample_rows(big, 5, 42).collect()]
    b = [r[0] for r in explore.sample_rows(big.repartition(9), 5, 42).collect()]
    assert a == b and len(set(a)) == 5


def test_repeated_and_top_groups(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("c",), ("c",), (None,)], "k string")
    rep = explore.keep_repeated_groups(df, "k", 2)
    assert sorted(r[0] for r in rep.collect()) == ["a", "a", "c", "c", "c"]
    top = explore.keep_top_groups(rep, "k", 1)
    assert [r[0] for r in top.collect()] == ["c", "c", "c"]


def test_column_profile_first_row_and_grade(spark):
    df = spark.createDataFrame(
        [(0, None, True, "x" * 25), (1, 2.0, False, "b"), (2, float("nan"), None, "b")],
        "row_index long, v double, f boolean, s string",
    )
    rows = {r["column"]: r for r in quality.column_profile(df, "row_index").collect()}
    assert rows["v"]["example"] == "N/A" and rows["v"]["n_null"] == 2 and rows["v"]["n_distinct"] == 1
    assert rows["f"]["example"] == "True" and rows["f"]["grade"] == "Crítica"
    assert rows["s"]["example"] == "x" * 20 + "..." and rows["s"]["grade"] == "Excelente"


def test_column_profile_tied_first_rows_and_empty_table(spark):
    tied = spark.createDataFrame([(3, "b"), (0, "a"), (0, "a"), (1, None)], "row_index long, s string")
    r = quality.column_profile(tied, "row_index").collect()[0]
    assert (r["example"], r["n_distinct"], r["n_null"]) == ("a", 2, 1)
    empty = spark.createDataFrame([], "row_index long, s string")
    r = quality.column_profile(empty, "row_index").collect()[0]
    assert (r["column"], r["example"], r["n_distinct"], r["n_null"]) == ("s", "N/A", 0, 0)
    assert r["completeness_pct"] is None


def test_quality_summary(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b")], "x double, s string")
    r = quality.quality_summary(df).collect()[0]
    assert (r["null_cells"], r["cols_with_nulls"], r["completeness_pct"]) == (1, 1, 75.0)
    empty = spark.createDataFrame([], "x double")
    assert quality.quality_summary(empty).collect()[0]["completeness_pct"] is None


def test_schema_census_counts_kinds(spark):
    df = spark.createDataFrame([(1, 1.0, "a", True)], "a long, b double, c string, d boolean")
    rows = {r["column"]: r for r in quality.schema_census(df).collect()}
    assert rows["a"]["kind"] == "numeric" and rows["a"]["n_of_kind"] == 2
    assert rows["d"]["type"] == "boolean" and rows["c"]["kind"] == "text"


def test_cleaning_audit(spark):
    df = spark.createDataFrame([(1.0, None), (None, "x"), (2.0, None)], "f double, t string")
    rows = {r["column"]: (r["nulls_before"], r["nulls_after"]) for r in quality.cleaning_audit(df, ["f"]).collect()}
    assert rows == {"f": (1, 0), "t": (2, 2)}


def test_table_overview_grows(spark):
    df = spark.createDataFrame([("ab", 1.0)], "s string, x double")
    r = quality.table_overview(df).collect()[0]
    assert r["n_rows"] == 1 and r["n_cols"] == 2 and r["logical_mb"] == pytest.approx(10 / 1048576)
    assert quality.table_overview(df.where(F.lit(False))).collect()[0]["logical_mb"] == 0.0
