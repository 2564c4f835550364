"""Shared fixtures: one local session, the test data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from trackspark.session import build_session

TABLES = ["track_catalog", "track_csv_lines", "like_requests", "cluster_requests"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, "trackspark-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") if abs(v) >= 1e3 else round(v, 9)
    return v


def canon(rows) -> list[tuple]:
    return sorted(
        (tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t)
    )


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    rel = duck(data_dir).sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    got, want = canon(spark_df.collect()), canon(rel.fetchall())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-7, abs=1e-9)
            else:
                assert x == y
