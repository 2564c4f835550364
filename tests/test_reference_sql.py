"""Every job that states its result in SQL gives the same rows as that SQL run in DuckDB."""

import os

import pytest

from tests.conftest import assert_same_rows
from trackspark.plans import behaviour, classification, distributions, profiling, segmentation

MODULES = [behaviour, profiling, distributions, segmentation, classification]
CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[job for _, job in CASES])
def test_job_matches_sql(spark, data_root, folder, module, job):
    data_dir = os.path.join(data_root, folder)
    df = getattr(module, job)(spark, data_dir)
    assert_same_rows(df, getattr(module, job.upper() + "_SQL"), data_dir)


def test_partition_invariance(spark, small_dir):
    """Deterministic jobs give the same rows whatever the shuffle width."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, profiling.top_artist_duration_box(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, profiling.top_artist_duration_box(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
