"""Segment profiles as a CSV hand-off file: header, label column first, fixed schema on read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def profiles_schema(label: str, features: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(label, T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in features]
    )


def write_profiles_csv(profiles: DataFrame, path: str, label: str, features: Sequence[str]) -> str:
    """Write profiles (one row per segment, so one small file) with a header, label first."""
    (
        profiles.select(label, *features)
        .orderBy(label)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
    return path


def read_profiles_csv(spark: SparkSession, path: str, label: str, features: Sequence[str]) -> DataFrame:
    """Read profiles back with the fixed schema; the header is checked, not inferred."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .schema(profiles_schema(label, features))
        .csv(path)
    )
