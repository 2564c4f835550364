"""Scalar expressions: text cleaning, key names, grades, previews, missing and finite tests."""

from pyspark.sql import functions as F

from trackspark.functions.numeric import is_finite, key_name, nan_to_null, quality_grade
from trackspark.functions.text import clean_text_col, preview_value


def test_clean_text(spark):
    df = spark.createDataFrame([("A$AP_x\\y",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text_col("s")).collect()]
    assert got == ["ASAP x/y", None]


def test_key_name(spark):
    df = spark.createDataFrame([(0.0,), (11.0,), (-1.0,), (12.0,), (3.5,)], "k double")
    got = [r[0] for r in df.select(key_name("k")).collect()]
    assert got == ["C", "B", "-1.0", "12.0", "3.5"]


def test_quality_grade(spark):
    df = spark.createDataFrame([(100.0,), (99.99,), (90.0,), (70.0,), (69.9,)], "p double")
    got = [r[0] for r in df.select(quality_grade(F.col("p"))).collect()]
    assert got == ["Excelente", "Boa", "Boa", "Regular", "Crítica"]


def test_preview_value(spark):
    twenty = "a" * 20
    df = spark.createDataFrame([(twenty,), (twenty + "b",), (None,)], "s string")
    got = [r[0] for r in df.select(preview_value(F.col("s"))).collect()]
    assert got == [twenty, twenty + "...", "N/A"]


def test_finite_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),)], "x double")
    assert [r[0] for r in df.select(is_finite("x")).collect()] == [True, False, False, False]
    assert [r[0] for r in nan_to_null(df).collect()] == [1.0, None, None, float("inf")]
