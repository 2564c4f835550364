"""Catalogue scans and sinks: Parquet in, the cleaned view, fallbacks and overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.functions.numeric import duration_minutes, nan_to_null
from trackspark.functions.text import clean_text
from trackspark.schema import CATALOG_DDL, INDEX_COL, ROW_ID, TEXT5
from trackspark.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The raw catalogue table of a data folder, exactly as stored."""
    return read_table(spark, folder, "track_catalog")


def with_row_id(df: DataFrame, index_col: str = INDEX_COL) -> DataFrame:
    """Expose the export's leftover index as the row identity ``row_id``."""
    if index_col in df.columns and index_col != ROW_ID:
        return df.withColumnRenamed(index_col, ROW_ID)
    return df


def catalog_view(raw: DataFrame) -> DataFrame:
    """The cleaned view every report reads.

    row_id from the leftover index, text cleaned, NaN made null (infinity
    stays), and ``Duration_min`` added.
    """
    df = nan_to_null(clean_text(with_row_id(raw), TEXT5))
    if "Duration_ms" in df.columns:
        df = df.withColumn("Duration_min", duration_minutes("Duration_ms"))
    return df


def parquet_sink(df: DataFrame, path: str) -> str:
    """Overwrite a Parquet table; returns its path."""
    df.write.mode("overwrite").parquet(path)
    return path


def empty_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CATALOG_DDL)


def scan_with_fallback(spark: SparkSession, parquet_path: str, csv_path: str | None) -> DataFrame:
    """Parquet when it reads and has a row; else the CSV copy; else an empty catalogue.

    No read error escapes: the dashboard must come up even without data. NaN
    becomes null in whatever is returned.
    """
    try:
        df = spark.read.parquet(parquet_path)
        if not df.isEmpty():
            return nan_to_null(df)
    except Exception:  # unreadable or missing Parquet falls through to the CSV copy
        pass
    if csv_path:
        try:
            df = spark.read.csv(csv_path, header=True, inferSchema=True, multiLine=True, escape='"')
            if df.columns:
                first = df.columns[0]
                if first.startswith("_c0") or first == "":
                    df = df.withColumnRenamed(first, INDEX_COL)
                df.count()
                return nan_to_null(df)
        except Exception:  # unreadable CSV falls through to the empty table
            pass
    return empty_catalog(spark)


def drop_index_column(df: DataFrame, names: tuple[str, ...] = ("Unnamed: 0", INDEX_COL)) -> DataFrame:
    """Drop the leftover index column if present."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def select_existing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project the requested columns that exist, in request order."""
    return df.select(*[c for c in cols if c in df.columns])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of one column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
