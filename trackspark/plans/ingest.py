"""Ingestion jobs: CSV exports to typed rows and Parquet tables, and the fallback loader."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from trackspark.session import work_dir
from trackspark.sources.catalog import read_table, scan_with_fallback
from trackspark.sources.csv_exports import conversion_counts, convert_exports, parse_exports
from trackspark.session import table_path

log = logging.getLogger(__name__)


def csv_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the raw CSV exports, parsed with the tolerant rules into typed rows."""
    return parse_exports(read_table(spark, data_dir, "track_csv_lines"))


def convert_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each export file into its own Parquet table and report per-file success."""
    out_dir = os.path.join(work_dir(spark, "converted"), "data_parquet")
    status = convert_exports(spark, read_table(spark, data_dir, "track_csv_lines"), out_dir)
    ok, failed = conversion_counts(status)
    log.info("converted %d export files, %d failed", ok, failed)
    return status


def load_catalog_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue from Parquet, else from a CSV copy beside it, else an empty table."""
    return scan_with_fallback(
        spark, table_path(data_dir, "track_catalog"), os.path.join(data_dir, "track_catalog.csv")
    )
