"""Row and column selection for model inputs: complete rows and finite rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.functions.numeric import all_finite, nan_to_null
from trackspark.schema import FEAT15, INDEX_COL, ROW_ID
from trackspark.sources.catalog import with_row_id


def complete_rows(df: DataFrame, cols: Sequence[str] = FEAT15) -> DataFrame:
    """Rows whose listed columns are all non-null, not NaN and finite; repeats stay."""
    return df.where(all_finite(cols))


def finite_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Alias of :func:`complete_rows` for chart inputs: infinity counts as missing."""
    return complete_rows(df, cols)


def cleaned_features(raw: DataFrame, cols: Sequence[str] = FEAT15) -> DataFrame:
    """The cleaned table of the model chain: complete rows keyed by row_id, NaN as null."""
    return nan_to_null(complete_rows(with_row_id(raw, INDEX_COL), cols))


def select_numeric(df: DataFrame, exclude: Iterable[str] = (ROW_ID, INDEX_COL)) -> list[str]:
    """Names of the numeric columns, minus identity and label columns."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]

