"""Text column expressions: cleaning and short previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.schema import TEXT5


def clean_text_col(col: Column | str) -> Column:
    """Dollar to 'S', backslash to '/', underscore to a space; null stays null.

    Case, blanks and Unicode forms are kept, so differently written names stay
    different groups.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "$\\_", "S/ ")


def clean_text(df: DataFrame, cols: Iterable[str] = TEXT5) -> DataFrame:
    """Clean the listed text columns that exist in ``df``."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: clean_text_col(c) for c in present})


def preview_value(col: Column, width: int = 20) -> Column:
    """Text preview of a value: 'N/A' when missing, long text cut to ``width`` plus '...'."""
    return F.when(col.isNull(), F.lit("N/A")).when(
        F.char_length(col) > width, F.concat(F.substring(col, 1, width), F.lit("..."))
    ).otherwise(col)
