"""Numeric column expressions: missing and finite tests, NaN handling, key names, grades."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.schema import KEY_NAMES

_FLOATS = (T.DoubleType, T.FloatType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATS)


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_float_type(f.dataType)]


def is_missing(col: Column | str, dtype: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(col) if isinstance(col, str) else col
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_finite(col: Column | str) -> Column:
    """Not null, not NaN and not infinite. Never null itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))


def finite_or_null(col: Column | str) -> Column:
    """The value when finite, otherwise null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_finite(c), c)


def nan_to_null_col(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by null in floating-point columns, so aggregates skip it.

    Spark treats NaN as a value (the largest one) and lets it poison averages,
    while the catalogue treats it as missing.
    """
    floats = set(float_columns(df))
    targets = [c for c in (cols if cols is not None else df.columns) if c in floats]
    if not targets:
        return df
    return df.withColumns({c: nan_to_null_col(c).cast(df.schema[c].dataType) for c in targets})


def all_finite(cols: Iterable[str]) -> Column:
    """True when every listed column is finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def key_name(col: Column | str) -> Column:
    """Pitch-class name of a Key value: 0..11 give C..B, anything else its decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    names = F.array(*[F.lit(n) for n in KEY_NAMES])
    in_range = (c >= 0) & (c <= 11) & (c == F.floor(c))
    return F.when(
        in_range, F.element_at(names, (c.cast("int") + 1))
    ).otherwise(c.cast("double").cast("string"))


def quality_grade(pct: Column) -> Column:
    """Completeness grade on the unrounded percentage."""
    return (
        F.when(pct == 100, F.lit("Excelente"))
        .when(pct >= 90, F.lit("Boa"))
        .when(pct >= 70, F.lit("Regular"))
        .otherwise(F.lit("Crítica"))
    )


def duration_minutes(col: Column | str = "Duration_ms") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return nan_to_null_col(c) / F.lit(60000.0)


def stable_hash(seed: int, *cols: Column | str) -> Column:
    """Seeded 64-bit hash of the given columns, independent of partitioning."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), *exprs)


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """A seeded pseudo-random double in [0, 1) derived from the given columns."""
    h = stable_hash(seed, *cols)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))
