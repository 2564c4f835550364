"""Data-quality aggregates: shape, type census, missing values, duplicates, column profiles.

Every operator makes one pass over the table with one wide aggregate; the
per-column results are turned into long form only after aggregation, so the
row count is never multiplied by the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.functions.numeric import all_finite, is_missing, quality_grade
from trackspark.functions.text import preview_value

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def _columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[T.StructField]:
    skip = set(exclude)
    return [f for f in df.schema.fields if f.name not in skip]


def _long(agg_row: DataFrame, entries: list[tuple[str, list[tuple[str, str]]]]) -> DataFrame:
    """Turn one wide aggregate row into one row per column.

    ``entries`` holds (column name, [(output name, aggregate alias), ...]).
    """
    structs = [
        F.struct(F.lit(name).alias("column"), *[F.col(alias).alias(out) for out, alias in pairs])
        for name, pairs in entries
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    return "other"


def table_overview(df: DataFrame) -> DataFrame:
    """n_rows, n_cols and the logical size in MB.

    Logical size counts the UTF-8 bytes of text and binary values and the fixed
    width of other non-null values; nulls count nothing.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)))
        else:
            width = next((w for t, w in _FIXED_WIDTH.items() if isinstance(f.dataType, t)), 8)
            parts.append(F.count(c) * F.lit(width))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (total.cast("double") / F.lit(1048576.0)).alias("logical_mb"),
    ).select("n_rows", F.lit(len(df.columns)).alias("n_cols"), "logical_mb")


def null_counts(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """(column, n_null): null, or NaN in floating columns, per column."""
    fields = _columns(df, exclude)
    aggs = [
        F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}")
        for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs)
    return _long(row, [(f.name, [("n_null", f"m{i}")]) for i, f in enumerate(fields)])


def null_ranking(counts: DataFrame) -> DataFrame:
    """Columns with missing values, fewest first; ties by column name."""
    ranked = counts.where(F.col("n_null") > 0)
    # At most one row per column of the table: an unpartitioned window is bounded.
    w = Window.orderBy(F.col("n_null").asc(), F.col("column").asc())
    return ranked.withColumn("rank", F.row_number().over(w))


def schema_census(df: DataFrame) -> DataFrame:
    """Type, kind, count of columns of that kind, and non-missing values, per column."""
    fields = df.schema.fields
    kinds = [kind_of(f.dataType) for f in fields]
    per_kind = {k: kinds.count(k) for k in kinds}
    aggs = [
        F.count_if(~is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"v{i}")
        for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.lit(kinds[i]).alias("kind"),
            F.lit(per_kind[kinds[i]]).cast("int").alias("n_of_kind"),
            F.col(f"v{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return row.select(F.inline(F.array(*structs)))


def duplicate_count(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows equal to an earlier row on all other columns (null = null, NaN = NaN).

    One grouping on all compared columns, with map-side combining; the result
    is rows minus distinct rows.
    """
    cols = [F.col(f"`{f.name}`") for f in _columns(df, exclude)]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates")
    )


def quality_summary(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Missing cells, columns with gaps and completeness percentage, in one row."""
    fields = _columns(df, exclude)
    n_cols = len(fields)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}")
        for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs)
    cells = F.lit(0).cast("long")
    with_gaps = F.lit(0)
    for i in range(n_cols):
        cells = cells + F.col(f"m{i}")
        with_gaps = with_gaps + F.when(F.col(f"m{i}") > 0, 1).otherwise(0)
    completeness = F.when(
        F.col("_rows") > 0,
        F.lit(100.0) * (F.lit(1.0) - cells / (F.col("_rows") * F.lit(float(n_cols)))),
    )
    return row.select(
        cells.cast("long").alias("null_cells"),
        with_gaps.cast("int").alias("cols_with_nulls"),
        completeness.cast("double").alias("completeness_pct"),
    )


def _example_text(c, dtype: T.DataType):
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def column_profile(df: DataFrame, order_col: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: type, distinct non-missing values, missing rows, completeness,
    grade and a preview of the value in the first row (by ``order_col``)."""
    fields = _columns(df, list(exclude) + [order_col])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    previews = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        present = F.when(~is_missing(c, f.dataType), c)
        aggs.append(F.countDistinct(present).alias(f"d{i}"))
        aggs.append(F.count_if(is_missing(c, f.dataType)).alias(f"m{i}"))
        previews.append(F.when(~is_missing(c, f.dataType), _example_text(c, f.dataType)).alias(f"v{i}"))
    # The preview row is found apart from the counts: a string-valued min_by
    # in the main aggregate would force a sort-based plan over the expanded
    # rows. Only the rows tied on the smallest order value reach this min_by.
    order = F.col(f"`{order_col}`")
    first_key = df.select(F.min(order)).scalar()
    head = df.where(order == first_key).agg(F.min_by(F.struct(*previews), order).alias("p"))
    row = df.agg(*aggs).select("*", head.select("p").scalar().alias("_p"))
    structs = []
    for i, f in enumerate(fields):
        # An empty table has no completeness: null rather than a division by zero.
        pct = F.lit(100.0) - F.try_divide(F.lit(100.0) * F.col(f"m{i}"), F.col("_rows"))
        structs.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"d{i}").cast("long").alias("n_distinct"),
                F.col(f"m{i}").cast("long").alias("n_null"),
                pct.alias("completeness_pct"),
                quality_grade(pct).alias("grade"),
                preview_value(F.col(f"_p.v{i}")).alias("example"),
            )
        )
    return row.select(F.inline(F.array(*structs)))


def cleaning_audit(df: DataFrame, cols: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """Missing values per column before and after keeping only rows complete on ``cols``."""
    fields = _columns(df, exclude)
    complete = all_finite(cols)
    aggs = []
    for i, f in enumerate(fields):
        miss = is_missing(F.col(f"`{f.name}`"), f.dataType)
        aggs.append(F.count_if(miss).alias(f"b{i}"))
        aggs.append(F.count_if(miss & complete).alias(f"a{i}"))
    row = df.agg(*aggs)
    return _long(
        row,
        [(f.name, [("nulls_before", f"b{i}"), ("nulls_after", f"a{i}")]) for i, f in enumerate(fields)],
    )
