"""Model features: schema check and standardization with stored statistics.

The scaler is a small table (feature, position, n, mean, scale): one row per
feature, so it is model-sized whatever the data size. Applying it is plain
column arithmetic with the fifteen numbers inlined as literals, which keeps the
projection inside whole-stage code generation and needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackspark.functions.numeric import finite_or_null
from trackspark.schema import FEAT15, z_name

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.ShortType, T.ByteType)


class FeatureSchemaError(ValueError):
    """Raised when required model features are missing or not numeric."""


def feature_schema_report(df: DataFrame, cols: Sequence[str] = FEAT15) -> DataFrame:
    """(column, position, present, type, ok) for each required feature."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for i, c in enumerate(cols, start=1):
        dtype = types.get(c)
        present = dtype is not None
        ok = present and isinstance(dtype, NUMERIC_TYPES)
        rows.append((c, i, present, dtype.simpleString() if present else None, ok))
    schema = "column string, position int, present boolean, type string, ok boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def check_feature_schema(df: DataFrame, cols: Sequence[str] = FEAT15) -> DataFrame:
    """The feature report; raises :class:`FeatureSchemaError` naming every failing column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = [c for c in cols if not isinstance(types.get(c), NUMERIC_TYPES)]
    if bad:
        raise FeatureSchemaError(
            "required numeric feature columns missing or not numeric: " + ", ".join(bad)
        )
    return feature_schema_report(df, cols)


def fit_scaler(df: DataFrame, cols: Sequence[str] = FEAT15) -> DataFrame:
    """Scaler statistics: per feature its position, row count, mean and population deviation.

    A constant column gets scale 1, so its z-scores are 0. One aggregate pass.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(i + 1).cast("int").alias("position"),
            F.col("_n").cast("long").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*structs)))


def scaler_params(stats: DataFrame) -> list[tuple[str, float, float]]:
    """(feature, mean, scale) in position order. The table has one row per feature."""
    rows = stats.orderBy("position").select("feature", "mean", "scale").collect()
    return [(r["feature"], float(r["mean"]), float(r["scale"])) for r in rows]


def apply_scaler(
    df: DataFrame,
    params: Sequence[tuple[str, float, float]],
    keep: Sequence[str] = ("row_id",),
    finite_only: bool = True,
) -> DataFrame:
    """z_<feature> = (x - mean) / scale, matching features by name.

    With ``finite_only`` a null, NaN or infinite input gives a null z-score.
    """
    outs = []
    for feature, mean, scale in params:
        x = finite_or_null(feature) if finite_only else F.col(feature)
        outs.append(((x - F.lit(mean)) / F.lit(scale)).alias(z_name(feature)))
    return df.select(*keep, *outs)


def standardize(df: DataFrame, cols: Sequence[str] = FEAT15, keep: Sequence[str] = ("row_id",)):
    """Fit the scaler on ``df`` and apply it: returns (scaled rows, statistics table)."""
    stats = fit_scaler(df, cols)
    params = scaler_params(stats)
    return apply_scaler(df, params, keep), stats


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack columns into an MLlib vector at the model boundary."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)
