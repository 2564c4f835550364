"""Differences between two versions of a table, found by fingerprints.

The rows of each key are condensed to their number and to sums of their hashes, which
don't depend on order. These fingerprints are stored in buckets. Two versions are
compared bucket by bucket first, and only buckets that differ are read again, key by
key. Once stored, a version can be compared with any other without its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets of a stored version.
BUCKETS = 256


def _comparable(field: T.StructField) -> Column:
    """A column's value with everything that stands for a missing value made null, and one zero."""
    value = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(value), value.cast("double") + F.lit(0.0))
    return F.nullif(value, F.lit("")) if isinstance(field.dataType, T.StringType) else value


def save_fingerprints(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], path: str) -> None:
    """Write one row per key of ``rows``: the key, n (its rows) and two sums of hashes of ``columns``, in buckets.

    Null, NaN and empty text count as the same value, in keys too, and -0.0 as 0.0.
    Rows count as often as they occur.
    """
    values = [_comparable(rows.schema[c]) for c in columns]
    missing = F.array(*[v.isNull() for v in values])  # a hash passes over nulls, so it has to see where they are
    hashed = rows.select(*[_comparable(rows.schema[k]).alias(k) for k in keys], *[F.xxhash64(F.lit(seed), *values, missing).cast("decimal(20,0)").alias(f"sum_{seed}") for seed in (0, 1)])
    found = hashed.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("sum_0").alias("sum_0"), F.sum("sum_1").alias("sum_1"))
    place = F.pmod(F.xxhash64(*keys, F.array(*[F.col(k).isNull() for k in keys])), F.lit(BUCKETS)).cast("int")
    found.withColumn("bucket", place).repartition("bucket").write.partitionBy("bucket").parquet(path)


def _read(spark: SparkSession, path: str, new: bool) -> DataFrame:
    side = F.lit(int(new))
    return spark.read.parquet(path).withColumns({"n_old": F.col("n") * (1 - side), "n_new": F.col("n") * side, "sign": 1 - 2 * side})


def _compared(both: DataFrame, by: Sequence[str]) -> DataFrame:
    """Groups whose fingerprints differ between the versions."""
    sums = [F.sum(F.col(s) * F.col("sign")).alias(s) for s in ("sum_0", "sum_1")]
    return both.groupBy(*by).agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"), *sums).where("n_old <> n_new or sum_0 <> 0 or sum_1 <> 0")


def changed_keys(spark: SparkSession, old: str, new: str, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between two saved versions: keys, change (added, removed or changed), n_old, n_new."""
    both = _read(spark, old, False).unionByName(_read(spark, new, True))
    buckets = [r.bucket for r in _compared(both, ["bucket"]).select("bucket").collect()]  # at most BUCKETS
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    return _compared(both.where(F.col("bucket").isin(buckets)), keys).select(*keys, change.alias("change"), "n_old", "n_new")
