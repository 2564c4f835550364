"""Results kept in a session follow the tables; a key with many rows is spread over tasks."""

import os

from pyspark.sql import functions as F

from trackspark.operators.explore import keep_repeated_groups
from trackspark.plans import segmentation


def test_a_rewritten_catalogue_gives_new_answers(spark, small_dir, tmp_path):
    catalog = spark.read.parquet(os.path.join(small_dir, "track_catalog.parquet"))
    path = str(tmp_path / "track_catalog.parquet")
    catalog.write.parquet(path)
    before = segmentation.scaler_statistics(spark, str(tmp_path)).first().n
    catalog.where("row_index % 2 = 0").write.mode("overwrite").parquet(path)
    after = segmentation.scaler_statistics(spark, str(tmp_path)).first().n
    assert 0 < after < before
    assert after == segmentation.prepare_features(spark, str(tmp_path)).count()


def test_rows_of_a_frequent_key_are_split(spark):
    rows = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("artist"), "id")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        kept = keep_repeated_groups(rows, "artist").select(F.spark_partition_id().alias("p")).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(kept) == 100_000 and max(kept) < 70_000
