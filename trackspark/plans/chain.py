"""The whole chain in one job: CSV exports to answered recommendation requests.

convert exports -> read the converted tables -> clean and scale -> k-means
(k = 7) -> segment profiles (CSV hand-off) -> three classifiers -> liked-track
and segment-preference answers. Every stage writes its tables under one
run folder, so the run can be inspected, and resumed by reading them back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.operators import evaluation, recommend, segments
from trackspark.operators.classifiers import default_specs, fit_classifier, snake_name
from trackspark.plans import classification, segmentation
from trackspark.schema import FEAT15, LABEL_COL, Z15
from trackspark.session import work_dir
from trackspark.sources.catalog import parquet_sink, read_table
from trackspark.sources.csv_exports import convert_exports
from trackspark.sources.profiles_csv import read_profiles_csv, write_profiles_csv

ANSWER_COLUMNS = ["request_type", "request_id", "cluster", "rank", "row_id", "Title", "Artist"]


def run_chain(spark: SparkSession, lines: DataFrame, likes: DataFrame, preferences: DataFrame, run_dir: str) -> DataFrame:
    """Answers to both request logs, computed from raw export lines."""
    status = convert_exports(spark, lines, os.path.join(run_dir, "data_parquet"))
    targets = [r["target"] for r in status.where(F.col("ok")).collect()]
    if not targets:
        raise ValueError("no export file could be converted")
    raw = spark.read.parquet(*targets)

    prepared = segmentation.prepare_tables(spark, raw, os.path.join(run_dir, "prepare"))
    seg = segmentation.segment(spark, prepared, os.path.join(run_dir, "segment"), ks=[segmentation.FINAL_K])
    clustered = spark.read.parquet(seg.paths["clustered"])

    profiles_path = os.path.join(run_dir, "profiles.csv")
    write_profiles_csv(segments.cluster_profiles(clustered, LABEL_COL, FEAT15), profiles_path, LABEL_COL, FEAT15)
    profiles = read_profiles_csv(spark, profiles_path, LABEL_COL, FEAT15)

    data = classification.training_table(prepared.scaled, seg.labels)
    train = data.where(F.col("split") == "train")
    # One after the other: each fit fills the cluster, and the driver keeps track of one at a time.
    models = {s.name: fit_classifier(s, train, Z15) for s in default_specs(segmentation.SEED)}
    for name, model in models.items():
        model.save(spark, os.path.join(run_dir, "models", f"{snake_name(name)}_model"))
        test = model.predict(data.where(F.col("split") == "test"), ["row_id", "label"])
        parquet_sink(evaluation.classification_report(test), os.path.join(run_dir, "reports", f"{snake_name(name)}.parquet"))

    candidates = clustered.select("row_id", F.col(LABEL_COL).alias("cluster"), "Title", "Artist")
    scaled_likes = segmentation.scale_requests(likes, prepared.params)
    complete = scaled_likes.where(F.greatest(*[F.col(z).isNull().cast("int") for z in Z15]) == 0)
    predicted = models["Extra Trees"].predict(complete, ["request_id"], "cluster")
    like_requests = segmentation.distinct_requests(likes).select("request_id", "Title", "Artist").join(predicted, "request_id")
    like_answers = recommend.recommend_excluding_liked(like_requests, candidates, 5, 42)
    cluster_answers = recommend.recommend_from_cluster(
        segmentation.distinct_requests(preferences), candidates, profiles.withColumnRenamed(LABEL_COL, "cluster"), 5, 43
    )
    out = like_answers.withColumn("request_type", F.lit("like")).select(*ANSWER_COLUMNS).unionByName(
        cluster_answers.withColumn("request_type", F.lit("cluster")).select(*ANSWER_COLUMNS)
    )
    path = os.path.join(run_dir, "answers.parquet")
    parquet_sink(out, path)
    return spark.read.parquet(path)


def catalog_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full chain over a data folder's export lines and request logs."""
    return run_chain(
        spark,
        read_table(spark, data_dir, "track_csv_lines"),
        read_table(spark, data_dir, "like_requests"),
        read_table(spark, data_dir, "cluster_requests"),
        work_dir(spark, "chain"),
    )
