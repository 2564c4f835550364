"""Segment classifiers and recommendation jobs.

Features are the z-scores of the preparation stage, labels the k-means
segments. All three models train on one stratified 80/20 split; five-fold
stratified cross-validation refits each model on every fold. Fits of one
data folder are kept for the session, so reports that need the same model
share a single fit.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackspark.operators import evaluation, recommend, segments
from trackspark.operators.classifiers import (
    ClassifierSpec, FittedClassifier, default_specs, fit_classifier, load_classifier, snake_name,
)
from trackspark.operators.cleaning import cleaned_features
from trackspark.operators.features import apply_scaler, scaler_params
from trackspark.plans import segmentation
from trackspark.schema import FEAT15, LABEL_COL, Z15
from trackspark.session import cut_lineage, work_dir
from trackspark.sources.catalog import parquet_sink, read_catalog, read_table

FOLDS = 5
MODEL_NAMES = ["Random Forest", "Extra Trees", "Logistic Regression"]


@dataclass
class Training:
    data: DataFrame  # row_id, label, z columns, split, fold
    models: dict[str, FittedClassifier]
    predictions: dict[str, DataFrame] = field(default_factory=dict)
    cv: DataFrame | None = None
    reports: dict[str, DataFrame] = field(default_factory=dict)
    folder: str = ""


_CACHE: dict[tuple, object] = {}


def training_table(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """Features and labels paired by row id (refusing mismatches), with split and fold."""
    data = segments.align_features_labels(scaled, labels).withColumnRenamed(LABEL_COL, "label")
    data = evaluation.stratified_split(data, "label", 0.2, segmentation.SEED)
    return cut_lineage(evaluation.stratified_folds(data, "label", FOLDS))


def _spec(name: str) -> ClassifierSpec:
    return next(s for s in default_specs(segmentation.SEED) if s.name == name)


def training_for(spark: SparkSession, data_dir: str) -> Training:
    key = segmentation.cache_key(spark, "training", data_dir)
    if key not in _CACHE:
        seg = segmentation.segmentation_for(spark, data_dir)
        data = training_table(seg.prepared.scaled, seg.labels)
        train = data.where(F.col("split") == "train")
        # One after the other: each fit fills the cluster, and the driver keeps track of one at a time.
        fitted = {name: fit_classifier(_spec(name), train, Z15) for name in MODEL_NAMES}
        _CACHE[key] = Training(data, fitted, folder=work_dir(spark, "models"))
    return _CACHE[key]


def model_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """(row_id, split, label, prediction) of one model over every labelled row."""
    tr = training_for(spark, data_dir)
    if name not in tr.predictions:
        pred = tr.models[name].predict(tr.data, ["row_id", "split", "label"])
        path = os.path.join(tr.folder, f"{snake_name(name)}_predictions.parquet")
        parquet_sink(pred, path)
        tr.predictions[name] = spark.read.parquet(path)
    return tr.predictions[name]


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest predictions of the k-means segment, on train and test rows."""
    return model_predictions(spark, data_dir, "Random Forest")


def extra_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra trees predictions of the k-means segment, on train and test rows."""
    return model_predictions(spark, data_dir, "Extra Trees")


def logistic_ovr_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest logistic regression predictions of the k-means segment."""
    return model_predictions(spark, data_dir, "Logistic Regression")


def classifier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per classifier, held-out rows counted by (true segment, predicted segment)."""
    parts = [
        evaluation.confusion_counts(model_predictions(spark, data_dir, name).where(F.col("split") == "test"))
        .select(F.lit(name).alias("model"), "true_segment", "predicted_segment", "n")
        for name in MODEL_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tree model, the impurity-based importance of each of the fifteen features, in feature order."""
    tr = training_for(spark, data_dir)
    rows = []
    for name in MODEL_NAMES:
        values = tr.models[name].feature_importances()
        if values is None:
            continue
        # The importances come from the fitted trees, which were grown by Spark jobs
        # over the training rows; this table is fifteen rows per model.
        rows.extend((name, i, feat, v) for i, (feat, v) in enumerate(zip(FEAT15, values)))
    return spark.createDataFrame(rows, "model string, feature_index int, feature string, importance double")


def _fold_score(data: DataFrame, name: str, fold: int):
    train = data.where(F.col("fold") != fold)
    test = data.where(F.col("fold") == fold)
    model = fit_classifier(_spec(name), train, Z15)
    acc = evaluation.accuracy(model.predict(test, ["row_id", "label"]), "label", "prediction").collect()[0]
    return (name, fold, int(acc["n"]), float(acc["accuracy"]) if acc["accuracy"] is not None else None)


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold accuracies of every model; as in training, one fit at a time fills the cluster."""
    tr = training_for(spark, data_dir)
    if tr.cv is None:
        rows = [_fold_score(tr.data, name, fold) for name in MODEL_NAMES for fold in range(FOLDS)]
        tr.cv = spark.createDataFrame(rows, "model string, fold int, n_test long, accuracy double").cache()
    return tr.cv


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validated accuracy per model and fold."""
    return cross_validation(spark, data_dir)


def save_models(spark: SparkSession, data_dir: str, folder: str) -> dict[str, str]:
    """Save the scaler and the three classifiers under ``folder`` as <lower_snake_name>_model."""
    tr = training_for(spark, data_dir)
    prepared = segmentation.prepared_for(spark, data_dir)
    paths = {"scaler": os.path.join(folder, "scaler")}
    parquet_sink(prepared.stats, paths["scaler"])
    for name, model in tr.models.items():
        paths[name] = model.save(spark, os.path.join(folder, f"{snake_name(name)}_model"))
    return paths


def train_cluster_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, test and cross-validated accuracy of the three segment classifiers."""
    tr = training_for(spark, data_dir)
    save_models(spark, data_dir, tr.folder)
    rows = []
    for name in MODEL_NAMES:
        pred = model_predictions(spark, data_dir, name)
        tr.reports[name] = evaluation.classification_report(pred.where(F.col("split") == "test"))
        parquet_sink(tr.reports[name], os.path.join(tr.folder, f"{snake_name(name)}_test_report.parquet"))
        accs = {
            r["split"]: float(r["acc"])
            for r in pred.groupBy("split").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc")).collect()
        }
        rows.append((name, accs.get("train"), accs.get("test")))
    table = spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double")
    cv = cross_validation(spark, data_dir).groupBy("model").agg(
        F.avg("accuracy").alias("cv_mean"), F.stddev_pop("accuracy").alias("cv_std")
    )
    return table.join(cv, "model", "left").select("model", "train_accuracy", "test_accuracy", "cv_mean", "cv_std")


def score_catalog(spark: SparkSession, raw: DataFrame, scaler: DataFrame, model: FittedClassifier) -> DataFrame:
    """Raw complete rows -> stored scaler -> classifier: (row_id, prediction)."""
    cleaned = cleaned_features(raw, FEAT15)
    scaled = apply_scaler(cleaned, scaler_params(scaler), keep=["row_id"], finite_only=True)
    return model.predict(scaled, ["row_id"])


def save_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save scaler and classifiers, reload them in a fresh session and compare predictions."""
    tr = training_for(spark, data_dir)
    folder = work_dir(spark, "saved-models")
    paths = save_models(spark, data_dir, folder)
    fresh = spark.newSession()
    raw = read_catalog(spark, data_dir)
    scaler = segmentation.prepared_for(spark, data_dir).stats
    rows = []
    for name in MODEL_NAMES:
        original = score_catalog(spark, raw, scaler, tr.models[name]).withColumnRenamed("prediction", "p0")
        reloaded_model = load_classifier(fresh, paths[name])
        reloaded = score_catalog(fresh, read_catalog(fresh, data_dir), fresh.read.parquet(paths["scaler"]), reloaded_model)
        both = original.join(reloaded.withColumnRenamed("prediction", "p1"), "row_id", "full_outer")
        r = both.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("p0") == F.col("p1")).alias("same")).collect()[0]
        rows.append((name, int(r["n"]), int(r["same"])))
    return spark.createDataFrame(rows, "model string, n_rows long, n_same long")


# ---------------------------------------------------------------------------
# Requests.


def predict_requests(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """(request_id, cluster) for distinct requests whose fifteen features are all finite."""
    prepared = segmentation.prepared_for(spark, data_dir)
    scaled = segmentation.scale_requests(requests, prepared.params)
    complete = scaled.where(F.greatest(*[F.col(z).isNull().cast("int") for z in Z15]) == 0)
    model = training_for(spark, data_dir).models["Extra Trees"]
    return model.predict(complete, ["request_id"], "cluster")


def predict_request_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment predicted by the extra trees model for each liked track in the request log."""
    return predict_requests(spark, data_dir, read_table(spark, data_dir, "like_requests"))


def segment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation.segmentation_for(spark, data_dir)
    return seg.prepared.cleaned.join(seg.labels, "row_id").select(
        "row_id", F.col(LABEL_COL).alias("cluster"), "Title", "Artist"
    )


def recommend_by_liked_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five random tracks of the predicted segment of each liked track, excluding that track."""
    raw = read_table(spark, data_dir, "like_requests")
    clusters = predict_requests(spark, data_dir, raw)
    requests = segmentation.distinct_requests(raw).select("request_id", "Title", "Artist").join(clusters, "request_id")
    return recommend.recommend_excluding_liked(requests, segment_candidates(spark, data_dir), 5, 42)


def artist_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist with more than one complete row, the share of their tracks in each k-means segment."""
    seg = segmentation.segmentation_for(spark, data_dir)
    rows = seg.prepared.cleaned.select("row_id", "Artist").join(seg.labels, "row_id")
    return segments.artist_segment_mix(rows, "Artist", LABEL_COL)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled features per k-means segment."""
    seg = segmentation.segmentation_for(spark, data_dir)
    return segments.cluster_profiles(seg.prepared.cleaned.join(seg.labels, "row_id"), LABEL_COL, FEAT15)


def recommend_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested segment's profile and up to five random tracks from it, per request."""
    requests = segmentation.distinct_requests(read_table(spark, data_dir, "cluster_requests"))
    profiles = segment_profiles(spark, data_dir).withColumnRenamed(LABEL_COL, "cluster")
    return recommend.recommend_from_cluster(requests, segment_candidates(spark, data_dir), profiles, 5, 43)


def liked_track_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows each liked-track request names by exact title and artist."""
    requests = segmentation.distinct_requests(read_table(spark, data_dir, "like_requests"))
    catalog = read_catalog(spark, data_dir).withColumnRenamed("row_index", "row_id")
    return recommend.liked_matches(requests, catalog)


LIKED_TRACK_MATCHES_SQL = (
    "SELECT r.request_id, c.row_index AS row_id FROM (SELECT DISTINCT request_id, Title, Artist FROM like_requests) r "
    "JOIN track_catalog c ON r.Title = c.Title AND r.Artist = c.Artist"
)


def user_liked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track each user has liked, with the time of the first request for it.

    Tracks are told apart by Uri, Title and Artist exactly as sent, nulls included;
    redelivered and late messages change nothing.
    """
    likes = read_table(spark, data_dir, "like_requests")
    return likes.groupBy("user_id", "Uri", "Title", "Artist").agg(F.min("requested_at").alias("first_liked_at"))


USER_LIKED_HISTORY_SQL = (
    "SELECT user_id, Uri, Title, Artist, min(requested_at) AT TIME ZONE 'UTC' AS first_liked_at FROM like_requests GROUP BY ALL"
)


def consecutive_like_hits(likes: DataFrame) -> DataFrame:
    """How often a user's next liked track is of the same segment as the one before, against chance.

    ``likes`` has one row per like: request_id, user_id, requested_at, Title, Artist, cluster.
    Likes that repeat the title and artist of the one before don't count, since a liked
    track is never recommended back.
    """
    by_time = Window.partitionBy("user_id").orderBy("requested_at", "request_id")
    pairs = likes.withColumn("following", F.lead(F.struct("cluster", "Title", "Artist")).over(by_time)).where("following IS NOT NULL")
    same_track = (F.col("Title") == F.col("following.Title")) & (F.col("Artist") == F.col("following.Artist"))
    counts = pairs.where(~F.coalesce(same_track, F.lit(False))).groupBy("cluster", F.col("following.cluster").alias("following")).agg(F.count("*").alias("n"))
    # At most one row per pair of segments from here on.
    hits = F.when(F.col("cluster") == F.col("following"), F.col("n")).otherwise(0)
    first = F.struct("cluster", F.col("n").alias("n_pairs"), hits.alias("n_hits"), F.lit(0).cast("long").alias("n_following"))
    second = F.struct(F.col("following").alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("n_pairs", "n_hits")], F.col("n").alias("n_following"))
    totals = counts.select(F.inline(F.array(first, second))).groupBy("cluster").agg(*[F.sum(c).alias(c) for c in ("n_pairs", "n_hits", "n_following")])
    rates = totals.withColumn("base_rate", F.col("n_following") / F.sum("n_following").over(Window.partitionBy(F.lit(0))))
    return rates.where("n_pairs > 0").select("cluster", "n_pairs", "n_hits", (F.col("n_hits") / F.col("n_pairs")).alias("hit_rate"), "base_rate")


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the predicted segment of a liked track anticipates what the same user likes next."""
    likes = read_table(spark, data_dir, "like_requests")
    clusters = predict_requests(spark, data_dir, likes)
    return consecutive_like_hits(segmentation.distinct_requests(likes).join(clusters, "request_id"))
