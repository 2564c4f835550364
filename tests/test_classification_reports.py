"""Confusion matrices and feature importances of the segment classifiers, on the smallest tables."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from trackspark.plans import classification
from trackspark.schema import FEAT15


def test_confusion_matrix_agrees_with_predictions(spark, small_dir):
    cells = classification.classifier_confusion_matrix(spark, small_dir).collect()
    assert {r["model"] for r in cells} == set(classification.MODEL_NAMES)
    for name in classification.MODEL_NAMES:
        test = classification.model_predictions(spark, small_dir, name).where(F.col("split") == "test")
        mine = {(r["true_segment"], r["predicted_segment"]): r["n"] for r in cells if r["model"] == name}
        brute = {}
        for r in test.collect():
            brute[(r["label"], r["prediction"])] = brute.get((r["label"], r["prediction"]), 0) + 1
        assert mine == brute


def test_feature_importances_per_tree_model(spark, small_dir):
    rows = classification.feature_importances(spark, small_dir).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"Random Forest", "Extra Trees"}
    for name, rs in by_model.items():
        rs.sort(key=lambda r: r["feature_index"])
        assert [r["feature"] for r in rs] == FEAT15
        assert sum(r["importance"] for r in rs) == pytest.approx(1.0)
        assert all(r["importance"] >= 0 for r in rs)


def test_artist_segment_mix_by_brute_force(spark):
    from trackspark.operators import segments

    # A hot artist "a" with most rows, a one-row artist "c" that must be left out, and a null artist.
    rows = [("a", 0)] * 6 + [("a", 1)] * 2 + [("b", 2), ("b", 2), ("c", 1), (None, 0)]
    df = spark.createDataFrame(rows, "Artist string, cluster int")
    got = {(r["Artist"], r["segment"]): (r["n_tracks"], r["n_artist_tracks"], r["share"])
           for r in segments.artist_segment_mix(df, "Artist", "cluster").collect()}
    assert got == {("a", 0): (6, 8, 0.75), ("a", 1): (2, 8, 0.25), ("b", 2): (2, 2, 1.0)}


def test_artist_segment_mix_shares_sum_to_one(spark, small_dir):
    mix = classification.artist_segment_mix(spark, small_dir)
    sums = mix.groupBy("Artist").agg(F.sum("share").alias("s"), F.min("n_artist_tracks").alias("n")).collect()
    assert sums and all(r["s"] == pytest.approx(1.0) and r["n"] > 1 for r in sums)


def test_segment_stability_on_small_tables(spark, small_dir):
    from trackspark.plans import segmentation

    r = segmentation.segment_stability(spark, small_dir).collect()[0]
    n = segmentation.segmentation_for(spark, small_dir).labels.count()
    assert (r["k"], r["seed_a"], r["seed_b"], r["n_rows"]) == (7, 42, 43, n)
    assert -1.0 <= r["ari"] <= 1.0


def test_cross_validation_fits_one_model_at_a_time(spark, monkeypatch):
    running = threading.Lock()

    def score(data, name, fold):
        assert running.acquire(blocking=False), "two fits at once"
        time.sleep(0.05)
        running.release()
        return name, fold, 1, 1.0

    monkeypatch.setattr(classification, "training_for", lambda *_: classification.Training(None, {}))
    monkeypatch.setattr(classification, "_fold_score", score)
    assert classification.cross_validation(spark, "").count() == 15
