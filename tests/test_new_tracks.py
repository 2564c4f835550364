"""Jobs for new tracks, artist spellings and the replay of likes, against plain Python."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackspark.plans import artists, classification, new_tracks, segmentation
from trackspark.plans.ingest import csv_export_rows
from trackspark.schema import FEAT15
from trackspark.sources.catalog import read_catalog


def test_reloaded_segments_are_the_fitted_ones(spark, small_dir):
    rows = new_tracks.kmeans_model_round_trip(spark, small_dir).collect()
    assert len(rows) == segmentation.prepared_for(spark, small_dir).cleaned.count() > 0
    assert all(r.Cluster_KMeans == r.reloaded_cluster for r in rows)


def test_new_tracks_go_to_the_nearest_stored_centroid(spark, small_dir):
    exports = csv_export_rows(spark, small_dir)
    found = new_tracks.segment_new_tracks(spark, small_dir)
    assert found.columns == [*exports.columns, "Cluster_KMeans"]
    found = found.toPandas()
    complete = exports.toPandas()[FEAT15].replace([np.inf, -np.inf], np.nan).dropna()
    assert len(found) == len(complete) > 0
    catalog = read_catalog(spark, small_dir).toPandas()
    catalog = catalog[np.isfinite(catalog[FEAT15]).all(axis=1)].set_index("row_index")[FEAT15]
    mean, scale = catalog.mean(), catalog.std(ddof=0).replace(0, 1)
    labels = segmentation.segmentation_for(spark, small_dir).labels.toPandas().set_index("row_id")["Cluster_KMeans"]
    centers = ((catalog - mean) / scale).groupby(labels).mean()
    z = ((found[FEAT15] - mean) / scale).to_numpy()
    distance = np.sqrt(((z[:, None] - centers.to_numpy()[None]) ** 2).sum(2))
    own = distance[np.arange(len(z)), centers.index.get_indexer(found["Cluster_KMeans"])]
    assert (own <= distance.min(1) * (1 + 1e-9)).all()


def test_drift_report(spark):
    schema = "row_index long, Artist string, Views double, Licensed boolean, Key double"
    old = spark.createDataFrame([(1, "a", 1.0, True, 0.0), (2, "", 3.0, None, 0.0), (3, None, float("nan"), True, -0.0)], schema)
    new = spark.createDataFrame([(9, "A", 3.0, False, -0.0), (9, "a", float("inf"), False, 0.0), (9, None, None, None, 1.0), (9, "A", 5.0, True, None)], schema)
    found = {r.column: tuple(r)[1:] for r in new_tracks.drift_report(old, new).collect()}
    assert found == {
        "Artist": (1 / 3, 1 / 4, 1, None, None, None),
        "Views": (1 / 3, 1 / 4, 2, 2.0, 4.0, 2.0),
        "Licensed": (1 / 3, 1 / 4, 1, None, None, None),
        "Key": (0.0, 1 / 4, 1, 0.0, 1 / 3, None),
    }
    assert all(r.n_unseen == 0 and not r["shift"] for r in new_tracks.drift_report(old, old).collect())
    empty = new_tracks.drift_report(old.limit(0), new.limit(0)).collect()
    assert len(empty) == 4 and {tuple(r)[1:] for r in empty} == {(None, None, 0, None, None, None)}


def test_artist_spellings(spark):
    names = ["A$AP", "ASAP", "asap", "ASAP", "AC\\DC", "AC/DC", "Jay_Z", " jay  z", "Beyoncé", "Beyoncé", "Beyonce", None, ""]
    found = {r.Artist: (r.canonical_artist, r.n_rows) for r in artists.unify_spellings(spark.createDataFrame([(n,) for n in names], "Artist string"), "Artist").collect()}
    counts = Counter(n for n in names if n is not None)
    same = {n: [m for m in counts if artists.spelling_key(m) == artists.spelling_key(n)] for n in counts}
    assert found == {n: (min(same[n], key=lambda m: (-counts[m], m)), counts[n]) for n in counts}
    assert found["A$AP"] == found["asap"] == ("ASAP", 1) and found["Beyonce"] == ("Beyonce", 1) and found["Jay_Z"][0] == " jay  z"


def test_replay_of_likes(spark):
    # Made-up likes of two users, in order of time within each user.
    likes = [(1, 1, 1, "t", "a", 0), (2, 1, 2, "t", "a", 0), (3, 1, 2, None, "a", 0), (4, 1, 5, None, "a", 1), (5, 2, 1, "u", "b", 1), (6, 2, 0, "v", "b", 0)]
    df = spark.createDataFrame(likes, "request_id long, user_id long, requested_at long, Title string, Artist string, cluster int")
    found = {r.cluster: tuple(r)[1:] for r in classification.consecutive_like_hits(df.orderBy(F.rand(1))).collect()}
    # Counted: 2 -> 3 (hit), 3 -> 4, 6 -> 5; the first pair repeats a track.
    assert found == {0: (3, 1, pytest.approx(1 / 3), pytest.approx(1 / 3))}
