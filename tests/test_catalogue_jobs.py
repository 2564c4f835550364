"""Whole jobs over the catalogue: accuracy floors, laws of their results and brute-force checks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackspark.plans import behaviour, chain, classification, profiling, reports, segmentation, similar
from trackspark.schema import FEAT15, Z15
from trackspark.sources.catalog import read_catalog, read_table


@pytest.fixture(scope="module")
def scaled(spark, mid_dir):
    return segmentation.prepare_features(spark, mid_dir).toPandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def labels(spark, mid_dir):
    return segmentation.segmentation_for(spark, mid_dir).labels.toPandas().set_index("row_id").sort_index().iloc[:, 0]


def test_classifiers_reach_their_floors(spark, mid_dir, labels):
    found = {r.model: r for r in classification.train_cluster_classifiers(spark, mid_dir).collect()}
    assert sorted(found) == sorted(classification.MODEL_NAMES)
    folds = classification.cross_validated_accuracy(spark, mid_dir).toPandas()
    assert folds.accuracy.min() >= 0.80 and folds.groupby("model").n_test.sum().tolist() == [len(labels)] * 3
    for name, row in found.items():
        assert row.test_accuracy >= 0.85 and row.train_accuracy <= 1
        mine = folds[folds.model == name].accuracy
        assert (row.cv_mean, row.cv_std) == pytest.approx((mine.mean(), mine.std(ddof=0)))


def test_reloaded_models_score_the_same(spark, mid_dir, labels):
    found = classification.save_and_reload_models(spark, mid_dir).collect()
    assert len(found) == 3 and all(r.n_same == r.n_rows == len(labels) for r in found)


def test_request_predictions_are_mostly_the_nearest_segment(spark, mid_dir):
    params = segmentation.prepared_for(spark, mid_dir).params
    requests = segmentation.scale_requests(read_table(spark, mid_dir, "like_requests"), params).dropna().toPandas().set_index("request_id")
    found = classification.predict_request_clusters(spark, mid_dir).toPandas().set_index("request_id").cluster
    assert sorted(found.index) == sorted(requests.index)
    centres = segmentation.segmentation_for(spark, mid_dir).fits[segmentation.FINAL_K].centers
    nearest = ((requests[Z15].to_numpy()[:, None] - centres) ** 2).sum(2).argmin(1)
    assert (found.loc[requests.index] == nearest).mean() >= 0.85


def test_recommendations_follow_segments(spark, mid_dir, labels):
    tracks = {r.row_id: (r.Title, r.Artist) for r in classification.segment_candidates(spark, mid_dir).collect()}
    likes = {r.request_id: (r.Title, r.Artist) for r in read_table(spark, mid_dir, "like_requests").collect()}
    clusters = {r.request_id: r.cluster for r in classification.predict_request_clusters(spark, mid_dir).collect()}
    by_like = classification.recommend_by_liked_track(spark, mid_dir).toPandas()
    assert by_like.groupby("request_id").row_id.nunique().to_dict() == {k: 5 for k in clusters}
    for r in by_like.itertuples():
        assert labels[r.row_id] == r.cluster == clusters[r.request_id]
        assert None in tracks[r.row_id] or tracks[r.row_id] != likes[r.request_id]
    asked = {r.request_id: r.cluster for r in read_table(spark, mid_dir, "cluster_requests").collect() if r.cluster in set(labels)}
    by_cluster = classification.recommend_by_cluster(spark, mid_dir).toPandas()
    sizes = labels.value_counts()
    assert by_cluster.groupby("request_id").row_id.nunique().to_dict() == {k: min(5, sizes[c]) for k, c in asked.items()}
    assert (labels.loc[by_cluster.row_id].to_numpy() == by_cluster.request_id.map(asked).to_numpy()).all()
    means = read_catalog(spark, mid_dir).toPandas().set_index("row_index").loc[labels.index, FEAT15].groupby(labels.to_numpy()).mean()
    assert by_cluster[[f"mean_{c}" for c in FEAT15]].to_numpy() == pytest.approx(means.loc[by_cluster.cluster].to_numpy())


def test_curves_describe_the_segments(spark, mid_dir, scaled, labels):
    elbow = {r.k: r.wcss for r in segmentation.elbow_curve(spark, mid_dir).collect()}
    assert sorted(elbow) == list(range(1, 11)) and elbow[1] == pytest.approx(len(scaled) * 15)
    points = scaled[Z15].to_numpy()
    inside = sum(((own := points[labels.to_numpy() == k]) - own.mean(0)).__pow__(2).sum() for k in set(labels))
    assert elbow[7] == pytest.approx(inside, rel=1e-3)
    found = {r.k: r.silhouette for r in segmentation.silhouette_curve(spark, mid_dir).collect()}
    assert sorted(found) == list(range(2, 11))
    distances = np.sqrt(np.maximum((points**2).sum(1)[:, None] + (points**2).sum(1) - 2 * points @ points.T, 0))
    member = labels.to_numpy()[:, None] == np.arange(7)
    sums, sizes = distances @ member, member.sum(0)
    own = np.take_along_axis(sums, labels.to_numpy()[:, None], 1)[:, 0] / np.maximum(sizes[labels] - 1, 1)
    other = np.where(member, np.inf, sums / np.maximum(sizes, 1)).min(1)
    assert found[7] == pytest.approx(np.where(sizes[labels] > 1, (other - own) / np.maximum(own, other), 0).mean(), abs=1e-6)


def test_components(spark, mid_dir, scaled):
    values = np.linalg.eigvalsh(np.cov(scaled[Z15].to_numpy().T))[::-1]
    shares = segmentation.pca_explained_variance(spark, mid_dir).orderBy("component").toPandas()
    assert shares.ratio.to_numpy() == pytest.approx(values[:5] / values.sum())
    assert shares.cumulative.to_numpy() == pytest.approx(np.cumsum(values[:5]) / values.sum())
    scores = segmentation.pca_projection(spark, mid_dir).toPandas().set_index("row_id")
    assert len(scores) == len(scaled)
    assert np.cov(scores.to_numpy().T) == pytest.approx(np.diag(values[:5]), abs=1e-6)


def test_approximate_summaries_are_close(spark, mid_dir):
    near, exact = profiling.approx_catalog_summary(spark, mid_dir).first(), profiling.catalog_summary(spark, mid_dir).first()
    assert near.n_rows == read_catalog(spark, mid_dir).count() and near.tracks_per_artist == near.n_rows / near.n_artists
    for name in ("n_artists", "n_albums", "n_tracks"):
        assert near[name] == pytest.approx(exact[name], rel=0.05)
    catalog = read_catalog(spark, mid_dir).select(*FEAT15, (F.col("Duration_ms") / 60_000).alias("Duration_min")).toPandas()
    for row in profiling.approx_describe_numeric(spark, mid_dir).collect():
        values = np.sort(catalog[row.column].dropna().to_numpy())
        assert row["count"] == len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            first, last = np.searchsorted(values, row[name]), np.searchsorted(values, row[name], "right") - 1
            assert first <= last
            assert first - 0.01 * len(values) <= q * (len(values) - 1) <= last + 0.01 * len(values)


def test_sample_is_seeded(spark, mid_dir):
    once, again = (sorted(map(tuple, profiling.sample_tracks(spark, mid_dir).collect())) for _ in range(2))
    rows = {r.row_index: (r.row_index, r.Artist, r.Track, r.Title) for r in read_catalog(spark, mid_dir).collect()}
    assert once == again and len({r[0] for r in once}) == 5 and all(rows[r[0]] == r for r in once)


@pytest.mark.parametrize("job", [reports.exploratory_report, reports.quality_dashboard, reports.cluster_dashboard, chain.catalog_to_recommendations])
def test_reports_have_rows(spark, small_dir, job):
    assert job(spark, small_dir).count() > 0


def test_similar_tracks_are_the_nearest(spark, mid_dir, scaled):
    names = {r.row_index: (r.Title, r.Artist) for r in read_catalog(spark, mid_dir).collect()}
    params = segmentation.prepared_for(spark, mid_dir).params
    log = read_table(spark, mid_dir, "like_requests")
    likes = segmentation.scale_requests(log, params).dropna().toPandas().set_index("request_id")[Z15]
    liked = {r.request_id: (r.Title, r.Artist) for r in log.collect()}
    found = dict(tuple(similar.similar_tracks(spark, mid_dir).toPandas().sort_values("rank").groupby("request_id")))
    assert sorted(found) == sorted(likes.index)
    for request_id, vector in likes.iloc[::7].iterrows():
        own = [None not in liked[request_id] and names[row] == liked[request_id] for row in scaled.index]
        distances = np.sort(np.where(own, np.inf, np.sqrt(((scaled[Z15].to_numpy() - vector.to_numpy()) ** 2).sum(1))))
        assert found[request_id].distance.to_numpy() == pytest.approx(distances[:5], abs=1e-9)


def test_likes_stand_beside_the_latest_preference(spark, mid_dir):
    asked = {r for r in read_table(spark, mid_dir, "cluster_requests").select("user_id", "requested_at", "request_id", "cluster").collect() if r.cluster is not None}
    found = behaviour.preference_before_like(spark, mid_dir).collect()
    assert len(found) == len({r.request_id for r in read_table(spark, mid_dir, "like_requests").collect()})
    for row in found:
        last = max((a for a in asked if a.user_id == row.user_id and a.requested_at < row.liked_at), key=lambda a: (a.requested_at, a.request_id), default=None)
        assert (row.preference_id, row.preferred_cluster) == ((last.request_id, last.cluster) if last else (None, None))


def test_playlists_hold_what_a_user_has_not_liked(spark):
    tracks = [(k, k % 2, f"t{k // 2}", None if k == 8 else "x") for k in range(20)] + [(99, 2, "t", "x")]
    votes = [(1, 0), (1, 0), (1, 1), (2, 1), (3, 7), (4, 0), (5, 2), (5, 1), (5, 2)]
    liked = [(1, f"t{k}", "x") for k in range(7)] + [(2, "t0", "x"), (4, None, "x"), (5, "t", "x"), (6, "t1", "x")]
    found = behaviour.playlists(
        spark.createDataFrame(votes, "user_id long, cluster int"),
        spark.createDataFrame(liked, "user_id long, Title string, Artist string"),
        spark.createDataFrame(tracks, "row_id long, cluster int, Title string, Artist string"),
    ).toPandas()
    # User 1 has liked all of segment 0 but four tracks, one of which has no artist; user 5 all of segment 2.
    assert found.groupby("user_id").row_id.nunique().to_dict() == {1: 4, 2: 5, 4: 5}
    assert found.groupby("user_id").cluster.first().to_dict() == {1: 0, 2: 1, 4: 0}
    assert sorted(found[found.user_id == 1].row_id) == [8, 14, 16, 18]
    assert not set(zip(found.user_id, found.Title, found.Artist)) & set(liked)
