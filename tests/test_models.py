"""Scaling, k-means, silhouette, PCA, splits, metrics and the extra trees forest."""

import json

import numpy as np
import pytest

from trackspark.operators import clustering, evaluation, pca
from trackspark.operators.features import FeatureSchemaError, check_feature_schema, standardize


def test_standardize_population_scale(spark):
    df = spark.createDataFrame([(i, float(v), 2.0) for i, v in enumerate([0, 1, 4, 7])], "row_id long, x double, c double")
    scaled, st = standardize(df, ["x", "c"])
    stats = {r["feature"]: r for r in st.collect()}
    assert stats["x"]["mean"] == 3.0 and stats["x"]["scale"] == pytest.approx(2.738613, abs=1e-6)
    assert stats["c"]["scale"] == 1.0
    assert all(r["z_c"] == 0.0 for r in scaled.collect())


def test_feature_schema_check_names_bad_columns(spark):
    df = spark.createDataFrame([(1.0, "x")], "a double, b string")
    with pytest.raises(FeatureSchemaError, match="b, c"):
        check_feature_schema(df, ["a", "b", "c"])


def test_silhouette_exact_and_sampled(spark):
    pts = [(0, 0.0, 1.0, 0), (1, 1.0, 3.0, 0), (2, 4.0, 4.0, 1), (3, 7.0, 8.0, 1)]
    df = spark.createDataFrame(pts, "row_id long, a double, b double, lab int")
    exact = clustering.silhouette_scores(df, ["a", "b"], [("L", "lab", 2)], block_rows=2).collect()[0]
    assert exact["silhouette"] == pytest.approx(0.385959, abs=1e-6)
    whole = clustering.silhouette_scores(df, ["a", "b"], [("L", "lab", 2)], sample=10).collect()[0]
    assert whole["silhouette"] == pytest.approx(exact["silhouette"])


def test_silhouette_lone_member_scores_zero(spark):
    df = spark.createDataFrame([(0, 0.0, 0), (1, 1.0, 0), (2, 10.0, 1)], "row_id long, a double, lab int")
    s = clustering.silhouette_scores(df, ["a"], [("L", "lab", 2)]).collect()[0]["silhouette"]
    a0, b0 = 1.0, 10.0
    a1, b1 = 1.0, 9.0
    assert s == pytest.approx(((b0 - a0) / b0 + (b1 - a1) / b1 + 0.0) / 3)


def test_kmeans_fixed_point(spark):
    rng = np.random.default_rng(1)
    centers = np.array([[0, 0], [5, 5], [0, 6]])
    x = np.vstack([c + rng.normal(scale=0.5, size=(40, 2)) for c in centers])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "row_id long, a double, b double")
    pts = clustering.prepare_points(df, ["a", "b"], 4)
    fit = clustering.fit_kmeans(pts, ["a", "b"], 3, seed=42)
    labels = np.array([r["_lbl"] for r in clustering.assign(pts, ["a", "b"], fit.centers, "_lbl").orderBy("row_id").collect()])
    means = np.array([x[labels == j].mean(0) for j in range(3)])
    assert np.allclose(means, fit.centers)
    d = ((x[:, None, :] - fit.centers[None]) ** 2).sum(-1)
    assert (d.argmin(1) == labels).all()
    assert fit.wcss == pytest.approx(float(d.min(1).sum()))
    assert clustering.one_cluster_wcss(pts, ["a", "b"]) == pytest.approx(float(((x - x.mean(0)) ** 2).sum()))


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "row_id long, a double, b double, c double, d double")
    model = pca.fit_pca(df, ["a", "b", "c", "d"], 2)
    vals = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    assert np.allclose(model.ratios, vals[:2] / vals.sum())
    scores = np.array([[r["PC_1"], r["PC_2"]] for r in pca.project(df, model).orderBy("row_id").collect()])
    assert abs(np.corrcoef(scores.T)[0, 1]) < 1e-8
    assert np.allclose(scores.var(0, ddof=1), vals[:2])
    for comp in model.components:
        assert comp[np.argmax(np.abs(comp))] > 0


def test_test_quotas():
    q = evaluation.test_quotas({0: 10, 1: 7, 2: 1, 3: 3}, 0.2)
    assert sum(q.values()) == 5 and q[2] == 0
    for lab, n in {0: 10, 1: 7, 2: 1, 3: 3}.items():
        assert abs(q[lab] - 0.2 * n) < 1


def test_stratified_split_and_folds(spark):
    rows = [(i, i % 3) for i in range(103)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    split = evaluation.stratified_split(df, "label", 0.2, 42)
    a = sorted((r["row_id"], r["split"]) for r in split.collect())
    b = sorted((r["row_id"], r["split"]) for r in evaluation.stratified_split(df.repartition(7), "label", 0.2, 42).collect())
    assert a == b and sum(1 for _, s in a if s == "test") == 21
    folds = evaluation.stratified_folds(df, "label", 5).collect()
    for lab in range(3):
        mine = sorted((r["row_id"], r["fold"]) for r in folds if r["label"] == lab)
        fs = [f for _, f in mine]
        assert fs == sorted(fs)
        sizes = np.bincount(fs, minlength=5)
        assert sizes.max() - sizes.min() <= 1


def test_classification_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, prediction int")
    rows = {r["class"]: r for r in evaluation.classification_report(df).collect()}
    assert rows["0"]["precision"] == pytest.approx(2 / 3) and rows["0"]["recall"] == 1.0
    assert rows["0"]["f1"] == pytest.approx(0.8)
    assert (rows["1"]["precision"], rows["1"]["recall"], rows["1"]["f1"]) == (0.0, 0.0, 0.0)
    assert rows["accuracy"]["f1"] == pytest.approx(2 / 3) and rows["accuracy"]["support"] == 3
    assert rows["macro avg"]["f1"] == pytest.approx(0.4)
    assert rows["weighted avg"]["recall"] == pytest.approx(2 / 3)


def _blobs(spark, n_per=150, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.normal(scale=4, size=(3, 5))
    rows = []
    for lab, c in enumerate(centers):
        for p in c + rng.normal(size=(n_per, 5)):
            rows.append((len(rows), lab, *map(float, p)))
    return spark.createDataFrame(rows, "row_id long, label int, f0 double, f1 double, f2 double, f3 double, f4 double")


def test_confusion_counts_cover_every_row(spark):
    pred = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)], "label int, prediction int")
    cells = {(r["true_segment"], r["predicted_segment"]): r["n"] for r in evaluation.confusion_counts(pred).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 1): 2, (2, 0): 1}


def test_adjusted_rand_index_by_hand(spark):
    def ari(a, b):
        df = spark.createDataFrame(list(zip(a, b)), "a int, b int")
        return evaluation.adjusted_rand_index(df, "a", "b").collect()[0]

    # Pairs in common 1, pair sums 2 and 1 over 6 pairs: (1 - 1/3) / (3/2 - 1/3) = 4/7.
    r = ari([0, 0, 1, 1], [0, 0, 1, 2])
    assert r["n_rows"] == 4 and r["ari"] == pytest.approx(4 / 7)
    assert ari([0, 0, 1, 1, 2], [5, 5, 3, 3, 4])["ari"] == pytest.approx(1.0)
    assert ari([0, 0, 0], [1, 1, 1])["ari"] == 1.0
    # Every row alone in both labelings: no pairs anywhere, perfect agreement.
    assert ari([0, 1, 2], [2, 0, 1])["ari"] == 1.0
    assert ari([0, 0, 1, 1], [0, 1, 0, 1])["ari"] == pytest.approx(-0.5)
