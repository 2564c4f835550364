"""All fits of a k-means sweep share their passes over the rows."""

import numpy as np

from trackspark.operators import clustering


def test_sweep_shares_passes_and_ends_like_single_fits(spark, monkeypatch):
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.normal(c, 1.0, size=(60, 2)) for c in ((0, 0), (6, 0), (0, 6), (6, 6))])
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "row_id long, a double, b double")
    points = clustering.prepare_points(df, ["a", "b"], 2)
    passes, one_pass = [], clustering.summed
    monkeypatch.setattr(clustering, "summed", lambda *a: passes.append(1) or one_pass(*a))
    fits = clustering.fit_sweep(points, ["a", "b"], [2, 3, 4], seed=3)
    assert len(passes) == max(f.iterations for f in fits.values())
    for k, fit in fits.items():
        assert np.allclose(clustering.fit_kmeans(points, ["a", "b"], k, seed=3).centers, fit.centers)
        # Every center is the mean of the rows nearest to it.
        squares = ((x[:, None] - fit.centers[None]) ** 2).sum(2)
        at = squares.argmin(1)
        assert np.allclose([x[at == j].mean(0) for j in range(k)], fit.centers)
        assert np.isclose(squares.min(1).sum(), fit.wcss) and fit.sizes.sum() == len(x)
