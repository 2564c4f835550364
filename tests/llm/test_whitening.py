"""Whitened vectors against an eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from trackspark.llm import whitening

DRAW = np.random.default_rng(4)
MADE = {
    "scales far apart": DRAW.normal(size=(400, 6)) * [1e6, 1e3, 1, 1e-1, 5, 1] + 1e5,
    "constant and dependent columns": (base := DRAW.normal(size=(300, 3))) @ [[1, 0, 0, 2, 0], [0, 1, 0, 1, 0], [0, 0, 1, 0, 0]],
    "equal rows": np.full((5, 3), 2.5),
    "one row": np.ones((1, 3)),
    "no rows": np.ones((0, 3)),
}


@pytest.mark.parametrize("name", MADE)
def test_components_are_eigenvectors(spark, name):
    rows = MADE[name]
    vectors = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(rows)], "id long, v array<double>").repartition(3)
    fitted = whitening.fit(vectors, "v", rows.shape[1])
    assert whitening.whiten(vectors, "v", fitted).count() == len(rows)
    if name in ("equal rows", "one row", "no rows"):
        assert len(fitted.components) == 0
        return
    centred = rows - rows.mean(0)
    _, singular, axes = np.linalg.svd(centred, full_matrices=False)
    variances = singular**2 / len(rows)
    kept = int((variances > 1e-13 * variances[0]).sum())
    assert len(fitted.components) == kept
    assert fitted.variances == pytest.approx(variances[:kept], rel=1e-9)
    assert np.abs(np.sum(fitted.components * axes[:kept], 1)) == pytest.approx(np.ones(kept), abs=1e-9)
    assert whitening.identity_error(vectors, "v", fitted) < 1e-9


def test_steps_leave_out_unusable_vectors(spark):
    good = [(k, [float(x) for x in row], 1) for k, row in enumerate(DRAW.normal(size=(60, 4)))]
    bad = [(100, None, 1), (101, [], 1), (102, [1.0, None, 0.0, 0.0], 1), (103, [float("nan")] * 4, 1), (104, [float("inf")] * 4, 1), (105, [1.0] * 3, 1), (106, [1e30] * 4, 1)]
    table = spark.createDataFrame([*good, good[0], (None, good[1][1], 1), *bad], "vec_id long, embedding array<float>, component int")
    found = whitening.whitened_steps(table).collect()
    used = [*good, good[0], (None, good[1][1], 1)]
    steps = np.floor(np.array([row[1] for row in used], np.float32).astype(float) * 1024).astype(int) + 100_000
    total, n = steps.sum(0), len(steps)
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    for row in found:
        at = next(k for k, one in enumerate(used) if one[0] == row.vec_id)
        assert row.deviation == ((n * steps[at] - total) ** 2).sum()
        white = (steps[at] - total / n) @ axes[:, -row.component] / values[-row.component] ** 0.5
        assert abs(row.whitened) == pytest.approx(abs(white), abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum()) and row.identity_error < 1e-9


def test_no_embeddings(spark):
    assert whitening.whitened_steps(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
