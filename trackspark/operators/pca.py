"""Principal components from a distributed covariance matrix.

The d x d covariance (d = 15 here) comes from one aggregate of means and
cross products; its eigen-decomposition is model-sized and runs on the
driver. Scores are plain column arithmetic with the loadings inlined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass
class PCAModel:
    features: list[str]
    means: np.ndarray
    components: np.ndarray  # n_components x d, rows are unit eigenvectors
    eigenvalues: np.ndarray  # all d eigenvalues, descending
    n: int

    @property
    def ratios(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        k = len(self.components)
        return self.eigenvalues[:k] / total if total > 0 else np.zeros(k)


def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """(means, sample covariance, n) in one pass, with covariances per column pair."""
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}"))
    r = df.agg(*aggs).collect()[0]
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = r[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = float(v) if v is not None else 0.0
    means = np.array([float(r[f"m{i}"] or 0.0) for i in range(d)])
    return means, cov, int(r["n"])


def fit_pca(df: DataFrame, cols: Sequence[str], n_components: int = 5) -> PCAModel:
    """Leading eigenvectors of the covariance; each one's largest-magnitude loading is positive."""
    means, cov, n = covariance(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :n_components].T.copy()
    for i, v in enumerate(comps):
        if v[np.argmax(np.abs(v))] < 0:
            comps[i] = -v
    return PCAModel(list(cols), means, comps, np.clip(vals, 0.0, None), n)


def project(df: DataFrame, model: PCAModel, keep: Sequence[str] = ("row_id",), prefix: str = "PC_") -> DataFrame:
    """Scores (x - mean) . component for each kept component."""
    outs = []
    for i, comp in enumerate(model.components, start=1):
        expr = None
        for c, m, w in zip(model.features, model.means, comp):
            term = (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        outs.append(expr.alias(f"{prefix}{i}"))
    return df.select(*keep, *outs)


def explained_variance(spark: SparkSession, model: PCAModel) -> DataFrame:
    """(component, ratio, cumulative) for the kept components."""
    rows = [(i + 1, float(r)) for i, r in enumerate(model.ratios)]
    df = spark.createDataFrame(rows, "component int, ratio double")
    # One row per component: the unpartitioned running total is bounded.
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("cumulative", F.sum("ratio").over(w))
