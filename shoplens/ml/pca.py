"""Principal components of the preprocessed features, for the anomaly plot.

The covariance of the training vectors is one aggregation (means and the
sums of pairwise products); only that small matrix reaches the Spark driver,
where its eigenvectors are taken.  Projection is a native dot product with
the components as literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_pca(train: DataFrame, features: str = "features", dim: int = 10, k: int = 2):
    """(mean, components) of centred PCA; each component signed so its
    largest-magnitude entry is positive."""
    x = [F.col(features)[i] for i in range(dim)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(dim)]
    aggs += [F.covar_samp(x[i], x[j]).alias(f"c{i}_{j}") for i in range(dim) for j in range(i, dim)]
    row = train.agg(*aggs).first()
    mean = np.array([row[f"m{i}"] for i in range(dim)], dtype=float)
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1.0
    return mean, comps


def project(df: DataFrame, mean: np.ndarray, components: np.ndarray, features: str = "features") -> DataFrame:
    """Add ``pc1``, ``pc2``, ... : the centred vector dotted with each component."""
    out = df
    for n, comp in enumerate(components, start=1):
        expr = F.lit(0.0)
        for i, w in enumerate(comp):
            expr = expr + (F.col(features)[i] - F.lit(float(mean[i]))) * F.lit(float(w))
        out = out.withColumn(f"pc{n}", expr)
    return out


def project_pca(
    train: DataFrame,
    test: DataFrame,
    k: int = 2,
    features: str = "features",
    dim: int | None = None,
) -> DataFrame:
    """Fit centred PCA on ``train`` and add ``pc1`` .. ``pc{k}`` to ``test``.

    ``features`` is an array column; ``dim`` is its length, read from the
    first training row when omitted.
    """
    if dim is None:
        first = train.select(F.size(F.col(features)).alias("d")).first()
        dim = 0 if first is None else int(first["d"])
    mean, components = fit_pca(train, features, dim, k)
    return project(test, mean, components, features)
