"""The dominant common factor of daily returns, computed as their first principal component over dates."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.models import kernels
from closebell.models.series import collect_calendar, build_unit_series
from closebell.workspace import materialize, materialize_with_metrics

_DIRECTIONS_PER_PASS = 64
_TOLERANCE = 1e-7


def compute_factor_loadings(returns: DataFrame) -> DataFrame:
    """Compute each asset's factor ``loading``, signed so that their sum is positive, and the explained variance ratio.

    The series stay on the executors. Each pass multiplies them by a few calendar-length vectors, and only those
    vectors are transferred, so no single node holds a full ticker matrix or a date-by-date matrix.
    """
    series = materialize(build_unit_series(returns))
    calendar = collect_calendar(series)
    if not len(calendar):
        return returns.sparkSession.createDataFrame(
            [], "ticker string, loading double, explained_share double"
        )

    factor = _leading_eigenvector(
        lambda directions: _scatter_product(series, calendar, directions), len(calendar)
    )
    projected = series.mapInArrow(
        lambda batches: kernels.project_series(batches, calendar, factor),
        "ticker string, loading double",
    )
    loading = F.col("loading")
    loadings, metrics = materialize_with_metrics(
        projected, total=F.sum(loading), share=F.avg(loading * loading)
    )
    signed_loading = loading if metrics["total"] >= 0 else -loading
    return loadings.select(
        "ticker",
        signed_loading.alias("loading"),
        F.lit(metrics["share"]).alias("explained_share"),
    )


def _scatter_product(
    series: DataFrame, calendar: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ directions`` in one pass over the series matrix X."""
    partial_products = series.mapInArrow(
        lambda batches: kernels.compute_scatter_products(batches, calendar, directions),
        "direction long, product array<double>",
    )
    sums = partial_products.groupBy("direction").agg(
        Summarizer.sum(array_to_vector(F.col("product")))
    )
    return np.column_stack([product.toArray() for _, product in sorted(sums.collect())])


def _leading_eigenvector(
    multiply: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Find the leading eigenvector of a symmetric matrix by block Krylov iteration (Musco and Musco, 2015).

    The matrix is accessed only through ``multiply``. Iteration stops once the residual is small relative to the
    eigengap, which bounds the eigenvector's error.
    """
    basis = basis_products = np.empty((size, 0))
    block = np.random.default_rng(0).standard_normal((size, _DIRECTIONS_PER_PASS))
    while True:
        directions = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        block = multiply(directions)
        basis = np.hstack([basis, directions])
        basis_products = np.hstack([basis_products, block])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ basis_products)
        vector = basis @ eigvecs[:, -1]
        residual = np.linalg.norm(
            basis_products @ eigvecs[:, -1] - eigvals[-1] * vector
        )
        if basis.shape[1] == size or residual <= _TOLERANCE * max(
            eigvals[-1] - eigvals[-2], _TOLERANCE * eigvals[-1]
        ):
            return vector
