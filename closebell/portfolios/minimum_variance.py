"""Long-only minimum-variance portfolio optimization over all assets.

The assets-by-assets covariance matrix is never materialized. It is a diagonal plus a product of the return series, so
the dual problem has one variable per day, representing the portfolio's move on that day. Given the dual variables, each
asset's optimal weight depends only on its own series. The dual is a sum of squared hinge terms, which Newton's method
solves in a few passes over the series; see Mangasarian, "A Finite Newton Method for Classification" (2002).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.models.series import collect_calendar, build_unit_series_with_volatility
from closebell.portfolios import kernels
from closebell.workspace import materialize

_MAX_PASSES = 500


@dataclass(frozen=True)
class _TrialResult:
    """The result of evaluating the dual variables, ``moves``, in one pass over the series.

    Attributes:
        total_stake, variance: The sum of the raw weights, and the portfolio variance once they are normalized to 1.
        floor: A lower bound on the variance of any portfolio.
        step: The Newton step from ``moves``.
    """

    moves: np.ndarray
    total_stake: float
    variance: float
    floor: float
    step: np.ndarray


def compute_minimum_variance_weights(
    returns: DataFrame, shrinkage: float = 0.1, tolerance: float = 1e-6
) -> DataFrame:
    """Return each asset's annualized ``volatility`` and ``weight`` (0 if not held), with the ``portfolio_volatility``.

    The candidates are all assets returned by `closebell.models.series.build_unit_series`. The driver collects only
    aggregates whose size depends on the calendar, the largest being a days-by-days matrix.

    Args:
        shrinkage: The fraction by which correlations are shrunk towards 0, strictly between 0 and 1. Without it, some
            portfolio would appear risk-free when there are more assets than days.
        tolerance: The maximum relative gap between the portfolio variance and its proven lower bound.

    Raises:
        ArithmeticError: If the optimizer does not converge to within ``tolerance``.
    """
    if not 0 < shrinkage < 1:
        raise ValueError("The shrinkage must be above 0 and below 1.")
    series = materialize(build_unit_series_with_volatility(returns))
    calendar = collect_calendar(series)
    if not len(calendar):
        schema = "ticker string, volatility double, weight double, portfolio_volatility double"
        return returns.sparkSession.createDataFrame([], schema)

    best = _optimize(
        lambda dual_vars: _evaluate_trial(series, calendar, dual_vars, shrinkage),
        len(calendar),
        tolerance,
    )
    dual_vars = best.moves
    raw_weights = series.mapInArrow(
        lambda batches: kernels.compute_raw_weights(
            batches, calendar, dual_vars, shrinkage
        ),
        "ticker string, volatility double, stake double",
    )
    weight = F.col("stake") / best.total_stake
    portfolio_vol = F.sqrt(F.lit(best.variance))
    return raw_weights.select(
        "ticker",
        "volatility",
        weight.alias("weight"),
        portfolio_vol.alias("portfolio_volatility"),
    )


def _optimize(
    evaluate: Callable[[np.ndarray], _TrialResult], n_days: int, tolerance: float
) -> _TrialResult:
    """Run Newton's method to convergence, halving the step size whenever the lower bound fails to improve."""
    best, step_size = evaluate(np.zeros(n_days)), 1.0
    for _ in range(_MAX_PASSES):
        trial = evaluate(best.moves + step_size * best.step)
        if trial.variance <= (1 + tolerance) * max(trial.floor, best.floor):
            return trial
        best, step_size = (
            (trial, 1.0) if trial.floor > best.floor else (best, step_size / 2)
        )
    raise ArithmeticError(
        f"The least variance was only narrowed down to between {best.floor} and {best.variance}."
    )


def _evaluate_trial(
    series: DataFrame, calendar: np.ndarray, dual_vars: np.ndarray, shrinkage: float
) -> _TrialResult:
    partial_sums = series.mapInArrow(
        lambda batches: kernels.compute_risk_sums(
            batches, calendar, dual_vars, shrinkage
        ),
        "row long, sums array<double>",
    )
    totals = partial_sums.groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias("sums")
    )
    (total_weight, squared_exposures), weighted_sum, *scatter = (
        totals.toArrow().sort_by("row")["sums"].to_numpy()
    )

    corr_scale = 1 - shrinkage
    unscaled_variance = (
        shrinkage * squared_exposures + corr_scale * weighted_sum @ weighted_sum
    )
    hessian = np.eye(len(dual_vars)) / corr_scale + np.array(scatter) / shrinkage
    return _TrialResult(
        dual_vars,
        float(total_weight),
        variance=float(unscaled_variance / total_weight**2) if total_weight else np.inf,
        floor=1 / (shrinkage * squared_exposures + dual_vars @ dual_vars / corr_scale),
        step=np.linalg.solve(hessian, weighted_sum - dual_vars / corr_scale),
    )
