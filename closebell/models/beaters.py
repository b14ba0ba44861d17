"""Predict the probability that an asset outperforms the benchmark in a month from its previous three months."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import month_label, month_number
from closebell.functions.numbers import round_for_comparison
from closebell.models.linear import sum_outer_products, dot
from closebell.workspace import materialize_with_metrics

FEATURES = ("excess_1", "excess_2", "excess_3")

_MAX_EXCESS_RETURN = 20.0
_MAX_ITERATIONS = 50

# Newton's method converges quadratically, so after a step this small the weights are accurate to about 1e-10.
_STEP_TOLERANCE = 1e-5


def build_monthly_samples(monthly_returns: DataFrame) -> DataFrame:
    """Build the ``beat`` label and `FEATURES` for `comparable_months` rows with three consecutive prior months.

    Each feature is a lagged excess return over the benchmark, clipped to [-20, 20] points and scaled to [-1, 1].
    """
    excess = F.col("return_pct") - F.col("benchmark_pct")
    scaled = (
        F.greatest(
            F.least(excess, F.lit(_MAX_EXCESS_RETURN)), F.lit(-_MAX_EXCESS_RETURN)
        )
        / _MAX_EXCESS_RETURN
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    lookback_start = F.lag("month", len(FEATURES)).over(ticker_window)
    samples = monthly_returns.select(
        "ticker",
        "month",
        (round_for_comparison(excess) > 0).alias("beat"),
        *(
            F.lag(scaled, lag).over(ticker_window).alias(name)
            for lag, name in enumerate(FEATURES, start=1)
        ),
        (
            month_number(F.col("month")) - month_number(lookback_start) == len(FEATURES)
        ).alias("unbroken"),
    )
    return samples.filter("unbroken").drop("unbroken")


def predict_outperformers(samples: DataFrame, training_year: int) -> DataFrame:
    """Fit a logistic regression on ``training_year`` and predict a ``probability`` for each later sample.

    The probability is null unless the training year contains both classes.
    """
    is_training = F.year("month") == training_year
    samples, counts = materialize_with_metrics(
        samples,
        wins=F.count_if(is_training & F.col("beat")),
        losses=F.count_if(is_training & ~F.col("beat")),
    )
    probability = F.lit(None).cast("double")
    if counts["wins"] and counts["losses"]:
        probability = _probability(
            _fit_logistic_regression(
                samples.filter(is_training), np.log(counts["wins"] / counts["losses"])
            )
        )
    scoring_samples = samples.filter(F.year("month") > training_year)
    return scoring_samples.select(
        "ticker",
        month_label(F.col("month")).alias("period"),
        "beat",
        probability.alias("probability"),
    )


def _features_with_intercept() -> list[Column]:
    return [F.lit(1.0), *map(F.col, FEATURES)]


def _probability(weights: np.ndarray) -> Column:
    return 1 / (1 + F.exp(-dot(_features_with_intercept(), weights.tolist())))


def _fit_logistic_regression(samples: DataFrame, log_odds: float) -> np.ndarray:
    """Minimise the total log loss plus an L2 penalty of half the squared weights, excluding the intercept.

    Each Newton step is a single Spark aggregation of twenty sums, and convergence takes only a few steps.
    """
    weights = np.array([log_odds, *[0.0] * len(FEATURES)])
    penalty = np.diag([0.0, *[1.0] * len(FEATURES)])
    fitted = F.col("fitted")
    gradient_expr = sum_outer_products(
        [fitted - F.col("beat").cast("double")], _features_with_intercept()
    )
    hessian_expr = sum_outer_products(
        [fitted * (1 - fitted) * feature for feature in _features_with_intercept()],
        _features_with_intercept(),
    )
    for _ in range(_MAX_ITERATIONS):
        (gradient,), hessian = (
            samples.withColumn("fitted", _probability(weights))
            .agg(gradient_expr, hessian_expr)
            .first()
        )
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ weights)
        weights -= step
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_ITERATIONS} steps."
    )
