"""Forecast next month's volatility with a ridge regression refitted monthly on an expanding window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import month_label, month_start
from closebell.functions.numbers import annualise, is_finite
from closebell.models.linear import sum_outer_products, dot
from closebell.models.series import clipped_return
from closebell.operators.joins import join_calendar
from closebell.workspace import materialize

# Prior weights for the intercept and the log-volatility features.
# "Calm" volatility uses clipped absolute returns, so a single outlier is not mistaken for a regime change.
_PRIOR_WEIGHTS = {
    "constant": 0.0,
    "last": 0.0,
    "last_calm": 0.3,
    "usual": 0.2,
    "usual_calm": 0.5,
}
_PRIOR_STRENGTH = 5.0

_MIN_RETURNS = 10
_MIN_VOLATILITY = 1e-6
_MAX_LOG_FORECAST = 50.0

# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_MEAN_ABS_TO_STDDEV = float(np.sqrt(np.pi / 2))


def compute_monthly_volatility(returns: DataFrame) -> DataFrame:
    """Compute annualised ``realized`` and ``calm`` volatility per ticker and month, skipping sparse or flat months."""
    monthly = returns.groupBy("ticker", month_start(F.col("date")).alias("month")).agg(
        F.count("*").alias("n_returns"),
        annualise(F.stddev_samp("daily_return")).alias("realized"),
        annualise(F.avg(F.abs(clipped_return())) * _MEAN_ABS_TO_STDDEV).alias("calm"),
    )
    realized = F.col("realized")
    is_valid = (
        (F.col("n_returns") >= _MIN_RETURNS)
        & (realized > _MIN_VOLATILITY)
        & is_finite(realized)
    )
    return monthly.filter(is_valid).drop("n_returns")


def forecast_volatility(monthly: DataFrame, after_year: int) -> DataFrame:
    """Return a ``forecast`` for each month after ``after_year`` that has ``realized`` and ``previous`` volatility.

    Features and weights use only data from earlier months, which avoids look-ahead bias.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    samples = monthly.withColumns(
        {
            "previous_month": F.lag("month").over(ticker_window),
            "previous": F.lag("realized").over(ticker_window),
            "constant": F.lit(1.0),
            "last": F.log(F.lag("realized").over(ticker_window)),
            "last_calm": F.log(F.lag("calm").over(ticker_window)),
            "usual": F.avg(F.log("realized")).over(preceding_window),
            "usual_calm": F.avg(F.log("calm")).over(preceding_window),
        }
    )
    samples = materialize(
        samples.filter(F.col("previous_month") == F.add_months("month", -1))
    )

    weighted = join_calendar(
        samples.filter(F.year("month") > after_year),
        _fit_monthly_weights(samples),
        "month",
    )
    log_forecast = dot(
        [F.col(name) for name in _PRIOR_WEIGHTS],
        [F.col("weights")[i] for i in range(len(_PRIOR_WEIGHTS))],
    )
    forecast = F.exp(
        F.greatest(
            F.least(log_forecast, F.lit(_MAX_LOG_FORECAST)), F.lit(-_MAX_LOG_FORECAST)
        )
    )
    period = month_label(F.col("month")).alias("period")
    return weighted.select(
        "ticker", period, "previous", "realized", forecast.alias("forecast")
    )


def _fit_monthly_weights(samples: DataFrame) -> DataFrame:
    """Fit ridge regression weights for each month on the samples from all earlier months.

    A single aggregation computes each month's normal equations (30 values), which are accumulated on the driver.
    """
    features = [F.col(name) for name in _PRIOR_WEIGHTS]
    equations = samples.groupBy("month").agg(
        sum_outer_products(features, [*features, F.log("realized")])
    )
    augmented_matrix = _PRIOR_STRENGTH * np.column_stack(
        [np.eye(len(_PRIOR_WEIGHTS)), list(_PRIOR_WEIGHTS.values())]
    )
    weights = []
    for month, sums in sorted(equations.collect()):
        weights.append(
            {
                "month": month,
                "weights": np.linalg.solve(
                    augmented_matrix[:, :-1], augmented_matrix[:, -1]
                ),
            }
        )
        augmented_matrix += sums
    schema = pa.schema({"month": pa.date32(), "weights": pa.list_(pa.float64())})
    return samples.sparkSession.createDataFrame(pa.Table.from_pylist(weights, schema))
