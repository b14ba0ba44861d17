"""Collect each ticker's returns into a single row of arrays, bounded in length by the calendar."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import annualise
from closebell.functions.reuse import let

MIN_RETURNS = 60

_MAX_ABS_RETURN = 0.2


def clipped_return() -> Column:
    """Clip the daily return to [-20%, 20%], so that a bad tick or an unadjusted split cannot dominate."""
    return F.greatest(
        F.least("daily_return", F.lit(_MAX_ABS_RETURN)), F.lit(-_MAX_ABS_RETURN)
    )


def collect_series(df: DataFrame, value: Column) -> DataFrame:
    """Collect each ticker's sorted epoch ``days`` and their ``values``. Rows must be unique per ticker and date."""
    points = F.collect_list(
        F.struct(F.unix_date("date").alias("day"), value.alias("value"))
    )
    series = df.groupBy("ticker").agg(F.sort_array(points).alias("points"))
    return series.select(
        "ticker",
        F.col("points.day").alias("days"),
        F.col("points.value").alias("values"),
    )


def collect_calendar(series: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days of all series to the driver."""
    return np.sort(
        [day for (day,) in series.select(F.explode("days")).distinct().collect()]
    )


def build_return_series(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build each ticker's return series, dropping those that are constant or shorter than ``min_returns``."""
    series = collect_series(returns, F.col("daily_return"))
    return series.filter(
        (F.size("days") >= min_returns)
        & (F.array_min("values") < F.array_max("values"))
    )


def build_unit_series(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Apply `build_return_series` to clipped returns, then mean-centre and L2-normalize. Missing days count as 0."""
    return build_unit_series_with_volatility(returns, min_returns).drop("volatility")


def build_unit_series_with_volatility(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Like `build_unit_series`, but include the annualised ``volatility`` of the clipped returns before scaling."""
    series = build_return_series(
        returns.withColumn("daily_return", clipped_return()), min_returns
    )
    centred = _mean_centre(F.col("values"))
    volatility = annualise(_length(centred) / F.sqrt(F.size("days") - 1))
    return series.withColumn("volatility", volatility).withColumn(
        "values", let(centred, _l2_normalize)
    )


def _mean_centre(values: Column) -> Column:
    mean_expr = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)
    return let(mean_expr, lambda mean: F.transform(values, lambda x: x - mean))


def _length(values: Column) -> Column:
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def _l2_normalize(values: Column) -> Column:
    return let(_length(values), lambda norm: F.transform(values, lambda x: x / norm))
