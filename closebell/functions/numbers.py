"""Arithmetic on prices and returns. Missing values are always represented as null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252

_DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_COMPARED_DECIMALS = 8


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_positive_finite(value: Column) -> Column:
    """Return whether the value is positive and finite, as a valid price or ratio must be."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return F.nanvl(value, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite number that uses a dot as the decimal separator. Return null for anything else.

    The regex rejects Java literals that a plain cast would accept, such as ``1d`` and ``0x1p3``.
    """
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def price_ratio(price: Column, base: Column) -> Column:
    """Return ``price / base``, where x/0 is infinity with the sign of x and 0/0 is null."""
    return nan_to_null(
        F.when(base == 0, price * math.inf).otherwise(F.try_divide(price, base))
    )


def percent_to_fraction(percent: Column) -> Column:
    """Convert a percentage to a fraction, e.g. 5 to 0.05."""
    return percent / 100


def percent_to_factor(percent: Column) -> Column:
    """Convert a percentage return to a growth factor, e.g. 5 to 1.05."""
    return 1 + percent_to_fraction(percent)


def factor_to_percent(factor: Column) -> Column:
    """Convert a growth factor to a percentage return, e.g. 1.05 to 5. NaN (from 0 * infinity) becomes null."""
    return nan_to_null((factor - 1) * 100)


def round_for_comparison(value: Column) -> Column:
    """Round a value for ranking, so that order-dependent floating-point error cannot break a tie."""
    return F.round(value, _COMPARED_DECIMALS)


def annualise(daily_stddev: Column) -> Column:
    """Annualise a daily standard deviation, or a ratio that has one as its denominator."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
