"""Efficient rolling aggregates over long windows.

Spark recomputes a sliding frame for every row, so a one-year frame costs hundreds of updates per row. These
operators combine partial aggregates of smaller blocks. They never subtract from a running total, which would
lose precision.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_rolling_moments(
    df: DataFrame, value_col: str, window: WindowSpec, spans: Sequence[int]
) -> DataFrame:
    """Add the rolling ``mean_<span>`` and sample ``variance_<span>`` of a non-null column for each span.

    Both are null until ``span`` rows are available. Only one short sliding frame is evaluated. Its size divides
    every span, so each span consists of consecutive blocks whose moments combine exactly.
    """
    span_gcd = math.gcd(*spans)
    divisors = [size for size in range(1, span_gcd + 1) if span_gcd % size == 0]
    block_size = min(divisors, key=lambda size: size + max(spans) / size)
    frame = window.rowsBetween(1 - block_size, Window.currentRow)
    moments = F.struct(
        F.avg(value_col).over(frame).alias("mean"),
        F.var_pop(value_col).over(frame).alias("variance"),
    )
    block_cols = [f"_piece_{i}" for i in range(max(spans) // block_size)]
    block_moments = df.withColumn(
        block_cols[0], F.when(F.row_number().over(window) >= block_size, moments)
    ).withColumns(
        {
            name: F.lag(block_cols[0], i * block_size).over(window)
            for i, name in enumerate(block_cols)
            if i
        }
    )

    means, variances = {}, {}
    for span in spans:
        span_cols = block_cols[: span // block_size]
        means[f"mean_{span}"] = reduce(
            operator.add, (F.col(f"{name}.mean") for name in span_cols)
        ) / len(span_cols)
        variance_terms = (
            F.expr(f"{name}.variance + pow({name}.mean - mean_{span}, 2)")
            for name in span_cols
        )
        variances[f"variance_{span}"] = F.try_divide(
            reduce(operator.add, variance_terms) * block_size, F.lit(span - 1)
        )
    return block_moments.withColumns(means).withColumns(variances).drop(*block_cols)


def with_trailing_range(
    df: DataFrame, value_col: str, key: str, date_col: str, n_days: int
) -> DataFrame:
    """Add each key's ``low`` and ``high`` over the ``n_days`` before each row's date, or null if there are no values.

    Rows must be unique on key and date. Dates are bucketed into blocks of ``n_days``, so each window is a prefix
    of the current block plus a suffix of the previous one, and both reduce to a running min and max.
    """
    offset = F.pmod(F.unix_date(date_col), F.lit(n_days))
    block_window = Window.partitionBy(key, "_block")
    prefix = block_window.orderBy("_offset").rowsBetween(Window.unboundedPreceding, -1)
    partial = df.withColumns(
        {"_block": F.unix_date(date_col) - offset, "_offset": offset}
    ).withColumns(
        {"low": F.min(value_col).over(prefix), "high": F.max(value_col).over(prefix)}
    )

    # Replicate each row into the next block, where it falls in the window of rows with the same or a lower offset.
    exploded = partial.withColumn("_shift", F.explode(F.lit([0, n_days]))).withColumn(
        "_block", F.expr("_block + _shift")
    )
    suffix = block_window.orderBy(F.desc("_offset"), F.desc("_shift")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    shifted = F.when(F.col("_shift") > 0, F.col(value_col))
    combined = exploded.withColumns(
        {
            "low": F.least("low", F.min(shifted).over(suffix)),
            "high": F.greatest("high", F.max(shifted).over(suffix)),
        }
    )
    return combined.filter(F.col("_shift") == 0).drop("_block", "_offset", "_shift")
