"""Event study of abnormal returns around dividends and splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.market.quotes import ticker_date_window

_MARKET_TICKER = "market"


def event_study(intervals: DataFrame, max_offset: int = 10) -> DataFrame:
    """Compute mean and cumulative abnormal returns at each ``day_offset`` from a ``dividend`` or a ``split``.

    An interval containing any payments counts as one dividend event, and likewise for splits. Offsets count the
    ticker's own intervals, ignoring date gaps. Events with overlapping or truncated windows are included. Abnormal
    returns are relative to the daily market return, which is the mean return of all intervals ending on that day.

    The input is scanned once. Returns are aggregated by date, event kind and offset, with the market treated as an
    extra kind, so the market mean is subtracted from a few aggregates per day rather than from every interval.

    Args:
        intervals: The output of `closebell.analytics.income.holding_intervals`.
        max_offset: The number of intervals to include before and after each event.
    """
    event_offsets = F.concat(
        F.array(_event_offset_struct(_MARKET_TICKER, F.lit(0))),
        _nearby_event_offsets("dividend", F.col("cash") > 0, max_offset),
        _nearby_event_offsets("split", F.col("n_splits") > 0, max_offset),
    )
    numbered = intervals.withColumn(
        "step_no", F.row_number().over(ticker_date_window())
    )
    daily_means = (
        numbered.withColumn("roles", event_offsets)
        .select("date", "growth", F.inline("roles"))
        .groupBy("date", "kind", "day_offset")
        .agg(F.count("*").alias("n"), F.avg(F.col("growth") - 1).alias("mean_return"))
    )
    market_return = F.max(
        F.when(F.col("kind") == _MARKET_TICKER, F.col("mean_return"))
    ).over(Window.partitionBy("date"))
    abnormal_returns = daily_means.withColumn(
        "total_pct", 100 * F.col("n") * (F.col("mean_return") - market_return)
    )
    by_offset = abnormal_returns.filter(F.col("kind") != _MARKET_TICKER).groupBy(
        "kind", "day_offset"
    )
    means = by_offset.agg(
        F.sum("n").alias("n_events"),
        (F.sum("total_pct") / F.sum("n")).alias("mean_abnormal_pct"),
    )
    cumulative_window = Window.partitionBy("kind").orderBy("day_offset")
    return means.withColumn(
        "cumulative_pct", F.sum("mean_abnormal_pct").over(cumulative_window)
    )


def _nearby_event_offsets(kind: str, is_event: Column, max_offset: int) -> Column:
    """Return an interval's offsets from all events of the given kind within ``max_offset`` rows."""
    events = F.collect_list(F.when(is_event, F.col("step_no"))).over(
        ticker_date_window().rowsBetween(-max_offset, max_offset)
    )
    return F.transform(
        events, lambda event: _event_offset_struct(kind, F.col("step_no") - event)
    )


def _event_offset_struct(kind: str, offset: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), offset.cast("long").alias("day_offset"))
