"""Loss simulation for equal-weight sector and market portfolios, by bootstrapping whole days of historical returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import is_weekend
from closebell.market.registry import with_company_fields
from closebell.models.series import collect_calendar, collect_series
from closebell.portfolios import kernels
from closebell.workspace import materialize

_LOWEST_FACTOR, _HIGHEST_FACTOR = 0.8, 1.2
_ROUNDING_ERROR_PCT = 1e-9


def simulate_losses(
    intervals: DataFrame,
    registry: DataFrame,
    horizon: int = 21,
    n_scenarios: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Simulate each portfolio's ``loss_pct`` per ``scenario``, a sample of ``horizon`` weekdays drawn with replacement.

    There is one portfolio with ``grain`` "sector" per sector, including the null sector, and one with grain "market".
    Daily growth factors are clipped to [0.8, 1.2], and an asset with no interval on a sampled day has a zero return.
    Each task pre-aggregates its own assets, so no sector has to be shuffled into a single partition, and the result is
    independent of partitioning.

    Args:
        intervals: The result of `closebell.analytics.income.holding_intervals`.
        n_scenarios: With the default, the standard error is at most 0.0036 for a probability, and 0.0016 and 0.0007
            for the levels of the 95% and 99% quantiles.
    """
    factor = F.greatest(
        F.least("growth", F.lit(_HIGHEST_FACTOR)), F.lit(_LOWEST_FACTOR)
    )
    series = collect_series(intervals.filter(~is_weekend(F.col("date"))), factor)
    series = materialize(with_company_fields(series, registry, "sector"))
    calendar = collect_calendar(series)
    partial_sums = series.sortWithinPartitions("sector").mapInArrow(
        lambda batches: kernels.simulate_scenario_gains(
            batches, calendar, horizon, n_scenarios, seed
        ),
        "sector string, scenario long, n_assets long, coarse long, fine long",
    )
    if not len(calendar):
        partial_sums = partial_sums.limit(0)
    gain = F.sum("coarse") * kernels.COARSE_UNIT + F.sum("fine") * kernels.FINE_UNIT
    return partial_sums.groupingSets(
        [["scenario", "sector"], ["scenario"]], "scenario", "sector"
    ).agg(
        F.when(F.grouping("sector") == 0, "sector").otherwise("market").alias("grain"),
        F.sum("n_assets").alias("n_assets"),
        (0 - 100 * gain / F.sum("n_assets")).alias("loss_pct"),
    )


def summarize_losses(losses: DataFrame) -> DataFrame:
    """Return each portfolio's probability of loss and its 95% and 99% value at risk (VaR)."""
    return losses.groupBy("grain", "sector", "n_assets").agg(
        F.avg((F.col("loss_pct") > _ROUNDING_ERROR_PCT).cast("double")).alias(
            "loss_probability"
        ),
        F.percentile("loss_pct", 0.95).alias("var95_pct"),
        F.percentile("loss_pct", 0.99).alias("var99_pct"),
    )
