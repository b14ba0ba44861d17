"""Market-specific configuration."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class MarketSettings:
    """Settings that define a market's instruments, date range and benchmark.

    Attributes:
        country: The country used to filter listings, matched exactly.
        suffix: Appended to an exchange symbol to form the ticker that the other feeds use.
        benchmark: The pseudo-ticker under which the interest rate is stored in the price table.
        start: The earliest quote date to keep.
        daily_table: A catalog table written by the ``store_daily_quotes`` job. If set, analyses read daily quotes
            from it instead of recomputing them from the raw feed.
        published_prices, published_registry: Catalog tables written by the ``run_etl`` job. If set, return and sector
            queries read them instead of the feeds. They exclude rows quarantined during the load.
    """

    country: str = "brazil"
    suffix: str = ".SA"
    benchmark: str = "CDI"
    start: date = date(2022, 1, 3)
    daily_table: str | None = None
    published_prices: str | None = None
    published_registry: str | None = None

    @property
    def rates_start(self) -> date:
        """The earliest rate date to keep: 1 January, so that the benchmark's first year is complete."""
        return date(self.start.year, 1, 1)


BRAZIL = MarketSettings()
