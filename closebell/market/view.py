"""A market's cleaned datasets, derived lazily from the raw feeds in a landing directory."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import year_of
from closebell.market import (
    corporate_actions,
    listings,
    prices,
    profiles,
    quotes,
    rates,
    registry,
)
from closebell.operators.duplicates import first_per_key
from closebell.operators.partitioning import spread, estimate_task_count
from closebell.schemas import STAGED_SCHEMAS
from closebell.settings import BRAZIL, MarketSettings
from closebell.sources.feeds import read_feed, read_rate_feed
from closebell.sources.history_files import parse_valid_history


@dataclass(frozen=True)
class Market:
    """Input datasets for all analyses. Each method returns a lazy DataFrame; nothing is persisted."""

    spark: SparkSession
    source: str
    settings: MarketSettings = BRAZIL

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed from the landing directory."""
        if name == "rates_raw":
            return read_rate_feed(self.spark, self.source)
        return read_feed(self.spark, self.source, name)

    def dataset(self, name: str) -> DataFrame:
        """Return ``rates``, ``listings``, ``profiles`` or ``quotes`` with the columns of its staging schema."""
        builders = {
            "rates": self.rates,
            "listings": self.listings,
            "profiles": self.profiles,
            "quotes": self.quotes,
        }
        return builders[name]().select(*STAGED_SCHEMAS[name].names)

    def rates(self) -> DataFrame:
        """Return the normalized benchmark rates, including duplicates."""
        return rates.normalize_rates(self.feed("rates_raw"), self.settings)

    def daily_rates(self) -> DataFrame:
        """Return the first benchmark rate for each date."""
        return first_per_key(self.rates(), quotes.QUOTE_KEY)

    def listings(self) -> DataFrame:
        """Return the market's listings, including duplicates."""
        return listings.select_listings(self.feed("listings_raw"), self.settings)

    def listed(self) -> DataFrame:
        """Return the distinct listed tickers."""
        return listings.get_listed_tickers(self.listings())

    def lookups(self, verbatim: Mapping[str, str] | None = None) -> DataFrame:
        """Return all company lookups of listed tickers, including failures. See `profiles.parse_lookups`."""
        raw_lookups = listings.filter_feed_to_listed(
            self.feed("profiles_raw"), self.listed(), "requested_ticker"
        )
        return profiles.parse_lookups(raw_lookups, verbatim)

    def profiles(self, verbatim: Mapping[str, str] | None = None) -> DataFrame:
        """Return the successful lookups, including duplicates."""
        return profiles.filter_successful_lookups(self.lookups(verbatim))

    def registry(self) -> DataFrame:
        """Return one row per ticker with its company's location, industry and sector."""
        if self.settings.published_registry:
            return self.spark.table(self.settings.published_registry)
        return registry.build_registry(self.listings(), self.profiles())

    def quotes(self) -> DataFrame:
        """Return quotes for listed tickers on or after the start date, including duplicates."""
        in_range = quotes.select_quotes(self.feed("quotes_raw"), self.settings.start)
        return listings.filter_feed_to_listed(in_range, self.listed())

    def daily_quotes(self, price_columns: Sequence[str] = ("close",)) -> DataFrame:
        """Return the first quote for each listed ticker and day."""
        in_range = self._quotes_in_range(price_columns)
        return (
            in_range
            if self.settings.daily_table
            else quotes.deduplicate_quotes(in_range, self.listed())
        )

    def closes(self) -> DataFrame:
        """Return the daily quotes with a positive, finite close."""
        return quotes.filter_valid_closes(self.daily_quotes())

    def bars(self) -> DataFrame:
        """Return the same rows as `closes`, with all OHLC prices."""
        return quotes.filter_valid_closes(self.daily_quotes(quotes.BAR_PRICES))

    def returns(self) -> DataFrame:
        """Return the daily quotes with a finite ``daily_return``."""
        return quotes.compute_daily_returns(self.daily_quotes())

    def asset_prices(self, until: date | None = None) -> DataFrame:
        """Return the asset rows of `dated_prices`, optionally up to and including ``until``."""
        condition = (F.col("ticker") != self.settings.benchmark) & (
            F.col("date") <= until if until else F.lit(True)
        )
        if self.settings.published_prices:
            return self._published_prices().filter(condition)
        return prices.with_returns(self.daily_quotes().filter(condition))

    def benchmark_returns(self) -> DataFrame:
        """Return the benchmark's ``daily_variation`` for each ``date``, with ``ticker`` and ``year``."""
        if self.settings.published_prices:
            daily = self._published_prices().filter(
                F.col("ticker") == self.settings.benchmark
            )
        else:
            daily = self.daily_rates().withColumn("year", year_of(F.col("date")))
        return daily.select("date", "ticker", "daily_variation", "year")

    def benchmark_prices(self) -> DataFrame:
        """Return the benchmark rows of `dated_prices`."""
        daily = self.benchmark_returns().withColumn("close", F.lit(None).cast("double"))
        return prices.with_returns(daily, self.settings.benchmark)

    def daily_rows(
        self,
        partitioner: Callable[
            [DataFrame, Sequence[str], int | None], DataFrame
        ] = spread,
    ) -> DataFrame:
        """Union daily quotes and rates into one row per date and ticker. ``partitioner`` repartitions by ticker."""
        in_range = self._quotes_in_range()
        n_tasks = estimate_task_count(in_range)
        if n_tasks and not self.settings.daily_table:
            # Union the rates before deduplicating, so deduplication and the return windows share one shuffle.
            listed_quotes = quotes.filter_daily_to_listed(
                quotes.deduplicate_hot_tickers(in_range, n_tasks), self.listed()
            )
            return prices.deduplicate_prices(
                partitioner(
                    prices.stack(listed_quotes, self.daily_rates()), ["ticker"], n_tasks
                )
            )
        combined = partitioner(
            prices.stack(self.daily_quotes(), self.daily_rates()), ["ticker"], n_tasks
        )
        # The benchmark can only collide with a listed ticker if its name ends with the market's ticker suffix.
        return (
            prices.deduplicate_prices(combined)
            if self.settings.benchmark.endswith(self.settings.suffix)
            else combined
        )

    def dated_prices(self) -> DataFrame:
        """Return the rows of the prices table with ``date`` as a date rather than a string."""
        return prices.with_returns(self.daily_rows(), self.settings.benchmark)

    def prices(self) -> DataFrame:
        """Return the prices table for the assets and the benchmark."""
        return prices.format_price_table(self.dated_prices())

    def downloaded_closes(self) -> DataFrame:
        """Return one close per listed ticker and day from the separately downloaded history files."""
        history = parse_valid_history(self.feed("history_files"))
        return quotes.downloaded_closes(history, self.listed(), self.settings.start)

    def payments(self) -> DataFrame:
        """Return deduplicated cash dividends for all tickers and dates."""
        return corporate_actions.valid_payments(self.feed("dividends_raw"))

    def splits(self) -> DataFrame:
        """Return deduplicated splits for all tickers and dates."""
        return corporate_actions.valid_splits(self.feed("splits_raw"))

    def _quotes_in_range(self, price_columns: Sequence[str] = ("close",)) -> DataFrame:
        table = self.settings.daily_table
        df = self.spark.table(table) if table else self.feed("quotes_raw")
        return quotes.select_quotes(df, self.settings.start, price_columns)

    def _published_prices(self) -> DataFrame:
        return self.spark.table(self.settings.published_prices).withColumn(
            "date", F.col("date").cast("date")
        )
