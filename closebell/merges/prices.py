"""Incremental restatement of stored prices after revisions, without rereading the raw quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.functions.numbers import factor_to_percent, price_ratio
from closebell.market.prices import PRICE_COLUMNS, with_returns
from closebell.market.quotes import QUOTE_KEY
from closebell.merges.quotes import find_superseding_revisions, filter_active
from closebell.merges.year_ends import (
    get_prior_year_end_closes,
    year_ends,
    year_ends_table,
    find_affected_years,
)
from closebell.operators.partitioning import spread
from closebell.schemas import PRICES
from closebell.sources.keyed_table import PERIOD_COLUMN, KeyedTable
from closebell.workspace import materialize_for_join

_DERIVED_COLUMNS = (
    "prev_close",
    "month_accumulated_variation",
    "year_accumulated_variation",
)
_CHANGE_TOLERANCE_POINTS = 1e-6


def revised_prices_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a prices table that tracks each row's latest revision. Withdrawn rows are kept as tombstones."""
    schema = StructType()
    for name in PRICE_COLUMNS:
        schema.add(name, "date" if name == "date" else PRICES[name].dataType)
    schema.add("revision_id", "long").add("withdrawn", "boolean")
    return KeyedTable(spark, folder, schema, QUOTE_KEY, period=F.year("date"))


def refresh_prices(table: KeyedTable, revisions: DataFrame) -> None:
    """Apply valid asset revisions to a `revised_prices_table` and recompute the affected returns in one commit.

    Cumulative returns reset every January, so each ticker is recomputed from the start of the year of its earliest
    change, seeded with its preceding close. Those closes are kept in a small nested table, so no earlier year is read.
    """
    year_end_table = _refresh_year_ends(table)
    unapplied = find_superseding_revisions(table, revisions)
    affected_keys, years = find_affected_years(unapplied, table.periods())
    stored = filter_active(table.lookup(affected_keys, years))
    restated = restate_prices(
        stored,
        get_prior_year_end_closes(year_end_table, unapplied),
        unapplied,
        table.n_tasks(years),
    )
    tombstones = unapplied.filter("withdrawn")
    table.upsert(
        restated.withColumn("withdrawn", F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
    )


def restate_prices(
    stored: DataFrame,
    prior_closes: DataFrame,
    revisions: DataFrame,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply the output of `get_latest_revisions` to stored prices and return the new or changed rows.

    ``stored`` must contain whole years for each ticker, and ``prior_closes`` the ticker's last row before those years.
    If ``stored`` is already partitioned by ticker into ``n_tasks`` partitions by `spread`, it is not shuffled again.
    """
    extra_rows = revisions.withColumn("is_revised", F.lit(True)).unionByName(
        prior_closes, allowMissingColumns=True
    )
    # A revision sorts immediately after the stored row it replaces.
    next_date = F.lead("date").over(
        Window.partitionBy("ticker").orderBy("date", "is_revised")
    )
    merged = (
        stored.withColumn("before", F.struct(*_DERIVED_COLUMNS))
        .unionByName(spread(extra_rows, ["ticker"], n_tasks), allowMissingColumns=True)
        .withColumn("is_replaced", F.col("date").eqNullSafe(next_date))
        .filter("NOT is_replaced AND (is_revised IS NULL OR NOT withdrawn)")
        .drop("is_replaced", "withdrawn")
    )
    return with_returns(merged).filter(
        F.col("is_revised") | (F.col("before") != F.struct(*_DERIVED_COLUMNS))
    )


def preview_restatements(quotes: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the price rows that ``revisions`` would change, with their old and new close and year-to-date return.

    ``revisions`` is the output of `get_latest_revisions`. ``change_kind`` is ``added``, ``removed``, ``corrected``
    if the close or volume differs, or ``knock_on`` if only the year-to-date return does. Unrevised tickers are skipped.
    """
    stored = quotes.select(*QUOTE_KEY, F.struct("close", "volume").alias("old"))
    stored = stored.join(revisions.select("ticker").distinct(), "ticker", "left_semi")
    revised = F.when(F.col("withdrawn").isNull(), F.col("old")).when(
        ~F.col("withdrawn"), F.struct("close", "volume")
    )
    joined = stored.join(revisions, list(QUOTE_KEY), "full").select(
        *QUOTE_KEY, "old", revised.alias("new")
    )
    joined = _with_year_to_date(
        joined.filter("old IS NOT NULL OR new IS NOT NULL"), ["old", "new"]
    )

    old, new, old_pct, new_pct = map(
        F.col, ("old", "new", "old_year_pct", "new_year_pct")
    )
    same_return = old_pct.eqNullSafe(new_pct) | (
        F.abs(old_pct - new_pct) <= _CHANGE_TOLERANCE_POINTS
    )
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "corrected")
        .when(~same_return.eqNullSafe(True), "knock_on")
    )
    return joined.select(
        "ticker",
        "date",
        change_kind.alias("change_kind"),
        old["close"].alias("old_close"),
        new["close"].alias("new_close"),
        old_pct,
        new_pct,
    ).filter(F.col("change_kind").isNotNull())


def _refresh_year_ends(table: KeyedTable) -> KeyedTable:
    """Update the year-end table to the prices table's version, rereading only changed data, and return it."""
    year_end_table = year_ends_table(table.spark, f"{table.folder}/year_ends")
    if table.version() == 0:
        # On the initial load all rows are new, so skip the lookup and reduce them before any shuffle.
        year_end_table.upsert(year_ends(filter_active(table.read())), 0)
    for version in range(year_end_table.next_version(), table.next_version()):
        changed_keys = (
            table.written_in(version)
            .select("ticker", table.period.alias(PERIOD_COLUMN))
            .distinct()
        )
        changed_keys, _ = materialize_for_join(changed_keys)
        recomputed = year_ends(
            filter_active(table.lookup(changed_keys, table.periods(written_in=version)))
        )
        year_end_table.restate(
            year_end_table.lookup(
                changed_keys.withColumnRenamed(PERIOD_COLUMN, "year")
            ),
            recomputed,
            version,
        )
    return year_end_table


def _with_year_to_date(df: DataFrame, struct_columns: Sequence[str]) -> DataFrame:
    """Add ``<name>_year_pct`` for each struct column, computed as in `with_returns` over its non-null rows.

    All columns share one shuffle and one sort, and no join is needed afterwards.
    """
    prior_window = (
        Window.partitionBy("ticker")
        .orderBy("year", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    year_window = Window.partitionBy("ticker", "year").orderBy("date")
    ratios, ytd_returns = {}, {}
    for name in struct_columns:
        previous = F.last(name, ignorenulls=True).over(prior_window)
        ratios[f"{name}_ratio"] = price_ratio(F.col(name)["close"], previous["close"])
        growth = F.product(f"{name}_ratio").over(year_window)
        ytd_returns[f"{name}_year_pct"] = F.when(
            F.isnotnull(f"{name}_ratio"), factor_to_percent(growth)
        )
    return (
        df.withColumn("year", F.year("date"))
        .withColumns(ratios)
        .withColumns(ytd_returns)
    )
