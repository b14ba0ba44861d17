"""Instrument lineage across ticker changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.market.listings import get_listed_tickers
from closebell.operators.components import connected_components
from closebell.operators.duplicates import last_per_key
from closebell.operators.joins import skew_join, with_group_aggregates
from closebell.workspace import materialize


def build_instrument_lineage(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``family`` and ``family_size`` of each listed ticker.

    Two tickers are linked if their listings share an ISIN, or if a lookup of one returned the other. A family
    is a connected component of this graph, identified by its smallest ticker. ``profiles`` must contain only
    lookups of listed tickers.
    """
    tickers = get_listed_tickers(listings)
    ticker_isins = listings.select("ticker", "isin").dropna().distinct()
    # Link each ticker to the smallest one with the same ISIN to avoid generating all pairs.
    isin_edges = with_group_aggregates(
        ticker_isins, ["isin"], "ticker", other=F.min("ticker")
    ).select("ticker", "other")
    redirects = profiles.select("ticker", F.col("requested_ticker").alias("other"))
    redirects = materialize(
        redirects.filter(F.col("ticker") != F.col("other")).distinct()
    )
    rename_edges = skew_join(redirects, tickers, "ticker", "other", "left_semi")

    components = connected_components(isin_edges.unionByName(rename_edges)).toDF(
        "ticker", "family"
    )
    families = with_group_aggregates(
        components, ["family"], "ticker", family_size=F.count("*")
    )
    return tickers.join(families, "ticker", "left").select(
        "ticker",
        F.coalesce("family", "ticker").alias("family"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def stitch_histories(closes: DataFrame, lineage: DataFrame) -> DataFrame:
    """Build a continuous price history for each multi-ticker family from `build_instrument_lineage`.

    When several tickers are quoted on the same day, the close comes from the one whose history ends latest, with
    ties going to the greatest ``ticker``. ``is_handover`` flags rows whose ticker differs from the previous row's.
    """
    family_closes = closes.join(lineage.filter(F.col("family_size") > 1), "ticker")
    with_last_date = family_closes.withColumn(
        "last_date", F.max("date").over(Window.partitionBy("ticker"))
    )
    candidates = with_last_date.select("family", "date", "ticker", "close", "last_date")
    daily_closes = last_per_key(
        candidates, ["family", "date"], F.struct("last_date", "ticker")
    ).drop("last_date")
    ticker_changed = F.col("ticker") != F.lag("ticker").over(
        Window.partitionBy("family").orderBy("date")
    )
    return daily_closes.withColumn("is_handover", ticker_changed.eqNullSafe(True))
