"""Company profiles parsed from the provider's responses to ticker lookups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.payloads import string_or_null, parse_json_fields
from closebell.functions.reuse import evaluate_once
from closebell.functions.text import token_to_null
from closebell.operators.duplicates import last_per_key
from closebell.operators.joins import asof_join
from closebell.operators.ordering import collapse_versions

COMPANY_FIELDS = ("city", "state", "industry", "sector")

# Maps each profile column to its top-level payload key.
_PAYLOAD_KEYS = {
    "city": "city",
    "state": "state",
    "country": "country",
    "industry": "industry",
    "sector": "sector",
    "ticker": "symbol",
}


def parse_lookups(
    profiles_raw: DataFrame, verbatim: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each lookup into profile columns and an ``answered`` flag. Only failed lookups keep their payload.

    ``answered`` is true if the payload is a single complete JSON object. ``ticker`` is the symbol in the response,
    which differs from ``requested_ticker`` for a renamed instrument. Null tokens become null. ``verbatim`` maps
    extra columns to payload keys; their string values are kept unchanged and other values become null.
    """
    verbatim = verbatim or {}
    parsed = parse_json_fields(
        F.col("payload"), [*_PAYLOAD_KEYS.values(), *verbatim.values()]
    )
    responses = profiles_raw.withColumn("answer", evaluate_once(parsed))
    fields = {
        name: token_to_null(f"answer.{key}") for name, key in _PAYLOAD_KEYS.items()
    }
    extra_fields = {
        name: string_or_null(F.col("payload"), key, F.col("answer")[key])
        for name, key in verbatim.items()
    }
    status_fields = {
        "answered": F.isnotnull("answer"),
        "payload": F.when(F.isnull("answer"), F.col("payload")),
    }
    return (
        responses.withColumns({**fields, **extra_fields})
        .withColumns(status_fields)
        .drop("answer")
    )


def filter_successful_lookups(lookups: DataFrame) -> DataFrame:
    """Return one profile per successful lookup, including duplicates."""
    return lookups.filter("answered").drop("answered", "payload")


def failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the failed lookups with their payload and failure ``reason``."""
    reason = F.when(F.col("payload").isNull(), "no_answer").otherwise(
        "not_a_json_object"
    )
    failed = lookups.filter(~F.col("answered"))
    return failed.select(
        "src_seq", "requested_ticker", "fetched_at", "payload", reason.alias("reason")
    )


def recency_order() -> Column:
    """Return the sort key for profile recency: fetch time, then arrival order."""
    return F.struct("fetched_at", "src_seq")


def build_profile_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's city, state, industry and sector, without overlaps or gaps.

    A version starts whenever any of these fields differs from the previous lookup, even if it reverts to an earlier
    value. For lookups with the same timestamp, only the last to arrive is used.
    """
    snapshots = profiles.filter(F.col("ticker").isNotNull()).select(
        "ticker", "fetched_at", "src_seq", *COMPANY_FIELDS
    )
    deduplicated = last_per_key(snapshots, ["ticker", "fetched_at"], "src_seq")
    versions = collapse_versions(deduplicated, "ticker", "fetched_at", COMPANY_FIELDS)
    return versions.withColumnRenamed("n_observations", "n_lookups")


def with_sector_as_of(quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``sector``, ``industry`` and ``profile_seq`` as of each daily quote's date.

    Values come from the latest lookup with a non-null sector fetched on or before that date. Lookups are first
    deduplicated by ticker and day, so frequently requested tickers don't skew the join.
    """
    sector_profiles = profiles.filter(
        F.col("ticker").isNotNull() & F.col("sector").isNotNull()
    ).select(
        "ticker",
        F.col("fetched_at").cast("date").alias("date"),
        "sector",
        "industry",
        "fetched_at",
        "src_seq",
    )
    daily = last_per_key(sector_profiles, ["ticker", "date"], recency_order())
    return asof_join(
        quotes,
        daily.drop("fetched_at").withColumnRenamed("src_seq", "profile_seq"),
        "ticker",
        "date",
    )
