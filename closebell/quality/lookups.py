"""Coverage checks and payload profiling for company lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.payloads import key_types
from closebell.workspace import materialize


def find_missing_profiles(listed: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the listed tickers that appear in no lookup response, with their ``n_lookups`` and a ``reason``.

    The reason is ``not_requested``, ``other_symbol`` if a lookup returned a different ticker, or ``failed``.
    """
    # Each lookup refers to two tickers: the requested one and the returned one.
    flagged = lookups.withColumn("named_any", F.isnotnull("ticker"))
    exploded = flagged.select(
        "named_any",
        F.posexplode(F.array("requested_ticker", "ticker")).alias("role", "ticker"),
    )
    is_request = F.col("role") == 0
    lookup_stats = exploded.groupBy("ticker").agg(
        F.count_if(is_request).alias("n_lookups"),
        F.bool_or(~is_request).alias("has_profile"),
        F.when(F.bool_or("named_any"), "other_symbol")
        .otherwise("failed")
        .alias("reason"),
    )
    missing = listed.join(lookup_stats, "ticker", "left").filter(
        ~F.col("has_profile").eqNullSafe(True)
    )
    return missing.drop("has_profile").fillna(
        {"n_lookups": 0, "reason": "not_requested"}
    )


def summarize_payload_keys(profiles_raw: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen dates of each top-level key and JSON type in complete payloads."""
    # Append a null sentinel entry to every object, so the same pass also counts the objects, including empty ones.
    entries = F.array_append(
        key_types(F.col("payload")),
        F.lit(None).cast("struct<key_name:string,json_type:string>"),
    )
    occurrences = profiles_raw.select(
        F.inline(entries), F.col("fetched_at").cast("date").alias("day")
    )
    counts = materialize(
        occurrences.groupBy("key_name", "json_type").agg(
            F.count("*").alias("n_payloads"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    is_total = F.col("key_name").isNull()
    n_objects = counts.filter(is_total).select("n_payloads").scalar()
    share = (F.col("n_payloads") / n_objects).alias("share")
    return counts.filter(~is_total).select(
        "key_name", "json_type", "n_payloads", share, "first_seen", "last_seen"
    )
