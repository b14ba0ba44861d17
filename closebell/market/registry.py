"""The instrument registry: listings enriched with company profile data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.market.listings import LISTING_FIELDS
from closebell.market.profiles import COMPANY_FIELDS
from closebell.operators.duplicates import first_per_key
from closebell.operators.joins import skew_join
from closebell.workspace import materialize


def build_registry(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one row per ticker from its first listing and the location, industry and sector of its first profile.

    The country always comes from the listing. Listings with a null ticker collapse into one row, which matches
    no profile and is caught by registry validation.
    """
    companies = first_per_key(
        profiles.select("src_seq", "ticker", *COMPANY_FIELDS), ["ticker"]
    ).drop("src_seq")
    instruments = first_per_key(listings, ["ticker"])
    return instruments.join(companies, "ticker", "left").select(
        *LISTING_FIELDS, *COMPANY_FIELDS
    )


def enrich_listings(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join each ticker's first listing to all of its profiles.

    The skew is on the right side of the left join, where Spark cannot split partitions, so matched and unmatched
    listings are computed separately.
    """
    first_listings = first_per_key(listings, ["ticker"]).drop("src_seq")
    company_profiles = profiles.select(
        "ticker", *COMPANY_FIELDS, F.col("src_seq").alias("profile_seq")
    )
    company_profiles = materialize(company_profiles.filter(F.col("ticker").isNotNull()))
    matched = skew_join(company_profiles, first_listings, "ticker", "profile_seq")
    unmatched = first_listings.join(
        company_profiles.select("ticker").distinct(), "ticker", "left_anti"
    )
    enriched = matched.unionByName(unmatched, allowMissingColumns=True)
    return enriched.select(*LISTING_FIELDS, *COMPANY_FIELDS, "profile_seq")


def with_company_fields(df: DataFrame, registry: DataFrame, *fields: str) -> DataFrame:
    """Add registry ``fields`` to rows that are unique per ticker and day."""
    return df.join(registry.select("ticker", *fields), "ticker", "left")
