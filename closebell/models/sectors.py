"""Predict a company's sector from its business summary with multinomial naive Bayes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.reuse import evaluate_once
from closebell.functions.text import words
from closebell.operators.duplicates import first_per_key
from closebell.operators.joins import join_group_aggregates, salt_bitmask
from closebell.workspace import materialize, materialize_with_metrics

_SMOOTHING = 1.0

# Sentinel token for the document length; real words are never empty. Joining on it pairs each company with every sector.
_DOC_LENGTH_TOKEN = ""

# Log-likelihoods are summed as integer multiples of this unit, so summation order cannot change a prediction.
_LOG_LIKELIHOOD_UNIT = 1e-6


def get_company_summaries(profiles: DataFrame, listed_tickers: DataFrame) -> DataFrame:
    """Return ``ticker``, ``known_sector`` and ``summary`` for listed tickers whose first profile has a summary."""
    first_profiles = first_per_key(
        profiles.select("src_seq", "ticker", "sector", "summary"), ["ticker"]
    )
    with_summary = first_profiles.filter(F.col("summary") != "").join(
        listed_tickers, "ticker", "left_semi"
    )
    return with_summary.select(
        "ticker", F.col("sector").alias("known_sector"), "summary"
    )


def predict_sectors(companies: DataFrame) -> DataFrame:
    """Return a ``predicted_sector`` for each company, trained on the summaries of all other labelled companies.

    A company's own term counts are subtracted from its sector's before scoring. This gives leave-one-out
    predictions in a single pass, so accuracy on labelled rows is an out-of-sample estimate.
    The prediction is null if no other company is labelled.
    """
    term_counts = materialize(_count_terms(companies))
    vocabulary, metrics = materialize_with_metrics(
        _build_vocabulary(term_counts), n_words=F.count("*")
    )
    joined = join_group_aggregates(term_counts, vocabulary, ["word"], "ticker")
    by_sector = joined.select(*term_counts.columns, F.inline_outer("sectors"))

    is_own_sector = F.col("sector").eqNullSafe(F.col("known_sector")).cast("long")
    other_term_count = F.col("n_uses") - is_own_sector * F.col("n")
    other_company_count = F.col("n_companies") - is_own_sector
    is_length_token = F.col("word") == _DOC_LENGTH_TOKEN
    # Start by scoring every word as unseen in the sector; the per-word terms then correct for observed counts.
    unseen_log_likelihood = -F.col("n") * F.log(
        other_term_count / _SMOOTHING + metrics["n_words"]
    )
    log_score = F.when(
        is_length_token, F.log1p(other_company_count) + unseen_log_likelihood
    ).otherwise(F.col("n") * F.log1p(other_term_count / _SMOOTHING))
    scores = by_sector.groupBy("ticker", "known_sector", "sector").agg(
        F.bool_or(is_length_token & (other_company_count == 0)).alias(
            "known_from_itself_only"
        ),
        F.sum(_to_fixed_point(log_score)).alias("evidence"),
    )
    is_candidate = F.col("sector").isNotNull() & ~F.col("known_from_itself_only")
    best_sector = F.min_by(
        "sector", F.when(is_candidate, F.struct(-F.col("evidence"), "sector"))
    )
    return scores.groupBy("ticker", "known_sector").agg(
        best_sector.alias("predicted_sector")
    )


def _count_terms(companies: DataFrame) -> DataFrame:
    """Return the term frequency ``n`` per company and word, plus a sentinel row with each document's length."""
    tokenized = companies.withColumn(
        "words", evaluate_once(words(F.col("summary")))
    ).withColumn("length", F.size("words"))
    tokens = tokenized.withColumn(
        "word", F.explode(F.array_append("words", _DOC_LENGTH_TOKEN))
    )
    n = F.when(F.col("word") == _DOC_LENGTH_TOKEN, F.col("length")).otherwise(1)
    return tokens.groupBy("ticker", "known_sector", "word").agg(F.sum(n).alias("n"))


def _build_vocabulary(term_counts: DataFrame) -> DataFrame:
    """Return one row per word, with its per-sector counts in ``sectors``."""
    sector_counts = term_counts.groupBy(
        "word", F.col("known_sector").alias("sector")
    ).agg(
        F.sum("n").alias("n_uses"),
        F.count("*").alias("n_companies"),
        salt_bitmask("ticker"),
    )
    labelled_counts = F.when(
        F.col("sector").isNotNull(), F.struct("sector", "n_uses", "n_companies")
    )
    return sector_counts.groupBy("word").agg(
        F.collect_list(labelled_counts).alias("sectors"),
        F.bit_or("salts").alias("salts"),
    )


def _to_fixed_point(log_score: Column) -> Column:
    return F.floor(log_score / _LOG_LIKELIHOOD_UNIT)
