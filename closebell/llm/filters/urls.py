"""Allow or block URLs by explicit rules, falling back to gradient-boosted trees on lexical features.

The features are lengths, depth, digit ratio, entropy and parameter counts, plus the frequency and block rate of the
host and file suffixes among labelled URLs. Everything runs in Spark SQL.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.columns import pack_columns, text_of, unpack_columns
from closebell.llm.filters.trees import TreeModel, as_features, fit_boosted
from closebell.operators.joins import skew_join
from closebell.workspace import materialize_as_table

# Words in host names that mark gambling, pill, adult, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino",
    "bet",
    "bets",
    "betting",
    "poker",
    "slots",
    "jackpot",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "escort",
    "spam",
    "warez",
    "phish",
    "malware",
    "ads",
    "adserver",
    "tracker",
)

_SUFFIXES = ("host_suffix", "file_suffix")

# Pseudo-count that smooths each suffix's block rate towards the overall rate, so rare suffixes have little influence.
_SMOOTHING = 50


class Rule(NamedTuple):
    """``allow`` or ``block`` the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees, one statistics table per suffix type, and the default block rate for unseen suffixes."""

    trees: TreeModel
    suffix_tables: dict[str, DataFrame]
    block_rate: float


def label_by_host_words(
    urls: DataFrame, url: str = "url", words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: ``blocked`` is true if a whole word of the host is in ``words``."""
    host_words = F.split(_extract_host(text_of(url)), "[^a-z]+")
    blocked = F.arrays_overlap(host_words, F.lit(list(words)).cast("array<string>"))
    return urls.select(F.col(url).alias("url"), blocked.alias("blocked"))


def train_url_filter(
    labelled: DataFrame, max_urls: int = 20_000, n_trees: int = 12, depth: int = 4
) -> UrlModel:
    """Train a URL model on rows with a ``url`` and a boolean ``blocked`` label. Null labels are ignored.

    Suffix statistics use all labelled rows, and the trees are fitted on at most ``max_urls``.
    """
    examples = labelled.filter(F.isnotnull("blocked"))
    parsed = _parse_urls(
        examples.select(text_of("url").alias("url"), F.col("blocked").alias("label"))
    )
    block_rate = examples.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    smoothed_rate = (F.count_if("label") + _SMOOTHING * block_rate) / (
        F.count("*") + _SMOOTHING
    )
    suffix_tables = {
        suffix: materialize_as_table(
            parsed.groupBy(suffix).agg(
                F.count("*").alias(f"{suffix}_count"),
                smoothed_rate.alias(f"{suffix}_rate"),
            )
        )
        for suffix in _SUFFIXES
    }
    trees = fit_boosted(
        _with_features(parsed, suffix_tables, block_rate), max_urls, n_trees, depth
    )
    return UrlModel(trees, suffix_tables, block_rate)


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict``, and the model's ``block_score``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path continues
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule determines the
    verdict, with ties going to the first. If no rule matches, a score above ``threshold`` blocks the URL.

    Args:
        rules: Overrides for the model. Keep the list short, as it is inlined into the query plan.
    """
    featurized = _with_features(
        _parse_urls(pack_columns(df, url=text_of(url))),
        model.suffix_tables,
        model.block_rate,
    )
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("label"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<label: string, verdict: string>")
    )
    scored = featurized.withColumns(
        {"rule": rule, "score": F.expr(model.trees.probability_sql("features"))}
    )
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return unpack_columns(
        scored,
        host=host,
        path=path,
        rule=F.col("rule.label"),
        verdict=F.nvl(F.col("rule.verdict"), model_verdict),
        block_score=F.col("score"),
    )


def _extract_host(url: Column) -> Column:
    return F.translate(
        F.regexp_extract(url, r"://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    parts = {
        "host": _extract_host(F.col("url")),
        "path": F.regexp_extract("url", r"://[^/?#]*([^?#]*)", 1),
        "query": F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1),
    }
    suffixes = {
        "host_suffix": F.substring_index("host", ".", -1),
        "file_suffix": F.lower(F.regexp_extract("path", r"\.(\w{1,8})$", 1)),
    }
    return df.withColumns(parts).withColumns(suffixes)


def _with_features(
    parsed: DataFrame, suffix_tables: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    def count_matches(part: str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    def match_ratio(part: str, pattern: str) -> Column:
        return count_matches(part, pattern) / F.greatest(F.length(part), F.lit(1))

    features = {
        **{
            f"{part}_length": F.length(part)
            for part in ("url", "host", "path", "query")
        },
        **{
            f"{part}_digit_ratio": match_ratio(part, "[0-9]")
            for part in ("url", "host")
        },
        **{f"{part}_entropy": _entropy(F.col(part)) for part in ("url", "host")},
        "path_depth": count_matches("path", "[^/]+"),
        "host_depth": count_matches("host", r"[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "host_vowel_ratio": match_ratio("host", "[aeiou]"),
        "n_parameters": count_matches("query", "[^&;]+"),
        "n_escapes": count_matches("url", "[%@]"),
    }
    for suffix, table in suffix_tables.items():
        parsed = skew_join(parsed, table, suffix, spread_by="url", how="left")
        features[f"{suffix}_count"] = F.nvl(F.col(f"{suffix}_count"), F.lit(0))
        features[f"{suffix}_rate"] = F.nvl(F.col(f"{suffix}_rate"), F.lit(block_rate))
    return parsed.withColumn("features", as_features(features))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits per character."""
    length = F.length(text)
    probabilities = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda char: 1 - F.length(F.replace(text, char)) / length,
    )
    return F.when(length == 0, 0.0).otherwise(
        F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
    )
