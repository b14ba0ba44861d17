"""Tests for URL rules on hand-written cases and boosted trees on held-out URLs. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from closebell.llm import jobs
from closebell.llm.columns import bounded_sample
from closebell.llm.filters import trees, urls
from tests.llm.corpus import collect_sorted_by_id, prose, table
from tests.support import get_data_dir

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)

    def random_word() -> str:
        return prose(rng, 1).strip(".")

    def random_url(tld: str) -> str:
        return f"https://{random_word()}.{tld}/{'/'.join(random_word() for _ in range(rng.randint(0, 3)))}"

    blocked_url_factories = (
        lambda: f"http://{rng.getrandbits(60):x}.test/{random_word()}",
        lambda: random_url("test")
        + "?"
        + "&".join(f"{random_word()}={rng.random()}" for _ in range(rng.randint(4, 8))),
        lambda: random_url("example") + f"/{random_word()}" * rng.randint(8, 12),
        lambda: random_url("invalid"),
    )
    labels = [rng.random() < 0.4 for _ in range(count)]
    return [
        (
            (
                rng.choice(blocked_url_factories)()
                if blocked
                else random_url(rng.choice(("test", "example")))
            ),
            blocked,
        )
        for blocked in labels
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "HTTP://Blog.Example.COM/en/A#b?c": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://É.net/es/\n://y.com/": ("É.net", "/es/\n://y.com/", "net/es/", "block"),
        "://net/fr/"
        + "x" * 100_000: ("net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
    }
    df = table(spark, enumerate(expected), "page_id long, url string")
    df = df.withColumns({"query": F.lit(1), "host": F.lit(2)})
    classified_rows = collect_sorted_by_id(
        urls.classify_urls(
            df,
            urls.train_url_filter(table(spark, [], LABELLED_URLS_SCHEMA)),
            jobs.URL_RULES,
        ),
        "page_id",
    )
    assert [
        (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    ] == list(expected.values())
    assert classified_rows[0].query == 1


def test_held_out_accuracy(spread_out):
    model = urls.train_url_filter(
        table(
            spread_out,
            [*generate_labelled_urls(1, 1500), (None, True), ("", None)],
            LABELLED_URLS_SCHEMA,
        )
    )
    classified_rows = urls.classify_urls(
        table(spread_out, generate_labelled_urls(2, 500), LABELLED_URLS_SCHEMA), model
    ).collect()
    assert (
        sum(row.blocked == (row.verdict == "block") for row in classified_rows)
        >= 0.98 * 500
    )


def test_url_verdicts_job_blocks_unwanted_hosts_without_matching_rule(spark):
    unmatched_rows = (
        jobs.url_verdicts(spark, get_data_dir("sf0.1")).filter("rule is null").collect()
    )
    expected_blocked = [
        bool(re.search("casino|bets|pills|adult|spam|ads-", row.host))
        for row in unmatched_rows
    ]
    assert any(expected_blocked)
    assert [row.verdict == "block" for row in unmatched_rows] == expected_blocked


def test_probability_sql_matches_gbt_classifier(spark):
    rng = random.Random(3)
    points = [(rng.gauss(0, 1e-5), rng.gauss(0, 1e9)) for _ in range(300)]
    rows = [(x * y + rng.gauss(0, 5e3) > 0, (x, y)) for x, y in points]
    examples = table(
        spark, rows, "label boolean, features struct<x: double, y: double>"
    )
    model = trees.fit_boosted(examples, 1000, n_trees=3, depth=3)

    sample = bounded_sample(
        examples.withColumn("label", F.col("label").cast("double")), 1000
    )
    flattened_df = sample.select(
        "label", "features.*", F.expr(model.probability_sql("features")).alias("ours")
    )
    assembled_df = VectorAssembler(
        inputCols=["x", "y"], outputCol="features"
    ).transform(flattened_df)
    predictions = (
        GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.3, seed=1)
        .fit(assembled_df)
        .transform(assembled_df)
        .collect()
    )
    assert [row.ours for row in predictions] == pytest.approx(
        [row.probability[1] for row in predictions]
    )


def test_bounded_sample_reaches_limit_despite_duplicates(spark):
    distinct_df = spark.range(500)
    duplicated_df = spark.range(200_000).select((F.col("id") % 500).alias("id"))
    sample = bounded_sample(duplicated_df, 100).collect()
    assert len(set(sample)) == 100
    assert sample == bounded_sample(distinct_df, 100).collect()
    assert [bounded_sample(duplicated_df, limit).count() for limit in (0, 1000)] == [
        0,
        500,
    ]


@pytest.mark.parametrize("rare", [True, False])
def test_trees_learn_minority_class_that_uniform_sampling_would_miss(spark, rare):
    is_rare = F.col("id") < 3
    features = trees.as_features({"telling": is_rare, "noise": F.hash("id")})
    examples = spark.range(100_000).select(
        (is_rare == rare).alias("label"), features.alias("features")
    )
    model = trees.fit_boosted(examples, 100, n_trees=2, depth=2)
    assert (
        examples.filter(
            (F.expr(model.probability_sql("features")) > 0.5) != F.col("label")
        ).count()
        == 0
    )


def test_stratified_sample_within_limit_keeps_all_rows_without_shuffle(spark):
    labelled_df = spark.range(90).select(
        (F.col("id") % 3 == 0).cast("double").alias("label"), "id"
    )
    sample = trees._stratified_sample(labelled_df, 100)
    assert "Exchange" not in sample._jdf.queryExecution().executedPlan().toString()
    assert sample.collect() == bounded_sample(labelled_df, 100).collect()
