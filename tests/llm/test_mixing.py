"""Tests for source mixing, using hand-computed targets and a sort-based reference for thresholds."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from closebell.llm import jobs, mixing
from tests.llm.corpus import collect_sorted_by_id, documents, table, split_words
from tests.support import get_data_dir, rows_of

WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {
        "tiny": 10,
        "small": 90,
        "large": 600,
        None: 250,
        "unweighted": 50,
        "empty": 0,
    }
    docs = documents(
        spark, ["word " * size or None for size in sizes.values()], sources=list(sizes)
    )
    sized_df = mixing.with_sizes(
        docs.withColumns({"weight": F.lit("mine"), "target": F.lit("replaced")})
    )
    weights = table(
        spark,
        [("tiny", 1.0), ("small", 1.0), ("large", 1.0), (None, 1.0), ("empty", 1.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mixing.apply_mix(sized_df, mixing.plan_mix(sized_df, weights))
    assert [
        (row.source_size, row.target, row.copies, row.weight)
        for row in collect_sorted_by_id(mixed_df)
    ] == [
        (size, target, copies, "mine")
        for size, target, copies in zip(
            sizes.values(), (30, 270, 350, 350, 0, 0), (3, 3, 1, 1, 0, 0)
        )
    ]
    assert rows_of(mixing.explode_epochs(mixed_df), "doc_id", "epoch") == [
        *[(doc_id, epoch) for doc_id in (0, 1) for epoch in (1, 2, 3)],
        *[(2, 1), (3, 1)],
    ]


def test_thresholds_match_sorted_reference_and_copies_are_monotonic_in_budget(
    spread_out,
):
    rng = random.Random(1)
    rows = [
        (doc_id, "hot" if doc_id % 3 else "cold", "", rng.choice([0, 1, 5, 40, 900]))
        for doc_id in range(9000)
    ]
    docs = table(
        spread_out, rows, "doc_id long, source string, text string, n_tokens long"
    )
    sized_df = mixing.with_sizes(docs, size=F.col("n_tokens"))
    budgets = (0.1, 0.5, 1.7)
    plan = mixing.plan_mix(
        sized_df,
        table(spread_out, [("hot", 1.0), ("cold", 2.0)], WEIGHTS_SCHEMA),
        budgets,
    )
    mixes = [
        sorted(
            mixing.apply_mix(sized_df, plan, budget).collect(), key=lambda row: row.draw
        )
        for budget in budgets
    ]
    for mix in mixes:
        for source in ("hot", "cold"):
            source_rows = [row for row in mix if row.source == source]
            min_error = min(
                abs(total - round(source_rows[0].target))
                for total in accumulate(row.size for row in source_rows * 3)
            )
            assert (
                abs(
                    sum(row.size * row.copies for row in source_rows)
                    - round(source_rows[0].target)
                )
                == min_error
            )
    assert all(
        small.copies <= medium.copies <= large.copies <= 3
        for small, medium, large in zip(*mixes)
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uff5e", "😀", None]
    weights = mixing.cyclic_source_weights(
        documents(spark, ["text"] * 16, sources=sources[::-1]), (1, 2, 3)
    )
    assert dict(weights.collect()) == dict(zip(sources, (1, 2, 3, 1, 2, 3, 1, 2)))


def test_source_mix_job_meets_targets_and_is_deterministic(spark, spread_out):
    source = get_data_dir("sf0.01")
    mixed_df = jobs.source_mix(spark, source)
    assert rows_of(mixed_df) == rows_of(jobs.source_mix(spread_out, source))
    texts = rows_of(jobs.read_table(spark, source, "documents"), "doc_id", "text")
    assert rows_of(mixed_df, "doc_id", "size") == [
        (doc_id, len(split_words(text))) for doc_id, text in texts
    ]
    aggregations = {
        "size": "max",
        "taken": "sum",
        "target": "first",
        "source_size": "first",
    }
    source_stats = mixed_df.toPandas().groupby("source").agg(aggregations)
    assert source_stats.target.sum() == pytest.approx(source_stats.source_size.sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2 + 1
    ).all()
