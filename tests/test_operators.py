"""Test the generic operators against brute-force results on skewed, multi-partition data."""

import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebell.operators.components import connected_components
from closebell.operators.duplicates import (
    first_per_key,
    last_per_key,
    find_duplicate_rows,
    summarize_duplicates,
)
from closebell.operators.joins import asof_join, skew_join, with_group_aggregates
from closebell.operators.ordering import collapse_versions, with_position
from closebell.operators.rolling import with_rolling_moments, with_trailing_range
from closebell.operators.tiles import group_into_tiles
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def copies(spread_out):
    rows = [
        (5, "a", "late"),
        (2, "a", None),
        (3, None, "x"),
        (4, None, "x"),
        (1, "b", "only"),
    ]
    return spread_out.createDataFrame(rows, "src_seq long, key string, value string")


@pytest.fixture
def skewed(spread_out):
    return spread_out.range(6000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_deduplication_keeps_whole_rows_with_nulls(copies):
    assert rows_of(first_per_key(copies, ["key"])) == [
        (1, "b", "only"),
        (2, "a", None),
        (3, None, "x"),
    ]
    assert rows_of(last_per_key(copies, ["key"], "src_seq")) == [
        (1, "b", "only"),
        (4, None, "x"),
        (5, "a", "late"),
    ]


def test_duplicate_reports_treat_null_keys_as_equal(copies):
    duplicates = rows_of(
        find_duplicate_rows(copies, ["key"]), "src_seq", "n_copies", "kept"
    )
    assert duplicates == [(2, 2, True), (3, 2, True), (4, 2, False), (5, 2, False)]
    assert rows_of(summarize_duplicates(copies, ["key"])) == [(5, 3, 2, 1, 2, True)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spread_out, skewed, how):
    lookup = spread_out.range(0, 6000, 20).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    joined = skew_join(skewed, lookup, "key", "id", how)
    assert_same_rows(joined, skewed.join(lookup, "key", how).select(*joined.columns))


def test_hot_key_is_distributed_across_partitions(spread_out, skewed):
    assert (
        largest_partition_share(
            skew_join(skewed, spread_out.range(6000).toDF("key"), "key", "id")
        )
        < 0.5
    )
    with_counts = with_group_aggregates(skewed, ["key"], "id", n=F.count("*"))
    assert largest_partition_share(with_counts) < 0.5
    assert rows_of(with_counts.groupBy("n").count()) == [(1, 599), (5401, 5401)]


@pytest.mark.parametrize(
    ("forward", "expected"),
    [(False, [None, "two", "two", None]), (True, ["two", "two", None, None])],
)
def test_asof_join_matches_nearest_row_including_null_values(spark, forward, expected):
    left = spark.createDataFrame(
        [("a", time) for time in (1, 2, 3, 5)], "key string, time int"
    )
    right_rows = [("a", 2, "two"), ("a", 4, None), ("b", 0, "other")]
    right = spark.createDataFrame(right_rows, "key string, time int, value string")
    assert [
        value for _, _, value in rows_of(asof_join(left, right, "key", "time", forward))
    ] == expected


def test_positions_are_consecutive_across_partitions(spread_out):
    rng = Random(0)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([0, 0, rng.randrange(99)]), name)
        for name in range(500)
    ]
    df = spread_out.createDataFrame(rows, "period int, level int, name int")
    assert rows_of(with_position(df, ["name"]), "name", "position") == [
        (name, name + 1) for name in range(500)
    ]

    periods = [
        list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])
    ]
    expected = [
        (*row, position, len(group))
        for group in periods
        for position, row in enumerate(group, start=1)
    ]
    assert (
        rows_of(with_position(df, ["level", "name"], per_period="period")) == expected
    )


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.9])
def test_collapse_versions_merges_runs_across_partitions(spread_out, change_rate):
    rng, value, rows = Random(0), None, []
    for time in range(400):
        value = rng.choice([None, "x", "y"]) if rng.random() < change_rate else value
        rows.append(("hot", time, value))
    runs = [
        (value, [row[1] for row in run])
        for value, run in groupby(rows, key=lambda row: row[2])
    ]
    expected = [
        (
            "hot",
            version,
            value,
            times[0],
            None if version == len(runs) else times[-1] + 1,
            len(times),
        )
        for version, (value, times) in enumerate(runs, start=1)
    ]
    df = spread_out.createDataFrame(
        [*rows, ("lone", 7, None)], "key string, time int, value string"
    )
    assert rows_of(collapse_versions(df, "key", "time", ["value"])) == [
        *expected,
        ("lone", 1, None, 7, None, 1),
    ]


def test_connected_components_of_long_chain_star_and_cycle(spread_out):
    chain = Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1100))]
    edges += [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
        (3001, None),
    ]
    actual = dict(
        connected_components(
            spread_out.createDataFrame(edges, "a int, b int")
        ).collect()
    )
    assert actual == {
        node: node // 1000 * 1000
        for node in [*chain, *range(1000, 1100), 1999, 2000, 2001, 2002]
    }


@pytest.mark.parametrize("spans", [(21, 63), (20, 50), (2, 7)])
def test_rolling_moments_stay_accurate_after_outlier_leaves_window(spark, spans):
    rng = Random(0)
    values = [rng.gauss(0, 1) for _ in range(70)] + [1e9] + [0.1] * 70
    df = spark.createDataFrame(list(enumerate(values)), "time int, value double")
    rows = sorted(
        with_rolling_moments(df, "value", Window.orderBy("time"), spans).collect()
    )
    for span in spans:
        windows = [values[end - span : end] for end in range(span, len(values) + 1)]
        for name, stat_fn in (
            ("mean", statistics.mean),
            ("variance", statistics.variance),
        ):
            expected = [None] * (span - 1) + [
                pytest.approx(stat_fn(window), rel=1e-9, abs=1e-25)
                for window in windows
            ]
            assert [row[f"{name}_{span}"] for row in rows] == expected


@pytest.mark.parametrize("n_days", [1, 7, 365])
def test_trailing_range_covers_exactly_the_preceding_n_days(spark, n_days):
    rng = Random(0)
    offsets = sorted(rng.sample(range(900), 400))
    rows = [
        ("a", date(1969, 1, 1) + timedelta(offset), rng.random()) for offset in offsets
    ]
    expected = []
    for key, day, value in rows:
        window = [
            other_value
            for _, other_day, other_value in rows
            if 1 <= (day - other_day).days <= n_days
        ]
        expected.append(
            (key, day, value, min(window, default=None), max(window, default=None))
        )
    df = spark.createDataFrame(rows, "key string, day date, value double")
    assert rows_of(with_trailing_range(df, "value", "key", "day", n_days)) == expected


@pytest.mark.parametrize("block_size", [1, 10])
def test_tiles_have_bounded_size_and_cover_each_pair_once(spread_out, block_size):
    members = spread_out.createDataFrame(
        [(name < 90, name) for name in range(100)], "group boolean, name int"
    )
    tiles = group_into_tiles(members, ["group"], "name", block_size)
    counts = Counter()
    for tile in tiles.agg(
        F.collect_list(F.struct("name", "on_left", "on_right")).alias("rows")
    ).collect():
        assert len(tile.rows) <= 40
        pairs = combinations(sorted(tile.rows), 2)
        counts.update(
            (a.name, b.name)
            for a, b in pairs
            if (a.on_left and b.on_right) or (a.on_right and b.on_left)
        )
    assert counts == Counter(
        [*combinations(range(90), 2), *combinations(range(90, 100), 2)]
    )
