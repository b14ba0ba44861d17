"""Tests that impact-ordered top-k search matches brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm import jobs
from closebell.llm.similarity import top_k
from closebell.llm.statements import NEAREST_VECTORS_SQL
from tests.llm.corpus import run_corpus_sql, table
from tests.support import assert_same_rows, get_data_dir, rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return sorted(results)


def test_nearest_vectors_job_matches_reference_sql(spark):
    source = get_data_dir("sf0.1")
    assert_same_rows(
        jobs.nearest_vectors(spark, source), run_corpus_sql(source, NEAREST_VECTORS_SQL)
    )


@pytest.mark.parametrize("scales", [(1,), (40,), (0, 0, 0, 1, 3, 500), (1, 10**8)])
def test_matches_brute_force_across_shards_and_blocks_with_duplicate_vectors(
    spread_out, scales
):
    rng = random.Random(1)
    vectors = [
        [rng.randint(-scale, scale) for scale in rng.choices(scales, k=12)]
        for _ in range(900)
    ]
    rows = [
        (vec_id, vectors[0 if vec_id % 3 == 0 else vec_id]) for vec_id in range(900)
    ]
    df = table(spread_out, rows, VECTORS_SCHEMA)
    index = top_k.build_index(df, shard_cells=4000)
    assert index.n_shards == 3
    result_df = top_k.search(index, df.filter("vec_id % 20 = 0"), k=7, block_rows=16)
    assert rows_of(result_df) == brute_force_top_k(rows, rows[::20], 7)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, -1.0, 9.0]),
        (3, [0.0, -1.0, 9.0]),
        (-20, [0.0, 0.0]),
    ]
    invalid_rows = [
        (20, None),
        (40, [1.0, None]),
        (5, [float("nan")]),
        (6, [float("-inf")]),
        (7, [1e30]),
        (None, [1.0]),
    ]
    df = table(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    ).withColumn("score", F.lit("mine"))
    df = df.withColumn("vector", top_k.quantize_vector(F.col("embedding"), 64))
    result_df = top_k.search(top_k.build_index(df), df.filter("vec_id % 20 = 0"), k=20)
    assert rows_of(result_df) == [
        *[
            (-20, rank, vec_id, 0)
            for rank, vec_id in enumerate([0, 1, 2, 3, 3], start=1)
        ],
        *[(0, 1, 1, 2048), (0, 2, 3, 64), (0, 3, 3, 64), (0, 4, -20, 0), (0, 5, 2, 0)],
    ]


def test_returns_no_rows_for_empty_input_or_no_candidates(spark):
    for rows in ([], [(0, [1, 2])], [(0, [])]):
        df = table(spark, rows, VECTORS_SCHEMA)
        assert top_k.search(top_k.build_index(df), df, k=3).count() == 0


def test_score_bounds_terminate_scan_early(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-15, 16, (2000, 16))
    vectors[:10, 0] = 200
    index = top_k.build_index(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), n_impacts=40
    )
    shard = top_k._Shard(index.shards.toArrow())
    shard.tiers[-1] = None
    ((_, candidates),) = shard.possible_members(
        vectors[:1], np.zeros((1, 2000), bool), k=5
    )
    assert set(candidates) <= set(range(10))
