"""Tests that the Jaccard similarity join finds exactly the same pairs as a brute-force comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm import jobs
from closebell.llm.similarity import jaccard, jaccard_tasks
from closebell.llm.similarity.segments import PartitionScheme, Segments
from closebell.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import documents, prose, run_corpus_sql, table, split_words
from tests.support import assert_same_rows, get_data_dir, rows_of

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = []
    for words in (split_words((text or "").translate(_LOWER)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    neighbours = [[] for _ in texts]
    for i, j in combinations(range(len(texts)), 2):
        n_common = len(shingle_sets[i] & shingle_sets[j])
        if n_common and n_common >= Fraction(str(threshold)) * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            neighbours[i].append(j)
            neighbours[j].append(i)
    components = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return [
        (node, len(shingle_sets[node]), components[node], len(neighbours[node]))
        for node in range(len(texts))
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
    return " ".join(words)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate dense clusters, chains and isolated pairs above and below any threshold, across many size bands."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "one\ttwo\n",
        "a a a a a a a a",
        "a a a a a",
    ]
    for n_words in (8, 14, 25, 40, 60, 100, 170, 400):
        base = prose(rng, n_words)
        texts += [
            base,
            base.upper(),
            *(
                apply_random_edits(rng, base, rng.randint(1, 1 + n_words // 30))
                for _ in range(3)
            ),
        ]
    cluster_base = prose(rng, 120)
    shared_prefix = prose(rng, 30)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(130)
    ]
    texts += [f"{shared_prefix} {prose(rng, rng.randint(0, 12))}" for _ in range(80)]
    chain_words = prose(rng, 400).split()
    texts += [
        " ".join(chain_words[start : start + 60 + start // 3])
        for start in range(0, 200, 3)
    ]
    texts += [prose(rng, rng.randint(1, 50)) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Replace ``n_edits`` words using a small vocabulary, so that independent copies sometimes share an edit."""
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"new{rng.randrange(20)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


@pytest.fixture
def sets_fetched(monkeypatch) -> Counter:
    """Count the shingle sets sent to verification tiles, by set size."""
    original_verify = jaccard._verify
    counts = Counter()

    def count_and_verify(candidates_df, sets_df, scheme):
        counts.update(
            dict(candidates_df.join(sets_df, "node").groupBy("size").count().collect())
        )
        return original_verify(candidates_df, sets_df, scheme)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    return counts


def test_job_matches_reference_sql(spark):
    source_dir = get_data_dir("sf0.01")
    assert_same_rows(
        jobs.near_duplicate_groups(spark, source_dir),
        run_corpus_sql(source_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_finds_all_similar_pairs_across_blocks(spread_out, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 600)
    texts = generate_near_duplicate_texts()
    groups_df = jaccard.jaccard_groups(
        documents(spread_out, texts), 3, 0.8, count_links=True
    )
    assert rows_of(groups_df) == brute_force_clusters(texts, 3, 0.8)


def test_preclustering_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 2000)
    texts = generate_near_duplicate_texts()
    groups_df = jaccard.jaccard_groups(documents(spark, texts), 4, 0.85, crowd_size=3)
    assert rows_of(groups_df) == [
        row[:3] for row in brute_force_clusters(texts, 4, 0.85)
    ]


def test_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    original_verify = jaccard._verify
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    rng = random.Random(2)
    base = prose(rng, 200)
    long_text = prose(rng, 150_000)
    texts = [
        *(apply_random_edits(rng, base, 2) for _ in range(3000)),
        base,
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    groups_df = jaccard.jaccard_groups(documents(spark, texts))
    assert rows_of(groups_df.groupBy("component_id").count()) == [(0, 3001), (3001, 2)]
    assert candidate_counts[0] < 50


def test_cluster_outliers_are_not_compared_with_every_member(spark, monkeypatch):
    original_verify = jaccard._verify
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    def make_variant(doc_id):
        positions = rng.sample(range(150), doc_id % 9)
        return " ".join(
            f"new{doc_id}" if pos in positions else f"word{pos}" for pos in range(150)
        )

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 5000)
    rng = random.Random(4)
    texts = [make_variant(doc_id) for doc_id in range(360)]
    texts += [f"{text} more" for text in texts[:18]]
    groups_df = jaccard.jaccard_groups(documents(spark, texts))
    assert rows_of(groups_df) == [
        row[:3] for row in brute_force_clusters(texts, 5, 0.8)
    ]
    assert candidate_counts[0] < len(texts)


def test_cluster_member_fetches_scale_with_edits_not_blocks(
    spark, monkeypatch, sets_fetched
):
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 8000)
    rng = random.Random(5)
    base = [f"word{pos}" for pos in range(150)]
    texts = [" ".join(replace_random_words(rng, base, i % 8)) for i in range(800)]
    groups_df = jaccard.jaccard_groups(documents(spark, texts))
    assert rows_of(groups_df) == [
        row[:3] for row in brute_force_clusters(texts, 5, 0.8)
    ]
    assert 0 < sets_fetched.total() < 5 * len(texts)


def test_unclustered_sets_are_matched_without_fetching_entire_cluster(
    spark, monkeypatch, sets_fetched
):
    def assign_partial_hubs(sets_df):
        hub = F.when(
            F.col("size") == 146,
            sets_df.filter("size = 146").agg(F.min("node")).first()[0],
        )
        return sets_df.select("node", "size", hub.otherwise(F.col("node")).alias("hub"))

    monkeypatch.setattr(jaccard, "_hubs", assign_partial_hubs)
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 20_000)
    rng = random.Random(6)
    base = [f"word{pos}" for pos in range(150)]
    cluster = [replace_random_words(rng, base, i % 8) for i in range(400)]
    texts = [
        " ".join(words)
        for words in cluster
        + [[*replace_random_words(rng, words, 2), "more"] for words in cluster[:60]]
    ]
    groups_df = jaccard.jaccard_groups(documents(spark, texts))
    assert rows_of(groups_df) == [
        row[:3] for row in brute_force_clusters(texts, 5, 0.8)
    ]
    assert 0 < sets_fetched[146] < 5 * len(cluster)


def test_overlapping_clusters_preserve_components(spread_out, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SHINGLES", 2000)
    rng = random.Random(7)
    words = [f"word{pos}" for pos in range(250)]
    starts = [*[0, 25, 70, 150] * 70, *range(0, 150, 4)]
    spans = (words[start : start + rng.randint(90, 100)] for start in starts)
    texts = [
        " ".join(replace_random_words(rng, span, rng.randint(0, 6))) for span in spans
    ]
    groups_df = jaccard.jaccard_groups(documents(spread_out, texts), 3, 0.8)
    assert rows_of(groups_df) == [
        row[:3] for row in brute_force_clusters(texts, 3, 0.8)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_cluster_posting_lists_cover_all_similar_pairs(threshold):
    scheme = PartitionScheme(threshold)
    shingle_sets = [
        set(subset)
        for size in range(1, 9)
        for subset in combinations(range(100, 108), size)
    ]
    shingles = np.array([shingle for subset in shingle_sets for shingle in subset])
    sizes = np.array([len(subset) for subset in shingle_sets])
    postings = jaccard_tasks._cluster_posting_lists(
        shingles,
        sizes,
        np.arange(len(shingle_sets)),
        np.arange(100, 105),
        False,
        scheme,
    )
    candidates = {
        pair
        for sides in zip(postings[1].to_pylist(), postings[2].to_pylist())
        for pair in product(*sides)
    }
    for (i, left), (j, right) in product(enumerate(shingle_sets), repeat=2):
        assert (i, j) in candidates or not scheme.links(
            len(left & right), len(left | right)
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_any_probe_allocation_finds_all_similar_pairs(threshold):
    rng = np.random.default_rng(1)
    scheme = PartitionScheme(threshold)
    for n_common in [*range(1, 120), 1000]:
        n_differing = int(n_common / scheme.threshold) - n_common
        universe = rng.integers(0, 2**64, n_common + n_differing, np.uint64)
        n_left_only = rng.integers(0, n_differing + 1)
        left, right = (
            Segments(scheme, members, np.array([0, len(members)]))
            for members in (universe[: n_left_only + n_common], universe[n_left_only:])
        )
        exact, near = left.allocate(*rng.random((2, len(left.signatures))))
        deletion_signatures, segment_indices = left.deletions()
        segment_probes = np.concatenate(
            [left.signatures[exact], deletion_signatures[near[segment_indices]]]
        )
        has_deletion_match = np.isin(left.signatures[near], right.deletions()[0]).any()
        assert np.isin(segment_probes, right.signatures).any() or has_deletion_match


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = random.Random(3)
    first, second, third, fourth = (prose(rng, 80) for _ in range(4))
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (5, fourth),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    duplicate_rows = [(1, first), (2, first + " more"), (None, third), (None, fourth)]
    docs = table(
        spark, duplicate_rows + expected_rows, "doc_id long, text string"
    ).withColumns({"row": F.lit(1), "row_key": F.lit(2)})
    actual_rows = jaccard.drop_near_duplicates(docs).collect()
    assert Counter(map(tuple, actual_rows)) == Counter(
        (*row, 1, 2) for row in expected_rows
    )
