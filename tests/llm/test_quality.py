"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from closebell.llm import jobs
from closebell.llm.filters import quality, quality_views
from closebell.llm.filters.quality import co_train, score_quality
from tests.llm.corpus import collect_sorted_by_id, documents, prose, table
from tests.support import get_data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = prose(rng, rng.randint(30, 200)).split()
    repeated_words = " ".join(word for word in words[:6] for _ in range(20))
    return rng.choice(["$$$ ".join(words), "!! ".join(words).upper(), repeated_words])


def test_held_out_accuracy_and_calibration(spark):
    docs, labels = (
        jobs.read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs, co_train(docs, labels.where("doc_id % 2 = 0")))
    held_out = scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    keep_rates = held_out.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
    for score_col in ("quality_score", "content_score", "metadata_score"):
        assert abs(held_out[score_col].mean() - held_out.quality.mean()) < 0.02
        assert (
            (held_out[score_col] - held_out.quality) ** 2
        ).mean() < held_out.quality.var() / 2


def test_co_training_propagates_seed_labels_through_both_views(spread_out):
    rng = random.Random(1)
    texts = [
        (
            generate_corrupted_text(rng)
            if doc_id % 4 == 0
            else prose(rng, rng.randint(30, 200))
        )
        for doc_id in range(600)
    ]
    docs = documents(
        spread_out, [*texts, None, " ", prose(rng, 200_000)], sources=("a", "b", None)
    )
    docs = docs.withColumns({"content": F.lit("mine"), "kept": F.lit("replaced")})
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(40)),
        (0, 1),
        (41, None),
        (None, 0),
        (9999, 0),
    ]
    model = co_train(docs, table(spread_out, labels, LABELS_SCHEMA))
    assert min(model.n_taught) > 100
    rows = collect_sorted_by_id(score_quality(docs, model))
    assert [row.kept for row in rows] == [
        *(doc_id % 4 > 0 for doc_id in range(600)),
        False,
        False,
        True,
    ]
    assert (rows[600].quality_score, rows[600].content) == (0.0, "mine")


def test_keeps_documents_when_labels_are_empty_or_all_positive(spark):
    docs = documents(spark, ["some words", "and some more"])
    unlabelled_rows = score_quality(
        docs, co_train(docs, table(spark, [], LABELS_SCHEMA))
    ).collect()
    assert [(row.quality_score, row.kept) for row in unlabelled_rows] == [
        (0.5, True)
    ] * 2
    assert all(
        row.kept
        for row in score_quality(
            docs, co_train(docs, table(spark, [(0, 1)], LABELS_SCHEMA))
        ).collect()
    )


def test_fits_full_sample_without_materializing_float_matrix():
    view = np.random.default_rng(1).integers(
        0, 256, (20_000, quality_views.VIEW_DIMENSIONS[0]), np.uint8
    )
    sample = pa.table({"content": quality_views.to_column(view).cast(pa.binary())})
    labels = 1.0 * (view[:, 0] > 99)
    tracemalloc.start()
    features = quality._feature_matrix(sample, "content")
    classifier = quality._fit_view(features, labels, (features[:0], labels[:0]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * view.nbytes
    assert np.mean((quality._log_odds(view / 255, classifier) > 0) == labels) > 0.99
