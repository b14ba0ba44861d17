"""A co-trained quality classifier for a corpus in which only a few documents are labelled.

One logistic classifier uses content features and another uses metadata features (see `quality_views`). In each round,
Spark scores all unlabelled documents with both, and each classifier's confident predictions become pseudo-labels for
the other. Finally, both are calibrated on out-of-fold scores, and their log-odds are combined.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.columns import bounded_sample, text_of, with_arrow_columns
from closebell.llm.filters import quality_views
from closebell.workspace import materialize_as_table

_VIEWS = ("content", "metadata")

_N_FOLDS = 3
_RIDGE = 0.05
_CALIBRATION_RIDGE = 2.0
_PSEUDO_LABEL_WEIGHT = 0.25
_LOSS_TOLERANCE = 1e-3
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression coefficients, with the intercept last in each array.

    Attributes:
        classifiers, calibrations: Each view's coefficients, and the linear map from its score to calibrated log-odds.
        blend: The coefficients that combine the two calibrated log-odds.
        n_taught: The number of pseudo-labels each view received from the other in the last round.
    """

    categories: tuple[str, ...]
    classifiers: list[np.ndarray]
    calibrations: list[np.ndarray]
    blend: np.ndarray
    n_taught: list[int]

    def probabilities(self, views: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the combined probability of good quality, followed by the probability from each view."""
        logits = [
            _log_odds(_log_odds(view / 255, classifier)[:, None], calibration)
            for view, classifier, calibration in zip(
                views, self.classifiers, self.calibrations
            )
        ]
        return [
            _sigmoid(x)
            for x in (_log_odds(np.column_stack(logits), self.blend), *logits)
        ]


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    categories: Sequence[str] = ("source", "lang"),
    n_exchanges: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
    growth: int = 1_000,
) -> QualityModel:
    """Train a quality model from ``labels``, which mark some keys of ``docs`` as good (1) or poor (0).

    Null labels are ignored, and a key with conflicting labels counts as poor. With no labels, every document scores 0.5.

    Args:
        categories: Categorical columns describing a document's origin. Null is treated as its own category.
        confidence: Minimum confidence for a pseudo-label. It is dropped if the receiving view reaches this
            threshold for the opposite class.
        max_labelled: Maximum number of labelled documents used to fit the classifiers.
        growth: Increase in each view's pseudo-label quota per round, split by the class proportions of the labels.
    """

    def encode(texts: pa.Array, category_hashes: pa.Array) -> list:
        content, metadata, has_words = quality_views.extract_views(
            texts, category_hashes
        )
        return [
            quality_views.to_column(content),
            quality_views.to_column(metadata),
            has_words,
        ]

    keyed = docs.select(F.col(key).alias("key"), *_input_columns(text, categories))
    encoded = with_arrow_columns(
        keyed,
        encode,
        "content binary, metadata binary, has_words boolean",
        keyed.text,
        keyed.hashed,
    )
    labels_by_key = labels.groupBy(F.col(key).alias("key")).agg(
        F.min(F.col(label).cast("int") > 0).alias("is_good")
    )
    pool = materialize_as_table(
        encoded.filter("has_words")
        .join(labels_by_key, "key", "left")
        .select(*_VIEWS, "is_good")
    )

    sample = bounded_sample(pool.filter(F.isnotnull("is_good")), max_labelled).toArrow()
    targets = _targets(sample)
    view_features = [_feature_matrix(sample, view) for view in _VIEWS]
    pseudo_labelled = [(features[:0], targets[:0]) for features in view_features]
    classifiers = [
        _fit_view(features, targets, examples)
        for features, examples in zip(view_features, pseudo_labelled)
    ]
    unlabelled = pool.filter(F.isnull("is_good"))
    if 0 < targets.sum() < len(targets):
        for round_number in range(1, n_exchanges + 1):
            pseudo_labelled = _pseudo_labels(
                unlabelled,
                classifiers,
                confidence,
                round_number * growth,
                targets.mean(),
            )
            classifiers = [
                _fit_view(*args)
                for args in zip(
                    view_features, [targets] * 2, pseudo_labelled, classifiers
                )
            ]

    oof_scores = [
        _out_of_fold_scores(*args)
        for args in zip(view_features, [targets] * 2, pseudo_labelled, classifiers)
    ]
    calibrations = [
        _fit_logistic_regression(
            scores[:, None], targets, _CALIBRATION_RIDGE, np.array([1.0, 0.0])
        )
        for scores in oof_scores
    ]
    calibrated = np.column_stack(
        [
            _log_odds(scores[:, None], calibration)
            for scores, calibration in zip(oof_scores, calibrations)
        ]
    )
    blend = _fit_logistic_regression(
        calibrated, targets, _CALIBRATION_RIDGE, np.array([0.75, 0.25, 0.0])
    )
    return QualityModel(
        tuple(categories),
        classifiers,
        calibrations,
        blend,
        [len(pseudo_targets) for _, pseudo_targets in pseudo_labelled],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, ``content_score``, ``metadata_score`` and ``kept`` (``quality_score >= threshold``).

    A text that is null or has no words scores 0. Scoring requires no shuffle.
    """

    def score_batch(texts: pa.Array, category_hashes: pa.Array) -> list:
        *views, has_words = quality_views.extract_views(texts, category_hashes)
        scores = [
            probabilities * has_words for probabilities in model.probabilities(views)
        ]
        return [*scores, scores[0] >= threshold]

    schema = "quality_score double, content_score double, metadata_score double, kept boolean"
    return with_arrow_columns(
        docs, score_batch, schema, *_input_columns(text, model.categories)
    )


def _input_columns(text: str, categories: Sequence[str]) -> list[Column]:
    category_hashes = F.array(
        *(F.xxhash64(F.lit(name), name) for name in categories)
    ).cast("array<long>")
    return [text_of(text).alias("text"), category_hashes.alias("hashed")]


def _pseudo_labels(
    unlabelled: DataFrame,
    classifiers: list[np.ndarray],
    confidence: float,
    quota: int,
    positive_rate: float,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sample features and pseudo-labels for each view from all documents the other view classifies confidently."""

    def score_batch(*columns: pa.Array) -> list:
        views = map(quality_views.from_column, columns, quality_views.VIEW_DIMENSIONS)
        return [
            _sigmoid(_log_odds(view / 255, classifier))
            for view, classifier in zip(views, classifiers)
        ]

    def build_example(student: str, teacher: str) -> Column:
        teacher_score = F.col(f"by_{teacher}")
        student_score = F.col(f"by_{student}")
        positive_case = F.when(
            (teacher_score >= confidence) & (student_score > 1 - confidence), True
        )
        pseudo_label = positive_case.when(
            (teacher_score <= 1 - confidence) & (student_score < confidence), False
        )
        return F.struct(
            F.lit(student).alias("pupil"),
            F.col(student).alias("view"),
            pseudo_label.alias("is_good"),
        )

    scored = with_arrow_columns(
        unlabelled,
        score_batch,
        "by_content double, by_metadata double",
        *map(F.col, _VIEWS),
    )
    candidates = materialize_as_table(
        scored.select(
            F.inline(F.array(build_example(*_VIEWS), build_example(*reversed(_VIEWS))))
        ).filter(F.isnotnull("is_good"))
    )
    samples = (
        bounded_sample(
            candidates.filter(
                (F.col("pupil") == student) & (F.col("is_good") == is_good)
            ),
            round(quota * (positive_rate if is_good else 1 - positive_rate)),
        )
        for student, is_good in product(_VIEWS, (True, False))
    )
    sampled = reduce(DataFrame.unionByName, samples).toArrow()
    samples_by_view = {
        student: sampled.filter(pc.field("pupil") == student) for student in _VIEWS
    }
    return [
        (
            _feature_matrix(table.rename_columns({"view": student}), student),
            _targets(table),
        )
        for student, table in samples_by_view.items()
    ]


def _feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return quality_views.from_column(
        table[view].combine_chunks(), quality_views.VIEW_DIMENSIONS[_VIEWS.index(view)]
    )


def _targets(table: pa.Table) -> np.ndarray:
    return table["is_good"].to_numpy().astype(float)


def _fit_view(
    features: np.ndarray,
    targets: np.ndarray,
    pseudo_labelled: tuple[np.ndarray, np.ndarray],
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit one view's classifier, capping the total weight of the pseudo-labels at that of the true labels."""
    pseudo_features, pseudo_targets = pseudo_labelled
    pseudo_weight = min(
        _PSEUDO_LABEL_WEIGHT, len(targets) / max(len(pseudo_targets), 1)
    )
    sample_weights = np.repeat(
        [1.0, pseudo_weight], [len(targets), len(pseudo_targets)]
    )
    prior = np.zeros(features.shape[1] + 1)
    return _fit_logistic_regression(
        np.vstack([features, pseudo_features]),
        np.concatenate([targets, pseudo_targets]),
        _RIDGE,
        prior,
        sample_weights,
        warm_start,
        unit=255,
    )


def _out_of_fold_scores(
    features: np.ndarray,
    targets: np.ndarray,
    pseudo_labelled: tuple[np.ndarray, np.ndarray],
    classifier: np.ndarray,
) -> np.ndarray:
    """Score each labelled document with a classifier fitted without that document's fold."""
    scores = np.zeros(len(targets))
    for fold in range(_N_FOLDS):
        held_out = np.arange(len(targets)) % _N_FOLDS == fold
        scores[held_out] = _log_odds(
            features[held_out] / 255,
            _fit_view(
                features[~held_out], targets[~held_out], pseudo_labelled, classifier
            ),
        )
    return scores


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    prior: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
    warm_start: np.ndarray | None = None,
    unit: int = 1,
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards ``prior``, by damped Newton steps until convergence.

    Features are divided by ``unit`` one block of rows at a time, so a byte matrix is never fully converted to floats.
    """
    blocks = [
        slice(start, start + _BLOCK_ROWS)
        for start in range(0, max(len(features), 1), _BLOCK_ROWS)
    ]

    def compute_logits(coefficients: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [_log_odds(features[block] / unit, coefficients) for block in blocks]
        )

    def compute_loss(coefficients: np.ndarray, logits: np.ndarray) -> float:
        penalty = ridge / 2 * np.sum((coefficients - prior) ** 2)
        return (
            np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))
            + penalty
        )

    coefficients = prior if warm_start is None else warm_start
    logits = compute_logits(coefficients)
    while True:
        probabilities = _sigmoid(logits)
        residuals = sample_weights * (probabilities - targets)
        row_scales = np.sqrt(sample_weights * probabilities * (1 - probabilities))
        gradient = ridge * (coefficients - prior)
        hessian = ridge * np.eye(len(prior))
        for block in blocks:
            design = np.column_stack(
                [features[block] / unit, np.ones_like(logits[block])]
            )
            scaled = design * row_scales[block, None]
            gradient += design.T @ residuals[block]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients, logits)
        logit_step = compute_logits(step)
        while (
            gradient @ step > _LOSS_TOLERANCE
            and compute_loss(coefficients - step, logits - logit_step) >= current_loss
        ):
            step, logit_step = step / 2, logit_step / 2
        if gradient @ step <= _LOSS_TOLERANCE:
            return coefficients
        coefficients, logits = coefficients - step, logits - logit_step


def _log_odds(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return features @ coefficients[:-1] + coefficients[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
