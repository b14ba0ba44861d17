"""Tree ensembles fitted with MLlib and compiled to SQL expressions, which can also score array elements."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.columns import bounded_sample, draw
from closebell.workspace import materialize_as_table

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)

# Minimum fraction of the sample reserved for each label, provided it has enough distinct examples.
_MIN_LABEL_FRACTION = 0.1


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble as a SQL template, with ``{features}`` as the feature struct placeholder. Store it as text."""

    template: str

    def probability_sql(self, features_sql: str) -> str:
        """Return SQL for the positive class probability, given a SQL expression for the feature struct."""
        return self.template.format(features=features_sql)


def as_features(features: dict[str, Column]) -> Column:
    """Pack numeric and boolean columns into a feature struct of doubles. Values must not be null."""
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def fit_forest(
    examples: DataFrame, max_examples: int, n_trees: int, depth: int
) -> TreeModel:
    """Fit a random forest whose probability is the fraction of positive votes. See `_fit_ensemble` for the input schema."""
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=depth,
        featureSubsetStrategy="0.5",
        maxBins=64,
        seed=1,
    )
    return _fit_ensemble(examples, max_examples, forest)


def fit_boosted(
    examples: DataFrame, max_examples: int, n_trees: int, depth: int
) -> TreeModel:
    """Fit gradient-boosted trees with logistic loss. See `_fit_ensemble` for the input schema."""
    return _fit_ensemble(
        examples,
        max_examples,
        GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=1),
    )


def _fit_ensemble(
    examples: DataFrame,
    max_examples: int,
    estimator: RandomForestClassifier | GBTClassifier,
) -> TreeModel:
    """Fit on a `_stratified_sample` of rows with a boolean ``label`` and a numeric ``features`` struct.

    If all examples have the same label, the model always predicts it. With no examples, it always predicts 0.
    """
    feature_names = examples.schema["features"].dataType.names
    labelled = examples.filter(F.isnotnull("label")).select(
        F.col("label").cast("double"), "features"
    )
    sample = materialize_as_table(_stratified_sample(labelled, max_examples))
    min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return TreeModel(f"{max_label or 0.0}D")

    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    model = estimator.fit(assembler.transform(sample.select("label", "features.*")))
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    weighted_sum = " + ".join(
        f"{weight}D * {_tree_to_sql(nodes, feature_names)}"
        for weight in model.treeWeights
    )
    if isinstance(estimator, GBTClassifier):
        return TreeModel(f"1 / (1 + exp(-2 * ({weighted_sum})))")
    return TreeModel(f"({weighted_sum}) / {sum(model.treeWeights)}D")


def _stratified_sample(labelled: DataFrame, limit: int) -> DataFrame:
    """Deduplicate, then take a proportional `bounded_sample` per label, with a minimum quota for the minority class."""
    distinct = materialize_as_table(labelled.distinct())
    counts = {0.0: 0, 1.0: 0} | dict(distinct.groupBy("label").count().collect())
    minority, majority = sorted(counts, key=counts.get)
    minority_fraction = max(
        _MIN_LABEL_FRACTION, counts[minority] / max(sum(counts.values()), 1)
    )
    n_minority = min(counts[minority], math.ceil(minority_fraction * limit))

    def sample_class(label: float, quota: int) -> DataFrame:
        class_rows = distinct.filter(F.col("label") == label)
        return (
            class_rows if counts[label] <= quota else bounded_sample(class_rows, quota)
        )

    return (
        sample_class(minority, n_minority)
        .union(sample_class(majority, limit - n_minority))
        .orderBy(draw(*labelled.columns))
        .limit(limit)
    )


def _tree_to_sql(nodes: Iterator[re.Match], feature_names: list[str]) -> str:
    """Convert the next tree in a model's debug string to SQL. Nodes are listed in preorder."""
    node = next(nodes)
    if node["value"]:
        return f"{float(node['value'])}D"
    condition = f"{{features}}.{feature_names[int(node['feature'])]} <= {float(node['threshold'])}D"
    return f"if({condition}, {_tree_to_sql(nodes, feature_names)}, {_tree_to_sql(nodes, feature_names)})"
