"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each document gets a deterministic sampling hash, ``draw``. If a source's target is 2.4 times its size, each of its
documents is included twice, plus once more if its hash is below a threshold. To find the threshold, sizes are summed by
source and hash prefix, and only the bucket in which the budget runs out is refined further. Because the hashes are
fixed, the mix for a smaller budget is a subset of the mix for a larger one. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.columns import (
    SAMPLE_HASH_BITS,
    draw,
    pack_columns,
    text_of,
    unpack_columns,
)
from closebell.llm.words import WORD_PATTERN
from closebell.operators.joins import skew_join
from closebell.operators.ordering import with_position
from closebell.workspace import materialize_as_table

_BITS_PER_LEVEL = 10


def with_sizes(
    docs: DataFrame,
    size: Column | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add the ``size`` and ``draw`` (sampling hash) columns required by `plan_mix` and `apply_mix`.

    Rows with the same key and text have the same hash, so they are sampled or dropped together.

    Args:
        size: Size expression, such as a token count. Defaults to the word count. Null or negative values count as 0.
    """
    size = (
        F.regexp_count(text_of(text_col), F.lit(WORD_PATTERN)) if size is None else size
    )
    return docs.withColumns(
        {
            "size": F.greatest(size.cast("long"), F.lit(0)),
            "draw": draw(F.lit(seed), key_col, text_col),
        }
    )


def cyclic_source_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize_as_table(
        docs.select(F.col(source_col).alias("source")).distinct()
    )
    ranked_df = with_position(
        sources.withColumn("is_null", F.isnull("source")), ["is_null", "source"]
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    source_col: str = "source",
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and the partial-epoch ``threshold`` per source and budget.

    Each budget is allocated to sources by weight. A target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources. Each source's sampled size is within half a document of its target.

    Args:
        docs: Output of `with_sizes`. A null source is treated as a source of its own.
        weights: Rows of ``source`` and ``weight``. Sources without a positive weight are not sampled.
        budgets: Mix sizes, as fractions of the total corpus size.
    """
    rows = materialize_as_table(
        docs.select(_source_key(source_col).alias("source_key"), "size", "draw")
    )
    weights = weights.groupBy(_source_key("source").alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize_as_table(
        rows.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumn(
            "weight",
            F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)),
        )
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    budgets = sorted(set(map(float, budgets)))
    target_per_weight = F.map_from_arrays(
        F.lit(budgets),
        F.lit([_solve_target_per_weight(sources, budget) for budget in budgets]),
    )
    target_size = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    targets = (
        sources.select("*", F.explode(target_per_weight).alias("budget", "level"))
        .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
        .withColumns(
            {
                "epochs": F.call_function("div", target_size, epoch_size),
                "wanted": target_size % epoch_size,
            }
        )
    )
    thresholds = _find_sampling_thresholds(
        rows,
        targets.filter(F.col("wanted") > 0).select("source_key", "budget", "wanted"),
    )
    plan = targets.join(thresholds, ["source_key", "budget"], "left").fillna(
        {"threshold": 0}
    )
    return materialize_as_table(
        plan.select(
            "source_key", "budget", "source_size", "target", "epochs", "threshold"
        )
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, source_col: str = "source"
) -> DataFrame:
    """Add each document's ``source_size``, source ``target`` and number of sampled ``copies`` for the given budget."""
    rows = pack_columns(docs, source_key=_source_key(source_col), draw=F.col("draw"))
    rows = skew_join(
        rows,
        plan.filter(F.col("budget") == budget),
        "source_key",
        spread_by="draw",
        how="left",
    )
    copies = F.nvl(
        F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long"), F.lit(0)
    )
    return unpack_columns(
        rows, source_size=F.col("source_size"), target=F.col("target"), copies=copies
    )


def explode_epochs(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of `apply_mix` into one row per copy, numbered from 1 in ``epoch``."""
    rows = pack_columns(
        mixed_df.filter(F.col("copies") > 0),
        epoch=F.explode(F.sequence(F.lit(1), "copies")),
    )
    return unpack_columns(rows, epoch=F.col("epoch"))


def _source_key(source_col: str) -> Column:
    """Build a non-null string join key that uniquely identifies each source."""
    return F.nvl(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def _solve_target_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the target per unit of weight that fills the budget, subject to source caps, or caps every source."""
    target_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * target_per_weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0.0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= target_per_weight * (1 + 1e-12):
            return target_per_weight
        target_per_weight = next_estimate


def _find_sampling_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold below which the total size is closest to ``wanted``."""
    targets = targets.withColumn("parent", F.lit(0).cast("long"))
    bucket_size = F.col("mass")
    remaining_size = F.col("wanted")
    threshold_dfs = []
    for shift in range(SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        rows = rows.withColumn("bucket", F.shiftright("draw", shift))
        histogram = (
            rows.groupBy("source_key", "bucket")
            .agg(
                F.sum("size").alias("mass"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("parent", F.shiftright("bucket", _BITS_PER_LEVEL))
            .withColumn(
                "before",
                F.sum(bucket_size).over(
                    Window.partitionBy("source_key", "parent").orderBy("bucket")
                )
                - bucket_size,
            )
        )
        boundaries = materialize_as_table(
            histogram.join(targets, ["source_key", "parent"])
            .withColumn("wanted", remaining_size - F.col("before"))
            .filter((remaining_size >= 0) & (remaining_size < bucket_size))
        )
        has_single_hash = F.col("lowest") == F.col("highest")
        threshold = F.col("lowest") + (2 * remaining_size >= bucket_size).cast("long")
        threshold_dfs.append(
            boundaries.filter(has_single_hash).select(
                "source_key", "budget", threshold.alias("threshold")
            )
        )
        unresolved_df = boundaries.filter(~has_single_hash)
        if unresolved_df.isEmpty():
            break
        rows = materialize_as_table(
            rows.join(unresolved_df, ["source_key", "bucket"], "left_semi")
        )
        targets = unresolved_df.select(
            "source_key", "budget", "wanted", F.col("bucket").alias("parent")
        )
    return reduce(DataFrame.unionByName, threshold_dfs)
