"""Deduplicate, list and count rows that share a key.

These operators use aggregations instead of windows: partial aggregation combines duplicates before the shuffle,
so a heavily skewed key costs no more than any other. Null keys form one group.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.joins import with_group_aggregates


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str = "src_seq"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``. Tied rows must be identical."""
    return _one_per_key(df, keys, lambda name: F.min_by(name, order))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order``. Tied rows must be identical."""
    return _one_per_key(df, keys, lambda name: F.max_by(name, order))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding ``n_copies`` and ``kept`` (whether `first_per_key` keeps it)."""
    counted = with_group_aggregates(
        df, keys, "src_seq", n_copies=F.count("*"), _first=F.min("src_seq")
    )
    is_first = F.col("src_seq") == F.col("_first")
    return counted.filter(F.col("n_copies") > 1).select(
        *df.columns, "n_copies", is_first.alias("kept")
    )


def summarize_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with counts of distinct, duplicate and conflicting keys. Conflicts ignore ``src_seq``."""
    value_cols = [name for name in df.columns if name not in (*keys, "src_seq")]
    has_conflict = reduce(
        operator.or_, map(_has_multiple_values, value_cols), F.lit(False)
    )
    n_copies = F.col("n_copies")
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_copies"), has_conflict.alias("disagrees"))
        .agg(
            F.coalesce(F.sum(n_copies), F.lit(0)).alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if(n_copies > 1).alias("n_repeated_keys"),
            F.count_if("disagrees").alias("n_conflicting_keys"),
            F.coalesce(F.max(n_copies), F.lit(0)).alias("max_copies"),
        )
        .withColumn("has_duplicates", F.col("n_repeated_keys") > 0)
    )


def _one_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    # Aggregating each column separately, instead of one struct, lets Spark use hash aggregation for numeric rows.
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*map(agg_func, value_cols))
        .toDF(*keys, *value_cols)
        .select(*df.columns)
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that is true if the column has multiple distinct values, counting null as a value."""
    return (F.count(name) > 0) & (
        (F.count(name) < F.count("*")) | (F.min(name) != F.max(name))
    )
