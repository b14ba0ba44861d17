"""Helpers for skewed, null-safe, calendar and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.workspace import (
    get_broadcast_threshold,
    get_estimated_bytes,
    total_bytes,
)

_HOT_KEY_SALTS = 256

# One salt per bit of the 64-bit mask.
_GROUP_SALTS = 64

# Caps the number of narrow rows broadcast to identify changed keys.
_SPAN_BUCKETS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match. Each join key appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a ``lookup`` with one row per key.

    A lookup within Spark's broadcast threshold needs no shuffle. Otherwise, a scan of the join key finds the hot
    keys. Their rows are salted across many tasks, and only their lookup rows are replicated. Both join inputs come
    directly from a shuffle, so adaptive query execution can split any partitions that are still skewed.

    Args:
        spread_by: A column of ``df`` that varies within a key. Hashing it gives a deterministic salt,
            so a retried task sends each row to the same partition.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if _is_broadcastable(lookup):
        joined = df.join(lookup, key, how)
    else:
        n_salts = F.when(is_hot_key(df, key, _HOT_KEY_SALTS), _HOT_KEY_SALTS).otherwise(
            1
        )
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        joined = (
            df.withColumn("_salt", _salt(spread_by, n_salts))
            .join(replicated, [key, "_salt"], how)
            .drop("_salt")
        )
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def is_hot_key(df: DataFrame, key: str, n_partitions: int) -> Column:
    """Return a predicate for keys that are null or hold more than ``1 / n_partitions`` of the non-null rows.

    Scans ``df`` to estimate frequencies. Only the ``_HOT_KEY_SALTS`` most frequent keys are considered.
    """
    top_k = F.call_function("approx_top_k", F.col(key), F.lit(_HOT_KEY_SALTS))
    counts, n_rows = df.filter(F.isnotnull(key)).agg(top_k, F.count("*")).first()
    return F.isnull(key) | F.col(key).isin(
        sorted(value for value, count in counts if count * n_partitions > n_rows)
    )


def partitioned_semi_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``lookup`` and partition by ``keys``, a subset of those columns.

    With ``n_tasks``, ``df`` is shuffled once into that many partitions, even if ``lookup`` cannot be broadcast.
    """
    if not n_tasks:
        return df.join(lookup, lookup.columns, "left_semi").repartition(*keys)
    if lookup.agg(total_bytes(lookup)).first()[0] <= get_broadcast_threshold(
        df.sparkSession
    ):
        return df.join(F.broadcast(lookup), lookup.columns, "left_semi").repartition(
            n_tasks, *keys
        )

    # Catalyst would push a semi-join below the repartition, adding another shuffle.
    other_keys = F.struct(
        *(name for name in lookup.columns if name not in keys), F.lit(True)
    )
    key_sets = (
        lookup.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .agg(F.collect_set(other_keys).alias("_choices"))
    )
    joined = df.repartition(n_tasks, *keys).join(key_sets, list(keys))
    return joined.filter(F.array_contains("_choices", other_keys)).drop("_choices")


def repartition_known_keys(
    df: DataFrame, lookup: DataFrame, key: str, n_tasks: int
) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup``, shuffling once by key into ``n_tasks`` partitions without sorting.

    If the keys are too large to broadcast, both sides are co-partitioned for a shuffle hash join. The default join
    would sort the rows, and shuffle them again if the session has more shuffle partitions than ``n_tasks``.
    """
    keys = lookup.select(key)
    if _is_broadcastable(keys):
        return df.join(F.broadcast(keys), key, "left_semi").repartition(n_tasks, key)
    return df.repartition(n_tasks, key).join(
        keys.repartition(n_tasks, key).distinct().hint("shuffle_hash"), key
    )


def split_affected_rows(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``changes`` on ``keys`` and rows that cannot.

    The keys after the first are hashed into buckets. A row counts as affected if its first key, such as a date, is
    null or within the min/max range of its bucket's changes. A hash collision only widens a range.
    """
    range_key = F.col(keys[0])
    bucket = F.pmod(F.xxhash64(*(keys[1:] or keys)), F.lit(_SPAN_BUCKETS))
    bounds = changes.groupBy(bucket.alias("_bucket")).agg(
        F.min(range_key).alias("_from"), F.max(range_key).alias("_to")
    )
    joined = df.withColumn("_bucket", bucket).join(
        F.broadcast(bounds), "_bucket", "left"
    )
    is_affected = range_key.isNull() | range_key.between(
        F.col("_from"), F.col("_to")
    ).eqNullSafe(True)
    return joined.filter(is_affected).select(*df.columns), joined.filter(
        ~is_affected
    ).select(*df.columns)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without sending a whole group to one task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_group_aggregates(
        df, df.groupBy(*keys).agg(*agg_exprs, salt_bitmask(spread_by)), keys, spread_by
    )


def salt_bitmask(spread_by: str) -> Column:
    """Aggregate the salts used by a group into the ``salts`` bitmask required by `join_group_aggregates`."""
    return F.bit_or(
        F.call_function("shiftleft", F.expr("1L"), _salt(spread_by, _GROUP_SALTS))
    ).alias("salts")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join rows to their group's ``aggregates``, which must include `salt_bitmask`. Null keys match.

    Unless Spark can broadcast the aggregates, every row is salted and each aggregate row is replicated only for the
    salts its group uses. This distributes skewed groups while keeping replication low for the many small ones.
    """
    if _is_broadcastable(aggregates):
        return null_safe_join(df, aggregates.drop("salts"), keys)
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_GROUP_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    replicated = aggregates.withColumn("_salt", F.explode(used_salts)).drop("salts")
    salted = df.withColumn("_salt", _salt(spread_by, _GROUP_SALTS))
    return null_safe_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def join_calendar(
    df: DataFrame, calendar: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a table that has at most one narrow row per day, month or year.

    Such a table has at most 366 rows a year regardless of data volume, so it is safe to broadcast,
    and ``df`` keeps its partitioning.
    """
    return df.join(F.broadcast(calendar), on, how)


def asof_join(
    left: DataFrame, right: DataFrame, by: str, on: str, forward: bool = False
) -> DataFrame:
    """Join each left row to the nearest right row with the same ``by``. Unmatched rows get nulls.

    The nearest row is the latest at or before the left row's ``on``, or with ``forward`` the earliest at
    or after it. Both sides are unioned and sorted once, which avoids a range join. ``right`` must be unique on
    ``by`` and ``on``. Deduplicate ``left`` first too, as each ``by`` value is sorted by a single task.
    """
    value_cols = [name for name in right.columns if name not in (by, on)]
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.select(
            by,
            on,
            F.struct(*value_cols).alias("_match"),
            F.lit(False).alias("_is_left"),
        ),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(by)
        .orderBy(F.desc(on) if forward else F.asc(on), "_is_left")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = combined.withColumn(
        "_match", F.last("_match", ignorenulls=True).over(running_window)
    )
    return matched.filter("_is_left").select(*left.columns, "_match.*")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return get_estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def _salt(spread_by: str, n_salts: Column | int) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(n_salts)).cast("int")
