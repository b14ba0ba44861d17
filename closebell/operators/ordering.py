"""Exact row numbering and versioning for data that is too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.joins import null_safe_join
from closebell.workspace import materialize

# Spark pads part-file numbers to five digits; beyond that, file name order would no longer match row order.
_MAX_SLICES = 100_000


def in_ranges(
    rows: DataFrame, order: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order`` into partitions of similar size, ``n_tasks`` of them if given."""
    if n_tasks:
        return rows.repartitionByRange(min(n_tasks, _MAX_SLICES), *order)
    if int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_SLICES:
        return rows.repartitionByRange(_MAX_SLICES, *order)
    return rows.repartitionByRange(*order)


def with_position(
    rows: DataFrame,
    order: Sequence[str],
    per_period: str | None = None,
    is_ranged: bool = False,
) -> DataFrame:
    """Add ``position``, the 1-based row number in a total ``order``, and ``n_positions``, the row count.

    Each range partition is sorted and offset by the row count of the partitions before it. The offset table has at
    most one row per partition plus one per period, so it is safe to broadcast. Output partitions stay in order.

    Args:
        per_period: A calendar column. Numbering restarts for each of its values.
        is_ranged: Skips a shuffle if `in_ranges` has already partitioned the rows by the leading ``order`` columns.
    """
    group_cols = [per_period] if per_period else []
    order = [*group_cols, *order]
    sorted_rows = _sort_range_partitions(
        rows if is_ranged else in_ranges(rows, order), order
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    size = F.col("_size")
    offsets = (
        sorted_rows.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_size"), F.max("_row_id").alias("_last_id"))
        .select(
            *group_cols,
            "_slice",
            (F.sum(size).over(window) - F.col("_last_id")).alias("_shift"),
            F.sum(size)
            .over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            .alias("_total"),
        )
    )
    return null_safe_join(
        sorted_rows, F.broadcast(offsets), [*group_cols, "_slice"]
    ).select(
        *rows.columns,
        (F.col("_row_id") + F.col("_shift")).alias("position"),
        F.col("_total").alias("n_positions"),
    )


def collapse_versions(
    rows: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive observations with equal ``value_cols`` into SCD Type 2 versions.

    Returns the key, ``version_no``, the values, ``valid_from``, ``valid_to`` (the next version's start, else null)
    and ``n_observations``. Rows must be unique on a non-null ``key`` and ``time_col``. A hot key is split across
    several range partitions, and only their boundary summaries are processed in a single task.
    """
    states = rows.select(key, time_col, F.struct(*value_cols).alias("_state"))
    sorted_rows = _sort_range_partitions(
        in_ranges(states, [key, time_col]), [key, time_col]
    )
    row_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    with_changes = sorted_rows.withColumns(
        {
            "_changed": F.col("_state") != F.lag("_state").over(row_window),
            "_until": F.lead(time_col).over(row_window),
        }
    ).withColumn("_changes", F.count_if("_changed").over(row_window))

    boundary_window = Window.partitionBy(key).orderBy("_slice")
    starts_new_version = (
        ~F.col("_first").eqNullSafe(F.lag("_last").over(boundary_window))
    ).cast("long")
    boundaries = (
        with_changes.groupBy(key, "_slice")
        .agg(
            F.min(time_col).alias("_start"),
            F.min_by("_state", time_col).alias("_first"),
            F.max_by("_state", time_col).alias("_last"),
            F.count_if("_changed").alias("_inner"),
        )
        .withColumn("_opened", starts_new_version + F.col("_inner"))
        .select(
            key,
            "_slice",
            (F.sum("_opened").over(boundary_window) - F.col("_inner")).alias(
                "_first_version"
            ),
            F.lead("_start").over(boundary_window).alias("_next_start"),
        )
    )
    return (
        with_changes.join(boundaries, [key, "_slice"])
        .groupBy(
            key,
            (F.col("_first_version") + F.col("_changes")).alias("version_no"),
            "_state",
        )
        .agg(
            F.min(time_col).alias("valid_from"),
            F.max_by(F.coalesce("_until", "_next_start"), time_col).alias("valid_to"),
            F.count("*").alias("n_observations"),
        )
        .select(
            key, "version_no", "_state.*", "valid_from", "valid_to", "n_observations"
        )
    )


def _sort_range_partitions(partitioned: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort each partition, and add its ID as ``_slice`` and a ``_row_id`` that is consecutive within it.

    Range bounds are sampled, so the result is materialized to give every consumer the same partition boundaries.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row_id": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.sortWithinPartitions(*order).withColumns(id_cols))
