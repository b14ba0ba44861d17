"""Upserts and deletes on plain Parquet, for deployments without a transactional table format.

Each merge writes a new versioned segment directory, so its cost scales with the changes rather than the table size.
A segment becomes visible once Spark writes its _SUCCESS marker and is immutable from then on, so an interrupted
merge leaves the table unchanged. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from closebell.operators.duplicates import last_per_key
from closebell.operators.joins import (
    null_safe_join,
    partitioned_semi_join,
    split_affected_rows,
)
from closebell.operators.partitioning import spread, estimate_task_count
from closebell.operators.validation import conform_to_schema
from closebell.sources.files import exists, list_names
from closebell.workspace import get_broadcast_threshold, get_estimated_bytes

PERIOD_COLUMN = "_period"

_SEGMENT_NAME_PATTERN = re.compile(r"v(\d+)-(\d+)")
_METADATA_FIELDS = [
    StructField("_deleted", BooleanType()),
    StructField("_version", LongType()),
]

# Approximate ratio of in-memory size to Parquet file size.
_EXPANSION_FACTOR = 10


class _Segment(NamedTuple):
    """A directory with one row for each key written in versions ``first`` through ``last``."""

    first: int
    last: int


class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    Args:
        schema: The table schema, as a StructType or DDL string.
        keys: The key columns. Files are sorted by the first, so filters on it benefit from data skipping.
        combine: Reduces the existing and incoming rows for each key to one. Must be commutative and associative.
            By default, an incoming row replaces the existing one.
        compact_after: The newest segments are compacted when the number of live segments exceeds this threshold.
        period: An integer expression derived from the keys, such as a date's year. Segments are partitioned by it as
            `PERIOD_COLUMN`, which enables partition pruning for reads that specify ``periods``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 16,
        period: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.combine = combine
        self.compact_after = compact_after
        self.period = period

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        segments = self._live()
        return segments[-1].last if segments else None

    def next_version(self) -> int:
        """Return the version number for the next write."""
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def periods(self, written_in: int | None = None) -> list[int]:
        """Return the sorted period partitions of the table, or only those written by version ``written_in``."""
        return self._periods(
            self._live() if written_in is None else [_Segment(written_in, written_in)]
        )

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current rows. Only changed periods are shuffled, and only if the changes are too large to broadcast."""
        segments = self._live()
        if len(segments) < 2:
            return self._current(self._scan(segments, periods), len(segments))
        if self.period is None:
            return self._merged(self._scan(segments[:1]), self._scan(segments[1:]))
        requested = set(self._periods(segments) if periods is None else periods)
        changed = requested.intersection(self._periods(segments[1:]))
        unchanged_df = self._current(self._scan(segments[:1], requested - changed), 1)
        return unchanged_df.unionByName(
            self._merged(
                self._scan(segments[:1], changed), self._scan(segments[1:], changed)
            )
        )

    def lookup(
        self, keys_df: DataFrame, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``keys_df``, partitioned by the join keys.

        ``keys_df`` contains some or all of the key columns, and optionally `PERIOD_COLUMN`.
        """
        segments = self._live()
        df = self._scan(segments, periods)
        join_keys = [name for name in keys_df.columns if name != PERIOD_COLUMN]
        return self._current(
            partitioned_semi_join(df, keys_df, join_keys, estimate_task_count(df)),
            len(segments),
        )

    def n_tasks(self, periods: Collection[int] | None = None) -> int | None:
        """Return the number of tasks `lookup` uses for these periods. See `estimate_task_count`."""
        return estimate_task_count(self._scan(self._live(), periods))

    def written_in(self, version: int) -> DataFrame:
        """Return the keys inserted, updated or deleted in a version."""
        return self._scan([_Segment(version, version)]).select(*self.keys)

    def upsert(
        self, df: DataFrame, version: int | None = None, rebalance: bool = True
    ) -> None:
        """Atomically upsert rows, which must be unique on the keys.

        Streaming jobs pass their batch ID as ``version`` to make replays idempotent.
        Disabling ``rebalance`` skips the shuffle by period, which helps when each task has many rows from few periods.
        """
        self._commit(
            conform_to_schema(df, self.schema).withColumn("_deleted", F.lit(False)),
            version,
            rebalance,
        )

    def restate(
        self, existing_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows in ``existing_df`` with ``new_df``, writing only the differences."""
        if self.combine:
            raise ValueError(
                "Rows that combine with the stored ones cannot replace or delete them."
            )
        if self.version() is None:
            self.upsert(new_df, version)
            return
        values = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        union_df = new_df.select(*self.keys, values.alias("_fresh")).unionByName(
            existing_df.select(*self.keys, values.alias("_stale")),
            allowMissingColumns=True,
        )
        value_aggs = [
            F.first(name, ignorenulls=True).alias(name) for name in ("_fresh", "_stale")
        ]
        changes = (
            union_df.groupBy(*self.keys)
            .agg(*value_aggs)
            .filter(~F.equal_null("_fresh", "_stale"))
        )
        self._commit(
            changes.select(
                *self.keys, "_fresh.*", F.isnull("_fresh").alias("_deleted")
            ),
            version,
        )

    def compact(self) -> None:
        """Compact the whole table into one segment so that reads are plain scans."""
        self._fold(self._live(), 0)

    def superseded(self) -> list[str]:
        """Return the paths of superseded segments, which a retention job may delete once no reader uses them."""
        live_segments = self._live()
        unused = [
            segment for segment in self._segments() if segment not in live_segments
        ]
        return [
            self._path(segment)
            for segment in unused
            if live_segments and segment.last < live_segments[-1].last
        ]

    def _commit(
        self, changes: DataFrame, version: int | None, rebalance: bool = True
    ) -> None:
        segments = self._live()
        latest_version = segments[-1].last if segments else -1
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.folder} is at version {latest_version}, so it is too late to write version {version}."
            )
        if version == latest_version:
            return
        segments.append(_Segment(version, version))
        self._write(changes, segments[-1], rebalance)
        if len(segments) > self.compact_after:
            # To avoid rewriting large old segments, start at the first one no larger than all newer ones combined.
            sizes = [get_estimated_bytes(self._scan([segment])) for segment in segments]
            start_candidates = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self._fold(segments, next(start_candidates, len(segments) - 2))

    def _fold(self, segments: Sequence[_Segment], start: int) -> None:
        """Compact ``segments[start:]`` into one segment. Tombstones are retained while older segments remain."""
        if len(segments[start:]) > 1:
            df = self._one_per_key(self._scan(segments[start:]))
            self._write(
                df if start else df.filter("NOT _deleted"),
                _Segment(segments[start].first, segments[-1].last),
            )

    def _write(self, df: DataFrame, segment: _Segment, rebalance: bool = True) -> None:
        output_df = df.select(
            *self.schema.names,
            "_deleted",
            F.lit(segment.last).cast("long").alias("_version"),
        )
        partition_columns = [] if self.period is None else [PERIOD_COLUMN]
        if partition_columns:
            output_df = output_df.withColumn(PERIOD_COLUMN, self.period)
        if partition_columns and rebalance:
            # Without rebalancing, every task would write a small file to every period partition.
            output_df = output_df.hint("rebalance", PERIOD_COLUMN)
        writer = output_df.sortWithinPartitions(
            *partition_columns, self.keys[0]
        ).write.partitionBy(*partition_columns)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._path(segment)
        )
        if not self._is_complete(segment):
            raise RuntimeError(
                f"{self.folder} needs an output committer that writes _SUCCESS markers."
            )

    def _segments(self) -> list[_Segment]:
        matches = map(
            _SEGMENT_NAME_PATTERN.fullmatch, list_names(self.spark, self.folder)
        )
        return [_Segment(*map(int, match.groups())) for match in matches if match]

    def _live(self) -> list[_Segment]:
        """Return the minimal set of committed segments that covers all versions, oldest first."""
        live_segments = []
        for segment in sorted(
            self._segments(), key=lambda segment: (-segment.last, segment.first)
        ):
            if (
                not live_segments or segment.last < live_segments[-1].first
            ) and self._is_complete(segment):
                live_segments.append(segment)
        return live_segments[::-1]

    def _periods(self, segments: Sequence[_Segment]) -> list[int]:
        names = {
            name
            for segment in segments
            for name in list_names(self.spark, self._path(segment))
        }
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{PERIOD_COLUMN}=")
        )

    def _scan(
        self, segments: Sequence[_Segment], periods: Collection[int] | None = None
    ) -> DataFrame:
        fields = [*self.schema, *_METADATA_FIELDS]
        if self.period is None:
            return self.spark.read.schema(StructType(fields)).parquet(
                *map(self._path, segments)
            )

        # Pass explicit partition paths so that Spark doesn't list files in the other partitions.
        schema = StructType([*fields, StructField(PERIOD_COLUMN, IntegerType())])
        scans = []
        for segment in segments:
            base_path = self._path(segment)
            if selected_periods := [
                period
                for period in self._periods([segment])
                if periods is None or period in periods
            ]:
                reader = self.spark.read.schema(schema).option("basePath", base_path)
                scans.append(
                    reader.parquet(
                        *(
                            f"{base_path}/{PERIOD_COLUMN}={period}"
                            for period in selected_periods
                        )
                    )
                )
        df = (
            reduce(DataFrame.union, scans)
            if scans
            else self.spark.read.schema(schema).parquet()
        )
        return (
            df
            if periods is None
            else df.filter(F.col(PERIOD_COLUMN).isin(sorted(periods)))
        )

    def _merged(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self.keys)
        if get_estimated_bytes(
            changed_keys
        ) * _EXPANSION_FACTOR > get_broadcast_threshold(self.spark):
            return self._merged_by_shuffle(base_df, changes)
        if self.combine:
            changes = changes.unionByName(
                null_safe_join(base_df, changed_keys, self.keys, "left_semi")
            )
        unchanged_df = null_safe_join(base_df, changed_keys, self.keys, "left_anti")
        return self._current(unchanged_df, 1).unionByName(self._current(changes, 2))

    def _merged_by_shuffle(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        union_df = base_df.unionByName(changes)
        n_tasks = estimate_task_count(union_df)
        if not n_tasks or get_broadcast_threshold(self.spark) < 0:
            return self._current(spread(union_df, self.keys, n_tasks), 2)
        affected_df, unchanged_df = split_affected_rows(base_df, changes, self.keys)
        merged_df = self._current(
            spread(affected_df.unionByName(changes), self.keys, n_tasks), 2
        )
        return self._current(unchanged_df, 1).unionByName(merged_df)

    def _current(self, df: DataFrame, n_segments: int) -> DataFrame:
        if n_segments > 1:
            df = self._one_per_key(df).filter("NOT _deleted")
        return df.select(*self.schema.names)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(df.select(*self.schema.names)).withColumn(
                "_deleted", F.lit(False)
            )
        return last_per_key(df, self.keys, "_version")

    def _path(self, segment: _Segment) -> str:
        return f"{self.folder}/v{segment.first:08d}-{segment.last:08d}"

    def _is_complete(self, segment: _Segment) -> bool:
        return exists(self.spark, f"{self._path(segment)}/_SUCCESS")
