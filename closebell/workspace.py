"""Materialize intermediate results to shared storage, where they survive executor loss, and estimate their size."""

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BYTES_PER_FIELD = 8

LOCAL_SCRATCH_ENV_VAR = "CLOSEBELL_LOCAL_SCRATCH"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if needed.

    Uses ``spark.checkpoint.dir``, which is required on a cluster. A local session without it falls back to the
    environment variable named by `LOCAL_SCRATCH_ENV_VAR`, then to a subdirectory of its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/closebell-scratch"
        sc.setCheckpointDir(
            configured_dir or os.environ.get(LOCAL_SCRATCH_ENV_VAR, default_dir)
        )
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output
        or f"{ensure_checkpoint_dir(spark).rstrip('/')}/closebell-{uuid.uuid4().hex}"
    )


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet so that Spark plans downstream joins using its actual size.

    A checkpoint inherits its plan's size estimate, which ignores filters and is repeatedly squared by iterative joins.
    The data is written to a new, randomly named directory that is deleted when the application exits.
    ``compression`` overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark)
    df.write.mode("errorifexists").parquet(output_dir, compression=compression)
    file_system, path = resolve_hadoop_path(spark, output_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(output_dir)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize_as_table`, but also return the row count, which comes from the Parquet footers."""
    materialized_df = materialize_as_table(df)
    return materialized_df, materialized_df.count()


def materialize_with_metrics(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also evaluate the aggregates in ``metric_exprs`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return materialized_df, observation.get


def materialize_for_join(
    df: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_with_metrics`, for a flat DataFrame that will be joined to a larger table.

    Spark doesn't know the size of a checkpoint and would shuffle both sides, so the size is measured while
    checkpointing and a broadcast hint is added if it is small enough.
    """
    materialized_df, metrics = materialize_with_metrics(
        df, n_bytes=total_bytes(df), **metric_exprs
    )
    return broadcast_if_within_limit(materialized_df, metrics["n_bytes"]), metrics


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the flat columns of ``df``, in bytes."""
    string_lengths = [
        F.nvl(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return F.nvl(
        F.sum(sum(string_lengths, F.lit(_BYTES_PER_FIELD * len(df.columns)))), F.lit(0)
    )


def broadcast_if_within_limit(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the broadcast threshold, otherwise return ``df`` unchanged."""
    return (
        F.broadcast(df) if n_bytes <= get_broadcast_threshold(df.sparkSession) else df
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if the session allows no broadcasts."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses to choose a join strategy for ``df``. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
