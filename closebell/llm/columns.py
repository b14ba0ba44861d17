"""Helpers for adding computed columns to DataFrames of any schema and for sampling training data."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.llm import ragged

SAMPLE_HASH_BITS = 60

_BLOCK_SIZE = 1 << 21

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22


def text_of(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.nvl(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def draw(*key_cols: Column | str) -> Column:
    """Return a sampling hash of `SAMPLE_HASH_BITS` bits that is deterministic across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - SAMPLE_HASH_BITS)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows uniformly by content hash, in one partition and a deterministic order.

    Duplicate rows share a hash and count once, so heavily duplicated rows cannot dominate a training set.
    A first pass finds the hash cutoff, so only hashes are shuffled for rows outside the sample.
    """
    sample_hash = draw(*df.columns)
    hash_cutoff = (
        df.select(sample_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(limit)
        .agg(F.max("lot"))
    )
    return (
        df.where(sample_hash <= hash_cutoff.scalar())
        .distinct()
        .orderBy(sample_hash)
        .limit(limit)
    )


def blocks(
    batch: pa.RecordBatch, block_size: int = _BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into blocks with about ``block_size`` bytes or elements in the first column."""
    first_col = batch.column(0)
    sizes = (
        first_col.value_lengths()
        if pa.types.is_list(first_col.type)
        else pc.binary_length(first_col)
    )
    offsets = ragged.lengths_to_offsets(sizes.fill_null(0).to_numpy())
    block_ids = offsets[1:] * round(offsets[-1] / block_size) // (offsets[-1] + 1)
    for start, end in pairwise(
        [*np.flatnonzero(ragged.run_starts(block_ids)), len(batch)]
    ):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the inputs as Arrow arrays, one block at a time.

    Only the input columns are sent to the Python workers, and no shuffle is needed.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(pa.RecordBatch.from_struct_array(batch), block_size):
                yield pa.StructArray.from_arrays(
                    _to_arrow_arrays(compute(*block.columns), fields), fields=fields
                )

    _limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Catalyst can't inline it into a downstream filter and evaluate it twice.
    compute_udf = F.arrow_udf(compute_blocks, return_type).asNondeterministic()
    input_struct = F.struct(
        *(value.alias(f"input_{index}") for index, value in enumerate(inputs))
    )
    temp_col = _temp_column_name()
    return _flatten_struct(
        df.select("*", compute_udf(input_struct).alias(temp_col)), temp_col
    )


def map_blocks(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Apply ``compute`` to each block's columns and return its output as a DataFrame with the given ``schema``."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, block_size):
                yield pa.record_batch(
                    _to_arrow_arrays(compute(*block.columns), arrow_schema),
                    schema=arrow_schema,
                )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(compute_blocks, return_type)


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add temporary columns beside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_columns(df: DataFrame, **outputs: Column) -> DataFrame:
    """Reverse `pack_columns`: restore the original columns and append the outputs."""
    temp_col = _temp_column_name()
    output_struct = F.struct(
        *(value.alias(output_name) for output_name, value in outputs.items())
    )
    return _flatten_struct(
        df.select("row", output_struct.alias(temp_col)).select("row.*", temp_col),
        temp_col,
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, because each task holds several copies of a batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def _temp_column_name() -> str:
    return f"outputs_{uuid.uuid4().hex[:12]}"


def _to_arrow_arrays(columns: Sequence, fields: Sequence[pa.Field]) -> list[pa.Array]:
    return [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
