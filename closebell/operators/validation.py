"""Validate a table against its declared schema, including the not-null constraints that Parquet doesn't enforce."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


class RejectedRowsError(ValueError):
    """Raised in strict mode for rows that lenient mode would quarantine."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in schema order and attach their metadata, without casting.

    Raises:
        SchemaMismatchError: If a column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*map(_column_with_metadata, schema))


def _column_with_metadata(column: StructField) -> Column | str:
    return (
        F.col(column.name).alias(column.name, metadata=column.metadata)
        if column.metadata
        else column.name
    )


@dataclass(frozen=True)
class TableRules:
    """Validation rules that treat a schema's non-nullable columns as required.

    Attributes:
        exemptions: Maps a required column to the condition under which it may be null.
    """

    schema: StructType
    exemptions: Mapping[str, Column] = field(default_factory=dict)

    def with_reason(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and add a ``reason`` listing missing required values, null for valid rows."""
        errors = [
            F.when(self._violates(column), f"missing_{column.name}")
            for column in self.schema
        ]
        return conform_to_schema(df, self.schema).withColumn(
            "reason", F.nullif(F.concat_ws(",", *errors), F.lit(""))
        )

    def count_violations(self, df: DataFrame) -> DataFrame:
        """Return row, null and violation counts for each declared column, computed in a single pass."""
        counts = [
            F.struct(
                F.lit(column.name).alias("column_name"),
                F.lit(not column.nullable).alias("required"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col(column.name).isNull()).alias("n_null"),
                F.count_if(self._violates(column)).alias("n_violations"),
            )
            for column in self.schema
        ]
        return (
            conform_to_schema(df, self.schema)
            .agg(F.array(*counts).alias("counts"))
            .select(F.inline("counts"))
        )

    def _violates(self, column: StructField) -> Column:
        if column.nullable:
            return F.lit(False)
        is_missing = F.col(column.name).isNull()
        if column.name in self.exemptions:
            return is_missing & ~self.exemptions[column.name].eqNullSafe(True)
        return is_missing
