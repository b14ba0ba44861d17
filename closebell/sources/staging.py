"""CSV staging files that round-trip losslessly and can be read by other tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from closebell.functions.text import token_to_null
from closebell.operators.validation import conform_to_schema
from closebell.schemas import STAGED_SCHEMAS
from closebell.sources.files import exists

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without charToEscapeQuoteEscaping, the parser treats NUL as an escape character and drops it.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "charToEscapeQuoteEscaping": '"'}

# Multiline CSV files aren't splittable (one task reads each file), so limit their size.
_ROWS_PER_FILE = 4_000_000


def write_csv(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files with headers, without a shuffle. Overwrites existing output by default."""
    df.write.mode(mode).options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, converting null tokens to null. Fails on a header mismatch or malformed record."""
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    df = reader.csv(
        path, multiLine=True, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: token_to_null(name) for name in string_columns})


@dataclass(frozen=True)
class StagingArea:
    """A staging area with one CSV directory per dataset: ``rates``, ``listings``, ``profiles`` and ``quotes``."""

    spark: SparkSession
    folder: str

    def write(self, dataset: str, df: DataFrame) -> None:
        """Overwrite a dataset. The ``src_seq`` column preserves arrival order regardless of file layout."""
        write_csv(
            conform_to_schema(df, STAGED_SCHEMAS[dataset]), f"{self.folder}/{dataset}"
        )

    def has(self, dataset: str) -> bool:
        """Return whether a dataset is fully staged, based on its _SUCCESS marker."""
        return exists(self.spark, f"{self.folder}/{dataset}/_SUCCESS")

    def read(self, dataset: str) -> DataFrame:
        """Read a staged dataset with its declared schema."""
        return read_csv(self.spark, f"{self.folder}/{dataset}", STAGED_SCHEMAS[dataset])
