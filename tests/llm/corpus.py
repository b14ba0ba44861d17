"""Helpers for building small test corpora. All words are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de ki lo mu na pe ri so tu ven wal gor fin thu ést ñor".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, about 10% of which end with a period."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create one document per text, with ids starting at 0 and sources assigned round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect the rows of ``df``, sorted by ``id_col``."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def run_corpus_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(source_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(query).to_arrow_table()
