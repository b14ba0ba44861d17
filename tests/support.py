"""Test helpers for writing small feeds, running reference SQL and comparing results."""

import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from closebell.plans import sql
from closebell.schemas import FEED_SCHEMAS

_DEFAULT_ARRIVAL_TIME = datetime(2024, 1, 2, 20)


def get_data_dir(scale: str) -> str:
    """Return the directory of generated feeds for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_feed_table(feed: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a feed's Arrow table. Sequence numbers and arrival times get defaults; other missing values are null."""
    schema = FEED_SCHEMAS[feed]
    defaults = {
        "fetched_at": _DEFAULT_ARRIVAL_TIME,
        "received_at": _DEFAULT_ARRIVAL_TIME,
    }
    records = [
        {schema.names[0]: position, **defaults, **row}
        for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_feeds(folder: Path, **feeds: Iterable[Mapping]) -> str:
    """Write all feeds to a source directory as Parquet and return its path. Omitted feeds are written empty.

    The two feeds that support streaming are split across multiple files.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for feed in FEED_SCHEMAS:
        table = make_feed_table(feed, feeds.get(feed, []))
        path = folder / f"{feed}.parquet"
        if feed in ("quotes_raw", "quote_revisions") and len(table):
            path.mkdir()
            for file_index, row_indices in enumerate(
                np.array_split(np.arange(len(table)), 6)
            ):
                pq.write_table(table.take(row_indices), path / f"{file_index}.parquet")
        else:
            pq.write_table(table, path, row_group_size=2000)
    return str(folder)


def listed(*symbols: str) -> list[dict]:
    """Build minimal listing rows for the given symbols in the default market."""
    return [
        {"country": "brazil", "symbol": symbol, "name": symbol} for symbol in symbols
    ]


def weekdays(count: int, start: date = date(2022, 1, 3)) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start``."""
    days = (start + timedelta(offset) for offset in range(2 * count + 2))
    return [day for day in days if day.weekday() < 5][:count]


def make_quote_history(
    ticker: str, closes: Iterable[float | None], start: date = date(2022, 1, 3)
) -> list[dict]:
    """Build one quote per weekday from the given closing prices."""
    closes = list(closes)
    days = weekdays(len(closes), start)
    return [
        {"ticker": ticker, "date": day, "close": close, "volume": 100}
        for day, close in zip(days, closes)
    ]


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the feeds in a source directory."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            path = Path(source) / f"{feed}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(feed)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(source: str, name: str) -> pa.Table:
    """Run the named reference SQL statement against a source directory."""
    return run_sql(source, sql.build_statement(name))


def run_reference_sql_as_pandas(source: str, name: str) -> pd.DataFrame:
    """Return the result of `run_reference_sql` as a pandas DataFrame."""
    return run_reference_sql(source, name).to_pandas()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    frame = frame.select(*columns) if columns else frame
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared within ``tolerance``. Null and NaN are treated as distinct.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            table[name].to_numpy() for table in (actual, expected)
        )
        matches = (
            np.isclose(actual_values, expected_values, tolerance, tolerance)
            if name in float_cols
            else actual_values == expected_values
        )
        actual_null, expected_null = (
            table[name].is_null().to_numpy() for table in (actual, expected)
        )
        mismatches = np.flatnonzero(
            np.where(
                actual_null | expected_null, actual_null != expected_null, ~matches
            )
        )
        assert (
            not mismatches.size
        ), f"{name}: {actual.take(mismatches[:3]).to_pylist()} != {expected.take(mismatches[:3]).to_pylist()}"
