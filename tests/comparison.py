"""Helpers for order-insensitive row comparison and for running DuckDB SQL over a folder of Parquet tables."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from epispark.plans.catalog import equivalent_sql, with_cleaned_table_ctes
from epispark.schemas import ALL_FEEDS


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for feed in ALL_FEEDS:
            if (path := Path(folder, f"{feed.name}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(feed.name)
        return conn.sql(sql).to_arrow_table()


def query_cleaned_tables(folder: str, query: str) -> list[tuple]:
    return rows(run_sql(folder, with_cleaned_table_ctes(query)))


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            (
                values.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(values.type)
                else values
            )
            for values in result.columns
        )
        result = zip(*(values.to_pylist() for values in columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, job_name: str, folder: str
) -> None:
    expected = run_sql(folder, equivalent_sql(job_name))
    assert (
        actual.schema.names == expected.column_names
    ), f"got {actual.schema.names}, expected {expected.column_names}"
    assert_same_rows(actual, expected)


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        value = round(value, 6)
    return (
        value is not None,
        value.isoformat() if isinstance(value, datetime) else value,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
