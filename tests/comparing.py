"""Helpers for running the reference SQL queries and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tailgauge.plain_sql import build_sql_query
from tailgauge.schemas import INPUT_TABLES

RELATIVE_TOLERANCE = 1e-9

# Monetary amounts need a looser tolerance because they are differences of values in the millions.
# All other values are returns, ratios or probabilities.
MONEY_COLUMN_KEYWORDS = ("usd", "effect", "size", "amount", "currency")
MONEY_TOLERANCE, RATIO_TOLERANCE = 1e-7, 1e-13


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def get_reference_rows(
    query_name: str, data_dir: str, where: str = "true"
) -> list[dict]:
    return run_sql(f"{build_sql_query(query_name)} WHERE {where}", data_dir).to_pylist()


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> int:
    """Assert that `result` matches the reference query's output and return the number of rows compared."""
    expected = run_sql(build_sql_query(query_name), data_dir)
    assert_same_rows(result.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    _assert_close(
        actual.column_names,
        _to_tuples(_cast_dates_to_string(actual)),
        _to_tuples(_cast_dates_to_string(expected)),
    )


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    _assert_close(result.columns, _to_tuples(result.toArrow()), list(expected))


def _cast_dates_to_string(table: pa.Table) -> pa.Table:
    """Cast date columns to strings, because the week containing `date.min` starts outside Python's date range."""
    fields = [
        field.with_type(pa.string()) if field.type == pa.date32() else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _assert_close(
    column_names: Sequence[str], actual: list[Sequence], expected: list[Sequence]
) -> None:
    tolerances = [
        (
            MONEY_TOLERANCE
            if any(word in name for word in MONEY_COLUMN_KEYWORDS)
            else RATIO_TOLERANCE
        )
        for name in column_names
    ]
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: Sequence) -> list:
        values = [
            (value is None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]
        return [value for i, value in enumerate(values) if i not in float_indices] + [
            values[i] for i in sorted(float_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        for name, tolerance, a, b in zip(
            column_names, tolerances, actual_row, expected_row, strict=True
        ):
            are_numbers = isinstance(a, float) and b is not None
            is_close = are_numbers and math.isclose(
                a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=tolerance
            )
            assert (
                a == b or is_close
            ), f"{name} differs ({len(actual)} rows for {len(expected)}):\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
