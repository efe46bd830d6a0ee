"""Helpers to run the reference SQL in DuckDB and compare tables regardless of row order."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from geovalue.plans.statements import load_statements

STATEMENTS = load_statements()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).arrow().read_all()


@cache
def sql_result(name: str, data_dir: str) -> pa.Table:
    """Return the result of the named SQL statement, or the input table with that name."""
    return run_sql(STATEMENTS.get(name, f"SELECT * FROM {name}"), data_dir)


def sql_frame(name: str, data_dir: str) -> pd.DataFrame:
    """Return `sql_result` as a pandas DataFrame, with decimals as floats and dates as timestamps."""
    table = sql_result(name, data_dir)
    decimal_casts = {
        field.name: float for field in table.schema if pa.types.is_decimal(field.type)
    }
    return table.to_pandas(date_as_object=False).astype(decimal_casts)


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_column_equal(
    actual: pa.Array, expected: pa.Array, name: str, rtol: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"sizes differ in {name}"
        _assert_column_equal(actual.flatten(), expected.flatten(), name, rtol)
    elif pa.types.is_floating(actual.type):
        arrays = (
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        )
        # Lengths in metres lose precision because they are differences of coordinates in the millions.
        atol = 1e-6 if name.endswith("_m") else rtol
        np.testing.assert_allclose(*arrays, rtol=rtol, atol=atol, err_msg=name)
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        raise AssertionError(f"{name}: {next((a, b) for a, b in pairs if a != b)}")


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table | pd.DataFrame | list[dict], rtol: float = 1e-9
) -> None:
    """Assert equal columns and equal rows, with a tolerance for floating-point values only."""
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(
            expected[actual.column_names], preserve_index=False
        )
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(expected, schema)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected.cast(schema))
    for name in actual.column_names:
        columns = actual[name].combine_chunks(), expected[name].combine_chunks()
        _assert_column_equal(*columns, name, rtol)
