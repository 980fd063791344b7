"""Helpers for comparing a DataFrame with DuckDB reference results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civitally.sources.schemas import SCHEMAS
from civitally.statements import load_statement


def connect_duckdb(
    data_dir: Path | str, *extra_tables: str
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in (*SCHEMAS, *extra_tables):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(name: str, data_dir: Path | str) -> list[tuple]:
    """Run the named SQL statement on the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(load_statement(name)).fetchall()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not left.equals(right):
            index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            left_row, right_row = (
                table.slice(index, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{field.name} differs: {left_row} and {right_row}")


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that ``actual`` matches the DuckDB result of ``sql`` on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())
