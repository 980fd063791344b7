"""Helpers for building input tables from inline CSV or Python rows."""

import io
import textwrap
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from civitally.sources.schemas import SCHEMAS


def make_arrow_table(table_name: str, rows: str | list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input.

    Empty cells and missing columns become null. Columns outside the schema are ignored.
    """
    schema = to_arrow_schema(SCHEMAS[table_name])
    if isinstance(rows, str):
        options = pa.csv.ConvertOptions(
            column_types=schema, null_values=[""], strings_can_be_null=True
        )
        csv_buffer = io.BytesIO(textwrap.dedent(rows).lstrip().encode())
        rows = pa.csv.read_csv(csv_buffer, convert_options=options).to_pylist()
    return pa.Table.from_pylist(rows, schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: str | list[dict]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, tables: dict[str, str | list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        arrow_table = make_arrow_table(table_name, tables.get(table_name, []))
        pa.parquet.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a small DataFrame into a dict mapping unique keys to a value or tuple of values."""
    rows = df.select(key_col, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_col} repeats"
    return values_by_key
