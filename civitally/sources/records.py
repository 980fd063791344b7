"""Unified access to the input tables across storage backends."""

from collections.abc import Iterable, Mapping
from itertools import chain
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from civitally.session import run_concurrently
from civitally.sources.database import Database
from civitally.sources.files import read_parquet_schema, is_folder
from civitally.sources.schemas import (
    SCHEMAS,
    SchemaError,
    conform_to_schema,
    find_schema_errors,
)
from civitally.sources.store import StoredTable


class Records:
    """Expose the city's tables as attributes, such as ``records.cases``, in their declared schemas.

    ``source`` is a directory of ``<table>.parquet`` files or stored tables, a ``Database``, a
    mapping from table names to DataFrames, or another ``Records``. Batch or streaming DataFrames
    passed by keyword override the source's tables. ``check`` validates each table on first access,
    so no job computes or publishes results from a table with missing columns.
    """

    def __init__(self, spark: SparkSession, source: "Source", **overrides: DataFrame):
        self.spark = spark
        self._sound: set[str] = set()
        if isinstance(source, Records):
            self._sound = source._sound - overrides.keys()
            source, overrides = source._source, {**source._given, **overrides}
        self._source = source
        self._given = overrides

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return self[table]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._sound:
            self.check([table])
        # The open-data portal occasionally changes the casing of its column names.
        if table == "demolitions":
            return conform_to_schema(self._open(table, declared=False), table)
        return self._open(table, declared=True)

    def check(self, tables: Iterable[str]) -> None:
        """Validate table schemas, raising ``SchemaError`` on missing columns or type mismatches.

        A declared column missing from a Parquet file would otherwise be read as all nulls.
        """

        def get_table_errors(table: str) -> list[str]:
            return find_schema_errors(table, self._open(table, declared=False).schema)

        tables = [table for table in tables if table not in self._sound]
        unverified_tables = [
            table for table in tables if not self._footer_is_as_declared(table)
        ]
        if errors := list(
            chain.from_iterable(
                run_concurrently(self.spark, get_table_errors, unverified_tables)
            )
        ):
            raise SchemaError("; ".join(errors))
        self._sound.update(tables)

    def _footer_is_as_declared(self, table: str) -> bool:
        """Check whether a plain Parquet input's footer matches its declared schema.

        A match avoids running a Spark job for schema inference.
        """
        path = f"{self._source}/{table}"
        is_file_source = (
            isinstance(self._source, str | PathLike) and table not in self._given
        )
        if not is_file_source or is_folder(self.spark, path):
            return False
        footer_schema = read_parquet_schema(self.spark, f"{path}.parquet") or []
        return set(to_arrow_schema(SCHEMAS[table])) == set(footer_schema)

    def _open(self, table: str, declared: bool) -> DataFrame:
        if table in self._given:
            return self._given[table]
        if isinstance(self._source, Mapping):
            return self._source[table]
        if isinstance(self._source, Database):
            return self._source.read(self.spark, table)
        path = f"{self._source}/{table}"
        schema = SCHEMAS[table] if declared else None
        if is_folder(self.spark, path):
            # Stored input tables use their first column as the merge key.
            return StoredTable(
                self.spark, path, SCHEMAS[table].names[:1], schema=schema
            ).read()
        return self.spark.read.load(f"{path}.parquet", "parquet", schema)


Source = str | PathLike | Database | Mapping[str, DataFrame] | Records
