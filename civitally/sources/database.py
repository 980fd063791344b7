"""Parallel reads of the operational tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from civitally.sources.schemas import SCHEMAS, conform_to_schema

# These tables use their parent's partition bounds, since one outlier ID would skew their own.
_PARENT_TABLES = {"permit_events": "permits", "permit_meetings": "permits"}
# Dialect-specific SQL that formats a timestamp as an ISO string, keyed by JDBC URL scheme.
_TIMESTAMP_TO_STRING_SQL = {
    "sqlserver": "CONVERT(VARCHAR(32), {column}, 121)",
    "jtds": "CONVERT(VARCHAR(32), {column}, 121)",
    "mysql": "CAST({column} AS CHAR)",
    "mariadb": "CAST({column} AS CHAR)",
    "oracle": "TO_CHAR(CAST({column} AS TIMESTAMP), 'YYYY-MM-DD HH24:MI:SS.FF6')",
}
_DEFAULT_TIMESTAMP_TO_STRING_SQL = "CAST({column} AS VARCHAR(32))"


@dataclass(frozen=True)
class Database:
    """JDBC source for the operational tables.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``relations`` maps an
    input to its source table, view or aliased subquery where the names differ. Each table is read
    in at most ``connections`` partitions, each covering a key range of at least ``min_range``.

    JDBC interprets timestamps in the JVM's time zone, which would shift them. They are fetched
    as ISO strings instead, using the SQL dialect inferred from the URL. ``time_as_text``
    overrides the conversion with a SQL template containing ``{column}``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    min_range: int = 50_000
    time_as_text: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table and conform it to its declared schema, casting 0/1 flags to booleans.

        Only base tables are read, so joins run in Spark and not on the database.
        """
        reader = self._reader(spark, self.query(table))
        return conform_to_schema(reader.load(**self._key_ranges(spark, table)), table)

    def query(self, table: str) -> str:
        """Build the SELECT statement for a table."""
        columns = ", ".join(self._fetched(column) for column in SCHEMAS[table])
        return f"SELECT {columns} FROM {self._relation(table)}"

    def _relation(self, table: str) -> str:
        return self.relations.get(table, table)

    def _fetched(self, column: StructField) -> str:
        if isinstance(column.dataType, TimestampNTZType):
            scheme = self.url.lower().removeprefix("jdbc:").partition(":")[0]
            cast_template = self.time_as_text or _TIMESTAMP_TO_STRING_SQL.get(
                scheme, _DEFAULT_TIMESTAMP_TO_STRING_SQL
            )
            return f"{cast_template.format(column=column.name)} AS {column.name}"
        return column.name

    def _reader(self, spark: SparkSession, query: str) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options}
        return spark.read.format("jdbc").options(
            url=self.url, dbtable=f"({query}) q", **options
        )

    def _key_ranges(self, spark: SparkSession, table: str) -> dict:
        """Build JDBC partitioning options. Null and out-of-range keys go to the edge partitions."""
        key = SCHEMAS[table][0]
        relation = self._relation(_PARENT_TABLES.get(table, table))
        if not isinstance(key.dataType, LongType):
            return {}
        query = f"SELECT MIN({key.name}) AS {key.name}, MAX({key.name}) AS highest FROM {relation}"
        bounds = self._reader(spark, query).load()
        lower_bound, upper_bound = bounds.first()
        if lower_bound is None:
            return {}
        return {
            # Use the key column's name with the casing returned by the database.
            "partitionColumn": bounds.columns[0],
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": max(
                1,
                min(self.connections, int(upper_bound - lower_bound) // self.min_range),
            ),
        }
