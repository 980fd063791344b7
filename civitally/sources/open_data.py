"""Readers for exports from the city's open-data portal, in which every value is a string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civitally.sources.schemas import (
    SCHEMAS,
    SchemaError,
    conform_to_schema,
    lowercase_names,
)

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    # Preserve quoted empty strings, which default to null. Unquoted empty fields are still null.
    "nullValue": "\0",
}


def read_demolitions(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read an export in JSON Lines or CSV with a header as the ``demolitions`` table.

    Column names are case-insensitive and extra columns are ignored. The read fails if names collide
    when lowercased, or if a declared column is missing from the CSV header or from every JSON
    record. Prefer JSON Lines for large files because it is splittable.
    """
    readers = {"json": _read_json_lines, "csv": _read_csv}
    if file_format not in readers:
        raise ValueError(
            f"open data comes as {' or '.join(readers)}, not as {file_format}"
        )
    return readers[file_format](spark, str(path), "demolitions")


def _read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    header = spark.read.options(**_CSV_OPTIONS).csv(path).first()
    if header is None:
        raise SchemaError(f"{path} has no header")
    schema = StructType(
        [StructField(name, StringType()) for name in lowercase_names(header)]
    )
    # Disable enforceSchema so a file with a different header fails rather than loading by position.
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, header=True, enforceSchema=False
    )
    return conform_to_schema(df, table)


def _read_json_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    # Each record has its own keys, so they are lowercased and checked for collisions per record.
    normalized_map = F.when(
        F.size(F.array_distinct("names")) == F.size("names"),
        F.map_from_arrays("names", F.map_values("line")),
    ).otherwise(
        F.raise_error(F.expr("'column names collide in lower case: ' || string(names)"))
    )
    parsed_df = (
        spark.read.text(path)
        .where("trim(value) != ''")
        .select(
            F.from_json("value", "MAP<STRING, STRING>", {"mode": "FAILFAST"}).alias(
                "line"
            )
        )
        .withColumn(
            "names", F.transform(F.map_keys("line"), lambda name: F.lower(name))
        )
        .select(normalized_map.alias("cells"))
    )
    columns = SCHEMAS[table].names
    presence_flags = parsed_df.agg(
        *(F.bool_or(F.map_contains_key("cells", name)) for name in columns)
    ).first()
    if missing := [
        name for name, is_present in zip(columns, presence_flags) if is_present is False
    ]:
        raise SchemaError(f"{table} lacks {', '.join(missing)}")
    return parsed_df.select(*(F.col("cells")[name].alias(name) for name in columns))
