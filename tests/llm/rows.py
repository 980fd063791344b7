"""Helpers for building small test DataFrames."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "count",
    "cell",
    "key",
    "content",
    "vector",
    "tokens",
    "part",
    "_key_hash",
]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, adding the ``CONFLICTING_COLUMNS``."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows using ``make_df``."""
    return make_df(spark, rows, "doc_id long, text string")


def generate_random_words(rng: Random, count: int) -> list[str]:
    """Generate ``count`` random nonsense words."""
    return [
        "".join(rng.choices("bcdfgklmnprst", k=rng.randint(3, 7))) for _ in range(count)
    ]


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
