"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    return F.expr(" AND ".join(f"{left}.`{key}` <=> {right}.`{key}`" for key in keys))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    However, skew join optimization requires the join to have its own shuffle on both sides. It is
    skipped when a side is already partitioned by an earlier join or aggregate, or a later step could
    reuse the partitioning. Adding the key hash as a join key gives every lookup its own shuffles.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def filter_by_codes(
    df: DataFrame, codes: DataFrame, column: str, max_inline_codes: int = 200
) -> DataFrame:
    """Keep the rows whose ``column`` occurs in ``codes``, a lookup table that is usually tiny.

    Up to ``max_inline_codes`` codes are collected eagerly into an IN predicate, which is pushed down
    to the files or database to avoid reading other rows. Larger tables fall back to a semi join.
    """
    collected_codes = codes.select(column).take(max_inline_codes + 1)
    if len(collected_codes) > max_inline_codes:
        return lookup_join(df, codes, column, "left_semi").select(*df.columns)
    return df.where(F.col(column).isin([code for (code,) in collected_codes]))


def replicate_rows(
    df: DataFrame, count_col: str, key: str, batch_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), spreading large counts across tasks."""
    batches = df.withColumn(
        "_first", F.expr(f"explode(sequence(1, {count_col}, {batch_size}))")
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least({count_col}, _first + {batch_size - 1})))"
    )
    return (
        batches.repartition(key, "_first")
        .withColumn("_copy", copy_index)
        .select(*df.columns)
    )
