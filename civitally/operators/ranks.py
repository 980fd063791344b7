"""Exact percentiles and top-N rows for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName


def histogram(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``frequency``, cumulative ``rows_up_to`` and total ``group_rows`` per group and value.

    Intended for low-cardinality values, such as days. Rows are counted first, so that only each
    group's distinct values are sorted.
    """
    group_window = Window.partitionBy(*keys)
    frequencies = rows.groupBy(*keys, value).agg(F.count("*").alias("frequency"))
    return frequencies.withColumns(
        {
            "rows_up_to": F.sum("frequency").over(group_window.orderBy(value)),
            "group_rows": F.sum("frequency").over(group_window),
        }
    )


def histogram_percentile(value: str, percent: int) -> Column:
    """Aggregate a ``histogram`` to the value at rank ceil(``percent``% of the rows)."""
    return F.min(
        F.when(F.expr(f"rows_up_to * 100 >= group_rows * {percent}"), F.col(value))
    )


def histogram_mean(value: Column) -> Column:
    """Aggregate a ``histogram`` to the frequency-weighted mean of an integer or boolean column."""
    return F.sum(value.cast("bigint") * F.col("frequency")) / F.sum("frequency")


def top_n_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit to each input partition before the shuffle, so no task processes a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= count)
