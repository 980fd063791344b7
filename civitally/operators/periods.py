"""Aggregation by calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName
from civitally.functions.aggregates import strict_sum, sum_or_zero
from civitally.functions.periods import month_start, quarter_label, quarter_start


def aggregate_by_quarter(
    df: DataFrame,
    time_col: ColumnOrName,
    *aggregates: Column,
    keys: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate by ``keys`` and ``yearqtr``. Rows with a null timestamp form a null quarter."""
    quarters = df.groupBy(*keys, quarter_start(time_col).alias("yearqtr")).agg(
        *aggregates
    )
    return quarters.withColumn("yearqtr", quarter_label("yearqtr"))


def sort_by_quarter(df: DataFrame) -> DataFrame:
    """Sort by ``yearqtr``, nulls last. Expects one row per quarter, so no shuffle is needed."""
    return df.coalesce(1).sortWithinPartitions(
        F.length("yearqtr").asc_nulls_last(), "yearqtr"
    )


def count_by_month(df: DataFrame, time_col: ColumnOrName, count: str) -> DataFrame:
    """Sum ``count`` as ``database_rows`` per ``month_start``, skipping null timestamps."""
    return (
        df.where(F.isnotnull(time_col))
        .groupBy(month_start(time_col).alias("month_start"))
        .agg(F.sum(count).alias("database_rows"))
    )


def ledger_by_month(ledger: DataFrame) -> DataFrame:
    """Count ``ledger_rows`` and sum ``amount`` per month. Any null amount makes the sum null."""
    return (
        ledger.where("ledger_month IS NOT NULL")
        .groupBy(month_start("ledger_month").alias("month_start"))
        .agg(F.count("*").alias("ledger_rows"), strict_sum("amount").alias("amount"))
    )


def add_ledger(
    monthly_counts: DataFrame, ledger: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Add a ledger to the result of ``count_by_month`` and sum the ``value`` by quarter.

    The default is an inner join on month, so unmatched months are dropped and a month's count is
    added once per ledger row. With ``keep_unmatched``, every count and every ledger row is added
    exactly once. In both modes, a null amount makes its quarter's value null.
    """
    how = "full" if keep_unmatched else "inner"
    months = monthly_counts.join(ledger_by_month(ledger), "month_start", how)
    if keep_unmatched:
        total = F.expr(
            "coalesce(database_rows, 0) + if(ledger_rows IS NULL, 0, amount)"
        )
    else:
        total = F.expr("database_rows * ledger_rows + amount")
    return aggregate_by_quarter(months, "month_start", strict_sum(total).alias("value"))


def fill_calendar(
    counts: DataFrame, key: str, period_col: str, dates: Column
) -> DataFrame:
    """Add a zero-filled row for each of ``dates`` that a key is missing.

    ``counts`` has one row per key and period, so group size is bounded by the calendar.
    Rows for periods outside ``dates`` are preserved.
    """
    value_columns = [name for name in counts.columns if name not in (key, period_col)]
    is_first = F.row_number().over(Window.partitionBy(key).orderBy(period_col)) == 1
    row_period = F.array(period_col)
    periods = F.when(F.col("_is_first"), F.concat(row_period, dates)).otherwise(
        row_period
    )
    return (
        counts.withColumn("_is_first", is_first)
        .select(key, *value_columns, F.posexplode(periods).alias("_index", period_col))
        .groupBy(key, period_col)
        .agg(
            *(
                sum_or_zero(F.when(F.col("_index") == 0, F.col(name))).alias(name)
                for name in value_columns
            )
        )
    )
