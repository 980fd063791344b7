"""Aggregates with explicit null handling. Spark's built-in aggregates always skip nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName


def _has_no_nulls(col: ColumnOrName) -> Column:
    return F.count(col) == F.count("*")


def strict_sum(col: ColumnOrName) -> Column:
    """Return the sum, or null if any value is null, since the total is then unknown."""
    return F.when(_has_no_nulls(col), F.sum(col))


def strict_min(col: ColumnOrName) -> Column:
    """Return the minimum, or null if any value is null, since the missing value may be lower."""
    return F.when(_has_no_nulls(col), F.min(col))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Apply ``sum_or_zero`` to each named column, preserving its name."""
    return [sum_or_zero(name).alias(name) for name in names]
