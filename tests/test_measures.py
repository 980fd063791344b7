"""Tests for published measures on the small city dataset against hand-calculated results."""

from dataclasses import replace
from datetime import date

import pytest

from civitally import Rules
from civitally.plans.figures import average_approval_days
from tests.tables import collect_by_key

RULES = Rules(run_date=date(2015, 7, 15))
Q1, Q2, Q3 = "2015 Q1", "2015 Q2", "2015 Q3"


def collect_by_quarter(df) -> dict:
    return collect_by_key(
        df, "yearqtr", *(name for name in ("value", "count") if name in df.columns)
    )


def test_average_approval_days_rounds_half_to_even(spark):
    # Each year has 20 permits: (year - 2000) are approved in one day and the rest in zero days.
    permits = spark.range(20, 200).selectExpr(
        "make_date(2000 + id DIV 20, 1, 1) AS issued_at",
        "int(id % 20 < id DIV 20) AS days_to_approve",
    )
    means = collect_by_key(average_approval_days(permits), "yearqtr", "value")
    assert [means[f"{year} Q1"] for year in range(2001, 2010, 2)] == [
        0.0,
        0.2,
        0.2,
        0.4,
        0.4,
    ]
