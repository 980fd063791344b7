"""Boundary-value tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from civitally.functions import aggregates, periods, text
from tests.tables import collect_by_key

TEXT_CASES = {
    text.parse_whole_number: {
        " -12 ": -12,
        "999999999": 999_999_999,
        **dict.fromkeys(["1000000000", "+1", "2.5", "7\n", "\t7", "٣", "", None]),
    },
    text.parse_leading_date: {
        "2012-02-29": date(2012, 2, 29),
        "2015-01-159": date(2015, 1, 15),
        **dict.fromkeys(
            ["2015-02-29", "2015-1-5", " 2015-01-15", "2015", "0000-01-01", None]
        ),
    },
    text.tidy_address: {
        " 1  ÉLM   St ": "1 élm st",
        "1\tElm": "1\telm",
        "  ": None,
        None: None,
    },
    text.is_blank: {" NA ": True, "": True, None: True, "na": False, "\t": False},
    text.words: {"Café, 2 DOORS\nup": ["café", "doors", "up"], "?": [], None: None},
}
TIME_CASES = {
    periods.time_of_day: {
        datetime(2015, 3, 8, 2, 30, 0, 129_999): "02:30:00.129",
        datetime(2015, 1, 1, 23, 59, 59, 500_000): "23:59:59.500",
        datetime(1900, 1, 1): "00:00:00.000",
        None: None,
    },
    periods.quarter_label: {datetime(2015, 3, 31, 23, 59): "2015 Q1", None: None},
    periods.epoch_micros: {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(2015, 3, 8, 2, 30): 1_425_781_800_000_000,
        None: None,
    },
}


@pytest.mark.parametrize("function", [*TEXT_CASES, *TIME_CASES])
def test_expression_handles_boundary_values(spark, function):
    expected = (TEXT_CASES | TIME_CASES)[function]
    schema = "cell STRING" if function in TEXT_CASES else "cell TIMESTAMP_NTZ"
    df = spark.createDataFrame([(value,) for value in expected], schema)
    assert (
        collect_by_key(df.withColumn("result", function("cell")), "cell", "result")
        == expected
    )


def test_aggregate_null_handling(spark):
    input_df = spark.createDataFrame(
        [("full", 1), ("full", 2), ("holed", 3), ("holed", None), ("blank", None)],
        ["k", "v"],
    )
    result_df = input_df.groupBy("k").agg(
        aggregates.strict_sum("v").alias("strict_sum"),
        aggregates.strict_min("v").alias("strict_min"),
        aggregates.sum_or_zero("v").alias("sum_or_zero"),
    )
    assert collect_by_key(result_df, *result_df.columns) == {
        "full": (3, 1, 3),
        "holed": (None, None, 3),
        "blank": (None, None, 0),
    }


def test_date_sequence_is_empty_when_end_precedes_start(spark):
    dates = periods.date_sequence(date(2015, 1, 2), date(2015, 1, 1))
    assert spark.range(1).select(F.size(dates)).first()[0] == 0
