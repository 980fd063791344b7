"""Tests that sketch and sample estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import DataFrame

from civitally import Records, StoredTable
from civitally.plans import events, hearings, inspections
from civitally.statements import load_statement
from tests.compare import assert_same_rows, connect_duckdb, run_reference_sql
from tests.tables import make_input_df


def get_hearing_values(column: str, source_dir: str) -> dict:
    return dict(
        connect_duckdb(source_dir)
        .sql(load_statement("hearings"))
        .select("event_id", column)
        .fetchall()
    )


@pytest.mark.parametrize("tables", ["large", "messy"])
def test_active_cases_are_estimated_from_compact_monthly_sketches(
    spark, request, tmp_path, tables
):
    source_dir = request.getfixturevalue(tables)
    exact = run_reference_sql("exact_active_cases", source_dir)
    estimates = events.approx_active_cases(spark, source_dir, output=tmp_path).collect()
    assert {row[:3]: row.active_cases for row in estimates} == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }
    sketches = StoredTable(spark, tmp_path / "monthly_case_sketches").read()
    assert sketches.selectExpr("max(length(cases))").first()[0] < 17_000


def assert_heavy_hitters_within_bounds(
    estimates_df: DataFrame, exact: list[tuple]
) -> None:
    estimates = {row[:3]: row.estimated_events for row in estimates_df.collect()}
    counts = {row[:3]: row[3] for row in exact}
    assert estimates.keys() >= {
        key for key, count in counts.items() if 100 * count >= key[2]
    }
    for (month, case_id, month_events), estimate in estimates.items():
        assert 100 * estimate >= month_events
        assert (
            0 <= estimate - counts[month, case_id, month_events] <= month_events / 400
        )


@pytest.mark.parametrize("tables", ["typical", "large", "messy"])
def test_busiest_cases_include_all_heavy_hitters(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    df = events.approx_busiest_cases(spark, source_dir)
    assert_heavy_hitters_within_bounds(
        df, run_reference_sql("case_events_by_month", source_dir)
    )


def test_busiest_cases_when_cardinality_exceeds_sketch_capacity(spark):
    # Fifty cases each have exactly 1% of the events; the remaining events have unique case IDs.
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 100 < 50, id % 100, id) AS case_id",
        "TIMESTAMP_NTZ '2015-01-05' AS event_at",
        "false AS is_deleted",
    )
    df = make_input_df(spark, "case_events", []).unionByName(
        df, allowMissingColumns=True
    )
    exact = [(date(2015, 1, 1), case_id, 200_000, 2_000) for case_id in range(50)]
    assert_heavy_hitters_within_bounds(
        events.approx_busiest_cases(spark, {"case_events": df}), exact
    )


@pytest.mark.parametrize("tables", ["typical", "messy"])
def test_audit_sample_is_stratified_and_deterministic(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    quarters = get_hearing_values("yearqtr", source_dir)
    sample = hearings.hearing_audit_sample(spark, source_dir)
    samples_by_quarter = defaultdict(list)
    for row in sample.collect():
        samples_by_quarter[row.yearqtr].append(row)

    assert samples_by_quarter.keys() == set(quarters.values())
    for quarter, size in Counter(quarters.values()).items():
        rows = samples_by_quarter[quarter]
        assert sorted(row.draw for row in rows) == list(range(1, min(size, 25) + 1))
        assert len({row.event_id for row in rows}) == len(rows)
        assert {
            (quarters[row.event_id], row.stratum_size, row.weight) for row in rows
        } == {(quarter, size, size / len(rows))}

    shuffled = Records(
        spark,
        source_dir,
        case_events=Records(spark, source_dir).case_events.repartition(5),
    )
    assert_same_rows(hearings.hearing_audit_sample(spark, shuffled), sample)


def test_audit_sample_approximates_judgment_distribution(spark, typical):
    statuses = get_hearing_values("status", typical)
    weighted_counts = Counter()
    for row in hearings.hearing_audit_sample(spark, typical).collect():
        weighted_counts[statuses[row.event_id]] += row.weight
    for status, hearing_count in Counter(statuses.values()).items():
        assert abs(weighted_counts[status] - hearing_count) <= 0.1 * len(statuses)
