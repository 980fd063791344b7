"""Inspection turnaround and volume reports that supplement the published quarterly figures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.aggregates import sum_or_zero, sum_columns
from civitally.functions.periods import (
    date_sequence,
    days_between,
    quarter_label,
    quarter_start,
)
from civitally.operators.joins import union_all
from civitally.operators.periods import aggregate_by_quarter, fill_calendar
from civitally.operators.ranks import histogram, histogram_percentile
from civitally.plans import figures, selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.schemas import DEMOLITION_INSPECTIONS

TARGET_DAYS = 30


def first_and_latest_inspection(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Return the first and latest dated inspection for each non-deleted case in any division."""
    records = Records(spark, source)
    inspection = F.struct("inspected_at", "inspection_id")
    per_case = (
        selections.get_dated_inspections(records)
        .groupBy("case_id")
        .agg(
            F.count("*").alias("inspections"),
            F.min(inspection).alias("first"),
            F.max(inspection).alias("latest"),
        )
    )
    cases = selections.filter_not_deleted(records.cases)
    return cases.join(per_case, "case_id", "left").selectExpr(
        "case_id",
        "coalesce(inspections, 0) AS inspections",
        "first.inspection_id AS first_inspection_id",
        "first.inspected_at AS first_at",
        "latest.inspection_id AS latest_inspection_id",
        "latest.inspected_at AS latest_at",
    )


def inspections_total_corrected(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Count distinct inspections by quarter, excluding test cases and keeping unmatched months."""
    records = Records(spark, source)
    monthly = figures.monthly_inspections(records, rules.mended()).toDF(
        "month", "inspections"
    )
    ledger = selections.get_ledger_entries(records, DEMOLITION_INSPECTIONS).where(
        "ledger_month IS NOT NULL"
    )
    ledger_amounts = ledger.selectExpr(
        "ledger_month AS month", "amount AS ledger_amount"
    )
    combined = union_all([monthly, ledger_amounts])
    quarterly = aggregate_by_quarter(
        combined, "month", *sum_columns("inspections", "ledger_amount")
    )
    return quarterly.withColumn("value", F.expr("inspections + ledger_amount"))


def inspection_backlog(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Reconstruct each district's daily backlog of cases awaiting a first inspection.

    A case that was never inspected stays in the backlog even if it has been closed.
    """
    records = Records(spark, source)
    cases = selections.get_enforcement_cases(records, rules).where(
        "filed_at IS NOT NULL"
    )
    daily_changes = (
        selections.with_district(cases, records)
        .join(selections.summarize_inspections_by_case(records), "case_id", "left")
        .selectExpr(
            "council_district",
            "date(filed_at) AS joins_on",
            "if(inspected_on < date(filed_at), date(filed_at), inspected_on) AS leaves_on",
        )
        .selectExpr(
            "council_district",
            "stack(2, joins_on, 1, 0, leaves_on, 0, 1) AS (report_date, arrived, cleared)",
        )
        .groupBy("council_district", "report_date")
        .agg(*sum_columns("arrived", "cleared"))
        .where("report_date IS NOT NULL")
    )
    date_spine = date_sequence(rules.start_date, rules.run_date)
    cumulative_window = Window.partitionBy("council_district").orderBy("report_date")
    return (
        fill_calendar(daily_changes, "council_district", "report_date", date_spine)
        .withColumn("waiting", F.expr("sum(arrived - cleared)").over(cumulative_window))
        .where(F.col("report_date").between(rules.start_date, rules.run_date))
    )


def rolling_inspection_turnaround(
    spark: SparkSession, source: Source, rules: Rules = Rules(), span_days: int = 90
) -> DataFrame:
    """Compute daily turnaround over a trailing ``span_days`` window, including the report date."""
    daily = (
        selections.get_inspected_cases(Records(spark, source), rules)
        .groupBy(F.to_date("inspected_at").alias("day"))
        .agg(
            F.count("*").alias("cases"),
            F.sum("age_in_days").alias("days"),
            F.count_if(F.col("age_in_days") <= TARGET_DAYS).alias("on_time"),
        )
    )
    report_dates = F.explode(F.sequence("day", F.date_add("day", span_days - 1))).alias(
        "report_date"
    )
    date_spine = F.explode(date_sequence(rules.start_date, rules.run_date)).alias(
        "report_date"
    )
    return (
        union_all([daily.select("*", report_dates), spark.range(1).select(date_spine)])
        .where(F.col("report_date") <= rules.run_date)
        .groupBy("report_date")
        .agg(
            sum_or_zero("cases").alias("cases"),
            F.expr("sum(days) / sum(cases) AS mean_age"),
            F.expr("sum(on_time) / sum(cases) AS within_30_days"),
        )
    )


def reinspection_intervals(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Summarize the days between a case's consecutive inspections, by district and quarter.

    Same-day inspections are deduplicated, which also bounds each case's window partition to one
    row per day.
    """
    records = Records(spark, source)
    cases = selections.exclude_test_records(
        selections.get_enforcement_cases(records, rules), rules.test_pattern
    )
    previous_date = F.lag("day").over(Window.partitionBy("case_id").orderBy("day"))
    reinspections = (
        selections.get_dated_inspections(records)
        .selectExpr("case_id", "date(inspected_at) AS day")
        .where(F.col("day").between(rules.start_date, rules.run_date))
        .distinct()
        .withColumns(
            {
                "days": days_between(previous_date, "day"),
                "quarter": quarter_start("day"),
            }
        )
        .where("days IS NOT NULL")
        .join(selections.with_district(cases, records), "case_id")
    )
    return aggregate_by_quarter(
        histogram(reinspections, ["council_district", "quarter"], "days"),
        "quarter",
        F.sum("frequency").alias("reinspections"),
        histogram_percentile("days", 50).alias("p50_days"),
        histogram_percentile("days", 90).alias("p90_days"),
        keys=["council_district"],
    )


def approx_inspection_quantiles(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate p50, p90 and p99 turnaround by quarter, with an ``all`` rollup row.

    Each estimate is an observed age whose relative rank error is at most ``rank_error``.
    """
    quantiles = F.percentile_approx(
        "age_in_days", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        selections.get_inspected_cases(Records(spark, source), rules)
        .withColumn("quarter", quarter_start("inspected_at"))
        .rollup("quarter")
        .agg(F.count("*").alias("cases"), quantiles.alias("days"))
        .withColumn("yearqtr", F.coalesce(quarter_label("quarter"), F.lit("all")))
        .selectExpr(
            "yearqtr",
            "cases",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )
