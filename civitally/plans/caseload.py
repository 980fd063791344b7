"""Caseload analysis: filing volume, milestones, aging and outcomes, overall and by district."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.aggregates import sum_columns
from civitally.functions.periods import date_sequence, days_between, start_of_day
from civitally.operators.joins import union_all
from civitally.operators.periods import aggregate_by_quarter, fill_calendar
from civitally.plans import figures, selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source


def case_milestones(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Return the dates of each case's first inspection, hearing and compliance judgment."""
    records = Records(spark, source)
    event_date = F.to_date("event_at")
    hearing_stats = (
        selections.get_hearing_events(records, rules)
        .groupBy("case_id")
        .agg(
            F.count("event_at").alias("hearings"),
            F.min(event_date).alias("heard_on"),
            F.min(F.when(selections.is_compliance_judgment(rules), event_date)).alias(
                "complied_on"
            ),
        )
    )
    return (
        selections.get_enforcement_cases(records, rules)
        .join(selections.summarize_inspections_by_case(records), "case_id", "left")
        .join(hearing_stats, "case_id", "left")
        .selectExpr(
            "case_id",
            "date(filed_at) AS filed_on",
            "inspected_on",
            "heard_on",
            "complied_on",
            "coalesce(inspections, 0) AS inspections",
            "coalesce(hearings, 0) AS hearings",
            """CASE WHEN complied_on IS NOT NULL THEN 'complied'
                    WHEN heard_on IS NOT NULL THEN 'heard'
                    WHEN inspected_on IS NOT NULL THEN 'inspected'
                    ELSE 'filed' END AS stage""",
        )
    )


def filing_cohort_funnel(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    horizons: tuple[int, ...] = (30, 90, 180, 365),
) -> DataFrame:
    """Count the cases in each quarterly cohort that reached each milestone within each horizon.

    A case is included in a horizon only if it is at least that many days old on the run date.
    """
    eligible_cases = (
        case_milestones(spark, source, rules)
        .where(F.col("filed_on") >= rules.start_date)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .where(F.date_add("filed_on", "horizon_days") <= rules.run_date)
    )
    milestones = ("inspected", "heard", "complied")
    return aggregate_by_quarter(
        eligible_cases,
        "filed_on",
        F.count("*").alias("cases"),
        *(
            F.expr(
                f"count_if(datediff({milestone}_on, filed_on) BETWEEN 0 AND horizon_days) AS {milestone}"
            )
            for milestone in milestones
        ),
        keys=["horizon_days"],
    ).select("yearqtr", "horizon_days", "cases", *milestones)


def district_scorecard(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Aggregate turnaround, initial hearings and compliance by council district and quarter."""
    records = Records(spark, source)
    inspected_cases = selections.with_district(
        selections.get_inspected_cases(records, rules), records
    )
    conditions = {
        "hearings": F.lit(True),
        "compliance_hearings": selections.is_compliance_judgment(rules),
    }
    monthly_hearings = figures.case_months(records, rules, conditions).where(
        "month IS NOT NULL"
    )
    count_cols = ["initial_hearings", "compliance_hearings"]
    activity = union_all(
        [
            inspected_cases.selectExpr(
                "council_district", "date(inspected_at) AS day", "age_in_days"
            ),
            monthly_hearings.selectExpr(
                "council_district", "month AS day", *count_cols
            ),
        ]
    )
    return aggregate_by_quarter(
        activity,
        "day",
        F.count("age_in_days").alias("inspected_cases"),
        F.avg("age_in_days").alias("mean_age"),
        *sum_columns(*count_cols),
        keys=["council_district"],
    )


def open_case_aging(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    stalled_after: int = 180,
) -> DataFrame:
    """Bucket open cases by age and count those with no event for ``stalled_after`` days."""
    records = Records(spark, source)
    run_date = F.lit(rules.run_date)
    active_cases = (
        selections.filter_completed(records.case_events)
        .where(
            F.col("event_at") >= start_of_day(rules.run_date - timedelta(stalled_after))
        )
        .where(F.col("event_at") < start_of_day(rules.run_date + timedelta(1)))
        .select("case_id")
        .distinct()
        .withColumn("is_active", F.lit(True))
    )
    open_cases = (
        selections.get_enforcement_cases(records, rules)
        .withColumn("age", days_between("filed_at", run_date))
        .where("NOT is_closed AND age >= 0")
    )
    age_band = F.expr("""CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                WHEN age <= 365 THEN '91-365' ELSE 'over 365' END""")
    is_stalled = (F.col("age") > stalled_after) & F.isnull("is_active")
    return (
        selections.with_district(open_cases, records)
        .join(active_cases, "case_id", "left")
        .groupBy("council_district", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_cases"),
            F.count_if(is_stalled).alias("stalled_cases"),
            F.max("age").alias("oldest_days"),
        )
    )


def filing_surges(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    usual_weeks: int = 13,
    least_filed: int = 5,
) -> DataFrame:
    """Flag weeks in which a district's complaint count was more than twice its baseline.

    The baseline is the rolling median of the preceding ``usual_weeks`` weeks. Only complete
    Monday-to-Sunday weeks between the start date and the run date are returned.
    """
    records = Records(spark, source)
    first_week = rules.start_date + timedelta(-rules.start_date.weekday() % 7)
    last_week = rules.run_date - timedelta(rules.run_date.weekday() + 7)
    cases = selections.filter_not_deleted(records.cases).where("filed_at IS NOT NULL")
    weekly_counts = (
        selections.with_district(cases, records)
        .groupBy("council_district", F.trunc("filed_at", "week").alias("week_start"))
        .agg(F.count("*").alias("filed"))
    )
    weeks = date_sequence(
        first_week - timedelta(weeks=usual_weeks), last_week, "7 days"
    )
    week_window = Window.partitionBy("council_district").orderBy("week_start")
    trailing_counts = F.collect_list("filed").over(
        week_window.rowsBetween(-usual_weeks, -1)
    )
    return (
        fill_calendar(weekly_counts, "council_district", "week_start", weeks)
        .withColumn(
            "usual", F.get(F.sort_array(trailing_counts), (usual_weeks - 1) // 2)
        )
        .where(F.col("week_start").between(first_week, last_week))
        .withColumn(
            "is_surge", (F.col("filed") >= least_filed) & F.expr("filed > 2 * usual")
        )
    )


def time_to_compliance(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Compute each district's Kaplan-Meier curve for days from filing to compliance.

    Cases that have not complied by the run date are right-censored at that date.
    """
    records = Records(spark, source)
    compliance_dates = (
        selections.get_hearing_events(records, rules)
        .where(selections.is_compliance_judgment(rules))
        .selectExpr("case_id", "date(event_at) AS complied_on")
        .where(F.col("complied_on") <= rules.run_date)
        .distinct()
    )
    outcomes = (
        selections.get_hearing_cases(records, rules)
        .withColumn("filed_on", F.to_date("filed_at"))
        .where(F.col("filed_on").between(rules.start_date, rules.run_date))
        .join(compliance_dates, "case_id", "left")
        .groupBy("case_id", "council_district", "filed_on")
        .agg(
            F.expr(
                "min(complied_on) FILTER (WHERE complied_on >= filed_on) AS complied_on"
            )
        )
    )
    duration_days = days_between(
        "filed_on", F.coalesce("complied_on", F.lit(rules.run_date))
    )
    district_window = Window.partitionBy("council_district")
    conditional_survival = F.expr("1 - complied / at_risk")
    return (
        outcomes.groupBy("council_district", duration_days.alias("days"))
        .agg(F.count("complied_on").alias("complied"), F.count("*").alias("ended"))
        .withColumn(
            "at_risk", F.sum("ended").over(district_window.orderBy(F.desc("days")))
        )
        .where("complied > 0")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(district_window.orderBy("days")),
        )
        .drop("ended")
    )
