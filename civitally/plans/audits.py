"""Data quality audits for records the measures silently drop, double-count or misclassify."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.periods import days_between, start_of_day, quarter_start
from civitally.functions.text import equals_ignore_case_and_padding, normalize_text
from civitally.operators.joins import union_all
from civitally.operators.periods import aggregate_by_quarter, ledger_by_month
from civitally.plans import figures, selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.schemas import DEMOLITION_INSPECTIONS, LIEN_WAIVERS


def _first_reason(conditions: dict[str, Column]) -> Column:
    """Return the name of the first matching condition, or ``kept`` if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit("kept"),
    )


def case_exclusion_audit(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Label each case with its reason for exclusion from the turnaround measure, or ``kept``."""
    records = Records(spark, source)
    inspection_stats = (
        selections.filter_completed(records.inspections)
        .groupBy("case_id")
        .agg(
            F.count("*").alias("visits"),
            F.count("inspected_at").alias("dated_visits"),
            F.min("inspected_at").alias("first_at"),
        )
    )
    reason = _first_reason(
        {
            "deleted": F.expr("is_deleted IS NOT FALSE"),
            "other_division": ~F.col("division_id").eqNullSafe(
                rules.enforcement_division
            ),
            "no_description": F.isnull("is_test"),
            "test_record": F.col("is_test"),
            "not_inspected": F.isnull("visits"),
            "undated": F.expr("filed_at IS NULL OR dated_visits < visits"),
            "negative_age": days_between("filed_at", "first_at") < 0,
            "filed_too_early": F.col("filed_at") < start_of_day(rules.start_date),
            "inspected_too_late": F.to_date("first_at") > rules.run_date,
        }
    )
    cases = selections.with_test_flag(records.cases, rules)
    return cases.join(inspection_stats, "case_id", "left").select(
        "case_id", reason.alias("reason"), F.zeroifnull("visits").alias("visits")
    )


def permit_exclusion_audit(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Return each permit's staff-approval exclusion reason (or ``kept``) and issue event count."""
    in_division = equals_ignore_case_and_padding("division", rules.historic_division)
    reason = _first_reason(
        {
            "deleted": F.expr("is_deleted IS NOT FALSE"),
            "no_details": ~F.col("has_details"),
            "other_division": ~in_division.eqNullSafe(True),
            "no_description": F.isnull("is_test"),
            "test_record": F.col("is_test"),
            "not_issued": F.col("issue_events") == 0,
            "meeting": F.col("had_meeting"),
            "revision": F.col("was_returned"),
            "undated": F.isnull("days_to_approve"),
            "negative_days": F.col("days_to_approve") < 0,
        }
    )
    reviews = selections.get_permit_reviews(Records(spark, source), rules)
    return reviews.select("permit_id", reason.alias("reason"), "issue_events")


def ledger_reconciliation(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Reconcile each ledger with the database to find missing, duplicated or blank months."""
    records = Records(spark, source)
    database_totals = {
        DEMOLITION_INSPECTIONS: figures.monthly_inspections(records, rules),
        LIEN_WAIVERS: figures.monthly_compliance(records, rules),
    }
    return union_all(
        monthly.join(
            ledger_by_month(selections.get_ledger_entries(records, name)),
            "month_start",
            "full",
        )
        .fillna(0, ["database_rows", "ledger_rows"])
        .select(F.lit(name).alias("ledger"), "*")
        for name, monthly in database_totals.items()
    )


def judgment_wording_audit(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """List each judgment spelling and how the compliance and reset measures classify it."""
    records = Records(spark, source)
    reset_statuses = [rules.notice_reset, rules.reinspection_reset]
    reset_match = (
        F.when(F.col("status").isin(reset_statuses), "exact")
        .when(
            normalize_text("status").isin(
                [status.lower() for status in reset_statuses]
            ),
            "missed",
        )
        .otherwise("none")
    )
    return (
        selections.get_hearing_events(records, rules)
        .groupBy("case_id", "status")
        .agg(
            F.count("*").alias("uses"),
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
        )
        .join(selections.get_hearing_cases(records, rules), "case_id", "left_semi")
        .groupBy("status")
        .agg(
            F.sum("uses").alias("hearings"),
            F.count("*").alias("cases"),
            selections.is_compliance_judgment(rules)
            .eqNullSafe(True)
            .alias("counts_as_compliance"),
            reset_match.alias("reset_match"),
            F.to_date(F.min("first_at")).alias("first_used"),
            F.to_date(F.max("last_at")).alias("last_used"),
        )
        .withColumnRenamed("status", "judgment")
    )


def test_record_impact(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Count the test records included in each quarter's inspection and hearing totals."""
    records = Records(spark, source)
    inspections = figures.visits_with_pair_counts(records, rules).select(
        "case_id", "inspected_at", "pairs"
    )
    hearings = selections.get_hearing_events(records, rules).select(
        "case_id", "event_at", F.lit(1)
    )
    sources = {
        "inspections": (inspections, selections.get_activity_cases(records, rules)),
        "hearings": (hearings, selections.get_hearing_cases(records, rules)),
    }
    case_quarters = union_all(
        df.toDF("case_id", "at", "count")
        .groupBy("case_id", quarter_start("at").alias("quarter"))
        .agg(F.sum("count").alias("count"))
        .join(cases, "case_id")
        .select(F.lit(name).alias("source"), "quarter", "count", "is_test")
        for name, (df, cases) in sources.items()
    )
    return aggregate_by_quarter(
        case_quarters,
        "quarter",
        F.sum("count").alias("total_rows"),
        F.expr("sum(if(is_test, count, 0)) AS test_rows"),
        F.count_if("is_test").alias("test_cases"),
        keys=["source"],
    )


def measure_fault_impact(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Compare the published and fully corrected values of each measure with known defects.

    Either value is null if it is unknown or that version has no row for the quarter.
    """
    records = Records(spark, source)

    def compute_measures(rules: Rules, value_col: str) -> DataFrame:
        approvals = figures.average_approval_days(
            selections.get_staff_approval_events(records, rules)
        )
        stack_args = (
            "'6-3', initial_hearings, '6-4', notice_resets, '6-5', reinspection_resets"
        )
        measure_dfs = [
            figures.inspections(records, rules).selectExpr("yearqtr", "'6-2'", "value"),
            figures.first_hearings(records, rules).selectExpr(
                "yearqtr", f"stack(3, {stack_args})"
            ),
            figures.compliance(records, rules).selectExpr("yearqtr", "'6-7'", "value"),
            approvals.selectExpr("yearqtr", "'19-1'", "value"),
        ]
        return union_all(df.toDF("yearqtr", "index", value_col) for df in measure_dfs)

    return (
        union_all(
            [
                compute_measures(rules, "published"),
                compute_measures(rules.mended(), "mended"),
            ]
        )
        .groupBy("index", "yearqtr")
        .agg(F.max("published").alias("published"), F.max("mended").alias("mended"))
        .withColumn("difference", F.expr("mended - published"))
    )
