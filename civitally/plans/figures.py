"""Quarterly aggregations for the measures, shared by the batch and streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions.aggregates import sum_or_zero, sum_columns
from civitally.functions.periods import month_start
from civitally.functions.text import (
    parse_leading_date,
    parse_whole_number,
    normalize_text,
)
from civitally.operators.periods import add_ledger, aggregate_by_quarter, count_by_month
from civitally.operators.timeline import earliest_counts
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records
from civitally.sources.schemas import DEMOLITION_INSPECTIONS, LIEN_WAIVERS

RESET_COUNTS = ("notice_resets", "reinspection_resets")
HEARING_COUNTS = ("initial_hearings", *RESET_COUNTS, "unjudged")


def turnaround(records: Records, rules: Rules) -> DataFrame:
    """Return the mean days to first inspection and the case count, by inspection quarter."""
    return aggregate_by_quarter(
        selections.get_inspected_cases(records, rules),
        "inspected_at",
        F.avg("age_in_days").alias("value"),
        F.count("*").alias("count"),
    )


def monthly_counts(
    df: DataFrame, time_col: str, count: Column, cases: DataFrame
) -> DataFrame:
    """Count the rows matching ``cases`` by month, pre-aggregating by case before the join."""
    per_case = df.groupBy("case_id", month_start(time_col).alias("month")).agg(
        count.alias("count")
    )
    return count_by_month(
        per_case.join(cases, "case_id", "left_semi"), "month", "count"
    )


def visits_with_pair_counts(records: Records, rules: Rules) -> DataFrame:
    """Return the ``get_inspections_in_period`` rows that have events, with a ``pairs`` count.

    Events are aggregated before the join to avoid producing a row per inspection-event pair.
    """
    event_counts = (
        selections.get_inspection_events(records, rules)
        .groupBy("inspection_id")
        .count()
    )
    joined = selections.get_inspections_in_period(records, rules).join(
        event_counts, "inspection_id"
    )
    return joined.withColumn("pairs", F.lit(1) if rules.count_once else F.col("count"))


def monthly_inspections(records: Records, rules: Rules) -> DataFrame:
    """Count database inspections by month, as defined by ``inspection_pairs``."""
    cases = selections.get_activity_cases(records, rules)
    return monthly_counts(
        visits_with_pair_counts(records, rules), "inspected_at", F.sum("pairs"), cases
    )


def first_findings(compliance_events: DataFrame) -> DataFrame:
    """Return the timestamp of each case's first compliance finding."""
    return compliance_events.groupBy("case_id").agg(F.min("event_at").alias("event_at"))


def monthly_compliance(records: Records, rules: Rules) -> DataFrame:
    """Count database compliance judgments by month, from both initial and later hearings."""
    compliance_events = selections.get_compliance_events(records, rules)
    if rules.count_cases_once:
        compliance_events = first_findings(compliance_events)
    cases = selections.get_hearing_cases(records, rules)
    return monthly_counts(compliance_events, "event_at", F.count("*"), cases)


def with_ledger(
    monthly: DataFrame, ledger_name: str, records: Records, rules: Rules
) -> DataFrame:
    """Add the named ledger's amounts to the monthly counts and aggregate by quarter."""
    ledger = selections.get_ledger_entries(records, ledger_name)
    return add_ledger(monthly, ledger, keep_unmatched=rules.keep_unmatched_months)


def inspections(records: Records, rules: Rules) -> DataFrame:
    """Return quarterly totals of database inspections plus ledger demolition inspections."""
    return with_ledger(
        monthly_inspections(records, rules), DEMOLITION_INSPECTIONS, records, rules
    )


def compliance(records: Records, rules: Rules) -> DataFrame:
    """Return quarterly totals of compliance judgments plus ledger lien waivers."""
    return with_ledger(monthly_compliance(records, rules), LIEN_WAIVERS, records, rules)


def _hearing_conditions(rules: Rules) -> dict[str, Column]:
    def status_matches(judgment: str) -> Column:
        if rules.loose_reset_wording:
            return normalize_text("status") == judgment.lower()
        return F.col("status") == judgment

    resets = status_matches(rules.notice_reset), status_matches(
        rules.reinspection_reset
    )
    return dict(zip(HEARING_COUNTS, (F.lit(True), *resets, F.isnull("status"))))


def _conditions_to_counts(
    hearings: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    counts = (
        cond.eqNullSafe(True).cast("bigint").alias(name)
        for name, cond in conditions.items()
    )
    return hearings.select("case_id", "event_at", *counts)


def hearing_counts(records: Records, rules: Rules) -> DataFrame:
    """Return 0/1 indicators for ``HEARING_COUNTS``, treating every hearing as if it were initial."""
    return _conditions_to_counts(
        selections.get_hearing_events(records, rules), _hearing_conditions(rules)
    )


def keep_initial_hearings(counts: DataFrame, rules: Rules) -> DataFrame:
    """Restrict ``hearing_counts`` to each case's initial hearings.

    With ``rules.count_cases_once``, a case counts as reset if any of its earliest hearings was
    reset. Undated hearings are used only if the case has no dated hearing.
    """
    initial = earliest_counts(counts, "case_id", "event_at", HEARING_COUNTS)
    if not rules.count_cases_once:
        return initial
    capped = F.struct(
        "event_at", *(F.least(name, F.lit(1)).alias(name) for name in HEARING_COUNTS)
    )
    deduplicated = initial.groupBy("case_id").agg(
        F.min_by(capped, F.isnull("event_at")).alias("once")
    )
    return deduplicated.select("case_id", "once.*")


def case_months(
    records: Records, rules: Rules, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per reported case and hearing ``month``, including the null month.

    Each condition yields a count of matching hearings, ``<name>``, and of matching initial
    hearings, ``initial_<name>``. Aggregating by month first bounds the rows per case before the
    sort and join.
    """
    counts = _conditions_to_counts(
        selections.get_hearing_events(records, rules), conditions
    )
    monthly = (
        counts.groupBy("case_id", "event_at")
        .agg(*sum_columns(*conditions))
        .groupBy("case_id", month_start("event_at").alias("month"))
        .agg(
            *sum_columns(*conditions),
            F.min_by(F.struct(*conditions), F.struct("event_at")).alias("earliest"),
        )
        .withColumn("first_month", F.min("month").over(Window.partitionBy("case_id")))
    )
    initial_cols = {
        f"initial_{name}": F.expr(f"if(month > first_month, 0, earliest.{name})")
        for name in conditions
    }
    return monthly.withColumns(initial_cols).join(
        selections.get_hearing_cases(records, rules), "case_id"
    )


def hearing_months(records: Records, rules: Rules) -> DataFrame:
    """Aggregate ``HEARING_COUNTS`` and ``complying`` by ``month`` in one scan of the events."""
    conditions = _hearing_conditions(rules) | {
        "complying": selections.is_compliance_judgment(rules)
    }
    count_exprs = {name: f"initial_{name}" for name in HEARING_COUNTS} | {
        "complying": "complying"
    }
    if rules.count_cases_once:
        first_compliance_month = (
            "min(if(complying > 0, month, NULL)) OVER (PARTITION BY case_id)"
        )
        for name in HEARING_COUNTS:
            count_exprs[name] = f"int(initial_{name} > 0 AND month <=> first_month)"
        count_exprs["complying"] = f"int(month = {first_compliance_month})"
    select_exprs = (f"{expr} AS {name}" for name, expr in count_exprs.items())
    per_case = case_months(records, rules, conditions).selectExpr(
        "month", *select_exprs
    )
    return per_case.groupBy("month").agg(*sum_columns(*count_exprs))


def first_hearings_from_months(
    months: DataFrame, records: Records, rules: Rules
) -> DataFrame:
    """Compute ``first_hearings`` from the output of ``hearing_months``."""
    return nullify_unjudged_resets(
        aggregate_by_quarter(months, "month", *sum_columns(*HEARING_COUNTS)), rules
    )


def compliance_from_months(
    months: DataFrame, records: Records, rules: Rules
) -> DataFrame:
    """Compute ``compliance`` from the output of ``hearing_months``."""
    monthly = count_by_month(months.where("complying > 0"), "month", "complying")
    return with_ledger(monthly, LIEN_WAIVERS, records, rules)


def nullify_unjudged_resets(quarterly: DataFrame, rules: Rules) -> DataFrame:
    """Set a quarter's reset counts to null if any of its initial hearings lacks a judgment."""
    if not rules.skip_missing_judgments:
        all_judged = F.col("unjudged") == 0
        quarterly = quarterly.withColumns(
            {name: F.when(all_judged, F.col(name)) for name in RESET_COUNTS}
        )
    return quarterly.drop("unjudged")


def first_hearings(records: Records, rules: Rules) -> DataFrame:
    """Count initial hearings and both reset types among them, in one pass over the events."""
    initial = keep_initial_hearings(hearing_counts(records, rules), rules)
    reported = initial.join(
        selections.get_hearing_cases(records, rules), "case_id", "left_semi"
    )
    quarterly = aggregate_by_quarter(
        reported, "event_at", *sum_columns(*HEARING_COUNTS)
    )
    return nullify_unjudged_resets(quarterly, rules)


def sum_demolished_units(records: Records, rules: Rules) -> DataFrame:
    """Sum the parseable unit counts of all published rows, by demolition start quarter."""
    return aggregate_by_quarter(
        records.demolitions,
        parse_leading_date("demolition_start"),
        sum_or_zero(parse_whole_number("units")).alias("value"),
    )


def average_approval_days(approvals: DataFrame) -> DataFrame:
    """Return the mean days to approval by issue quarter, rounded half to even to one decimal."""
    return aggregate_by_quarter(
        approvals,
        "issued_at",
        F.bround(F.avg("days_to_approve"), 1).alias("value"),
        F.count("*").alias("count"),
    )
