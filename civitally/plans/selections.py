"""Shared row selections that keep filtering consistent across all jobs.

A null flag fails every predicate: the row is not treated as complete, non-deleted or open.
Selections return all columns and rely on Spark's column pruning to read only those a job uses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.aggregates import strict_min
from civitally.functions.periods import days_between, start_of_day
from civitally.functions.text import (
    contains_any,
    equals_ignore_case_and_padding,
    normalize_text,
)
from civitally.operators.joins import filter_by_codes, lookup_join, replicate_rows
from civitally.operators.proximity import has_valid_coordinates
from civitally.operators.timeline import with_predecessor
from civitally.rules import Rules
from civitally.sources.records import Records
from civitally.sources.scratch import materialize

# Partition key, ordering column and tiebreaker for event histories.
EVENT_ORDER = ("case_id", "event_at", "event_id")


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Return the rows that are not soft-deleted."""
    return df.where("NOT is_deleted").drop("is_deleted")


def filter_completed(df: DataFrame) -> DataFrame:
    """Return the non-deleted rows that are completed rather than only scheduled."""
    return filter_not_deleted(df).where("is_complete").drop("is_complete")


def exclude_test_records(df: DataFrame, pattern: str | None) -> DataFrame:
    """If ``pattern`` is set, drop rows whose description is null or matches it, ignoring case."""
    return df if pattern is None else df.where(~F.col("description").ilike(pattern))


def with_test_flag(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_test``, null for a null description. Use before joins to avoid shuffling the text."""
    return df.withColumn("is_test", F.col("description").ilike(rules.test_pattern))


def is_compliance_judgment(rules: Rules) -> Column:
    """Whether a judgment counts as compliance. By default "Non-Compliant" and the like do too."""
    if rules.exclude_negations:
        return is_affirmative_compliance(rules)
    return contains_any("status", rules.compliance_words)


def is_affirmative_compliance(rules: Rules, column: str = "status") -> Column:
    """Check whether ``column`` contains a compliance keyword and no negation keyword."""
    return contains_any(column, rules.compliance_words) & ~contains_any(
        column, rules.negation_words
    )


def is_reset() -> Column:
    """Check whether a hearing was reset (postponed) for any reason. Never null."""
    return F.expr("coalesce(trim(status) ILIKE 'reset%', false)")


def is_guilty() -> Column:
    """Check whether a hearing found the owner guilty. Never null."""
    return F.expr("coalesce(trim(status) ILIKE 'guilty%', false)")


def normalize_judgment(column: str) -> Column:
    """Normalize a judgment's case and padding, defaulting to ``unknown`` if it is missing."""
    return F.coalesce(normalize_text(column), F.lit("unknown"))


def get_enforcement_cases(records: Records, rules: Rules) -> DataFrame:
    """Return the non-deleted cases of the code-enforcement division."""
    return filter_not_deleted(records.cases).where(
        F.col("division_id") == rules.enforcement_division
    )


def get_open_geocoded_cases(records: Records, rules: Rules) -> DataFrame:
    """Return the open code-enforcement cases with valid coordinates."""
    return (
        get_enforcement_cases(records, rules)
        .where("NOT is_closed")
        .where(has_valid_coordinates())
    )


def with_district(cases: DataFrame, records: Records) -> DataFrame:
    """Add ``council_district`` to rows keyed by ``case_id``; null if there is no details row."""
    return cases.join(
        records.case_details.select("case_id", "council_district"), "case_id", "left"
    )


def get_dated_inspections(records: Records) -> DataFrame:
    """Return the completed inspections with a non-null timestamp."""
    return filter_completed(records.inspections).where("inspected_at IS NOT NULL")


def summarize_inspections_by_case(records: Records) -> DataFrame:
    """Return each case's count of dated ``inspections`` and earliest date, ``inspected_on``."""
    return (
        get_dated_inspections(records)
        .groupBy("case_id")
        .agg(
            F.count("*").alias("inspections"),
            F.expr("date(min(inspected_at)) AS inspected_on"),
        )
    )


def first_visits(inspections: DataFrame) -> DataFrame:
    """Return each case's earliest ``inspected_at``, or null if any of its timestamps is null."""
    return inspections.groupBy("case_id").agg(
        strict_min("inspected_at").alias("inspected_at")
    )


def get_turnaround_cases(records: Records, rules: Rules) -> DataFrame:
    """Return the non-test code-enforcement cases filed on or after the start date."""
    cases = exclude_test_records(
        get_enforcement_cases(records, rules), rules.test_pattern
    )
    return cases.where(F.col("filed_at") >= start_of_day(rules.start_date))


def with_age(cases: DataFrame) -> DataFrame:
    """Add ``age_in_days`` from ``filed_at`` to ``inspected_at``, keeping only non-negative ages."""
    cases_with_age = cases.withColumn(
        "age_in_days", days_between("filed_at", "inspected_at")
    )
    return cases_with_age.where("age_in_days >= 0")


def get_inspected_cases(records: Records, rules: Rules) -> DataFrame:
    """Return the turnaround measure's cases with their first inspection and ``age_in_days``.

    A case first inspected before its filing date is dropped, with no fallback to later inspections.
    """
    first_inspections = first_visits(filter_completed(records.inspections))
    inspected_by_run_date = first_inspections.where(
        F.to_date("inspected_at") <= rules.run_date
    )
    return with_age(
        get_turnaround_cases(records, rules).join(inspected_by_run_date, "case_id")
    )


def get_activity_cases(records: Records, rules: Rules) -> DataFrame:
    """Return the cases in scope for inspection counts."""
    cases = exclude_test_records(
        get_enforcement_cases(records, rules), rules.activity_test_pattern
    )
    return with_test_flag(cases, rules)


def is_in_period(rules: Rules) -> Column:
    """Check whether ``inspected_at`` falls within the reporting period."""
    return F.col("inspected_at").between(
        start_of_day(rules.start_date), start_of_day(rules.run_date)
    )


def get_inspections_in_period(records: Records, rules: Rules) -> DataFrame:
    """Return the completed inspections from the start date through 00:00 on the run date."""
    return filter_completed(records.inspections).where(is_in_period(rules))


def get_reported_inspections(records: Records, rules: Rules) -> DataFrame:
    """Join ``get_inspections_in_period`` to ``get_activity_cases`` on ``case_id``."""
    return lookup_join(
        get_inspections_in_period(records, rules),
        get_activity_cases(records, rules),
        "case_id",
    )


def get_inspection_events(records: Records, rules: Rules) -> DataFrame:
    """Return the non-deleted events spawned by an inspection, whether completed or not."""
    from_inspection = F.col("spawn_type") == rules.spawned_by_inspection
    events = filter_not_deleted(records.case_events).where(
        from_inspection & F.isnotnull("spawn_id")
    )
    return events.selectExpr("spawn_id AS inspection_id", "event_id", "event_name")


def inspection_pairs(records: Records, rules: Rules) -> DataFrame:
    """Join reported inspections to their events; ``count_once`` keeps one row per inspection."""
    events = get_inspection_events(records, rules)
    if rules.count_once:
        first_events = events.groupBy("inspection_id").agg(
            F.min("event_id").alias("event_id"),
            F.min_by("event_name", "event_id").alias("event_name"),
        )
        return first_events.join(
            get_reported_inspections(records, rules), "inspection_id"
        )
    return lookup_join(
        events, get_reported_inspections(records, rules), "inspection_id"
    )


def get_events_by_category(records: Records, category: int) -> DataFrame:
    """Return the ``case_events`` whose type belongs to ``category``, regardless of event name."""
    event_types = records.event_types.where(F.col("category") == category)
    return filter_by_codes(records.case_events, event_types, "event_type_id")


def get_completed_events_by_category(records: Records, category: int) -> DataFrame:
    """Return the completed events in ``category``."""
    return filter_completed(get_events_by_category(records, category))


def get_hearing_events(records: Records, rules: Rules) -> DataFrame:
    """Return all completed hearings that have a ``case_id``, regardless of the case's state."""
    return get_completed_events_by_category(records, rules.hearing_category).where(
        "case_id IS NOT NULL"
    )


def get_dated_hearing_events(records: Records, rules: Rules) -> DataFrame:
    """Return the ``EVENT_ORDER`` columns and status of hearing events with a non-null timestamp."""
    events = get_hearing_events(records, rules)
    return events.where("event_at IS NOT NULL").select(*EVENT_ORDER, "status")


def get_compliance_events(records: Records, rules: Rules) -> DataFrame:
    """Return the hearing events, initial or not, whose judgment counts as compliance."""
    return get_hearing_events(records, rules).where(is_compliance_judgment(rules))


def get_hearing_cases(records: Records, rules: Rules) -> DataFrame:
    """Return the cases in scope for hearing reports: code-enforcement cases with a details row."""
    cases = exclude_test_records(
        get_enforcement_cases(records, rules), rules.hearing_test_pattern
    )
    return with_test_flag(cases, rules).join(records.case_details, "case_id")


def get_reported_hearings(records: Records, rules: Rules) -> DataFrame:
    """Return the reported hearings joined to their case and its details, with no date filter."""
    return lookup_join(
        get_hearing_events(records, rules), get_hearing_cases(records, rules), "case_id"
    )


def get_hearings_with_initial_flag(records: Records, rules: Rules) -> DataFrame:
    """Return reported hearings with ``is_initial``: true if the case has none strictly earlier."""
    events = get_hearing_events(records, rules)
    first_hearings = events.groupBy("case_id").agg(
        F.min("event_at").alias("first_heard_at")
    )
    hearings = lookup_join(
        events,
        get_hearing_cases(records, rules).join(first_hearings, "case_id"),
        "case_id",
    )
    return hearings.withColumn(
        "is_initial", F.expr("event_at IS NULL OR event_at = first_heard_at")
    )


def get_hearings_with_previous(records: Records, rules: Rules) -> DataFrame:
    """Return reported hearings with the ``previous`` timestamp and status, and ``days_to_hearing``.

    Days are counted from the previous hearing, falling back to the first inspection and then to
    the case's creation.
    """
    events = get_hearing_events(records, rules).select(*EVENT_ORDER, "status")
    cases = get_hearing_cases(records, rules)
    hearings = with_predecessor(
        materialize(events), *EVENT_ORDER, ["status"], parents=cases
    )
    wait_start = F.coalesce("previous.event_at", "first_inspection_at", "created_at")
    return hearings.withColumn("days_to_hearing", days_between(wait_start, "event_at"))


def get_ledger_entries(records: Records, ledger_name: str) -> DataFrame:
    """Return the entries of one manually maintained monthly ledger."""
    return records.monthly_ledgers.where(F.col("ledger") == ledger_name)


def get_permit_reviews(records: Records, rules: Rules) -> DataFrame:
    """Return every permit with its details and a summary of its review.

    The summary columns are ``is_test``, ``has_details``, ``issue_events``, ``had_meeting``,
    ``was_returned`` and ``days_to_approve``. A return for revision counts even if not completed.
    """
    is_issued = _is_permit_issued_event(rules)
    is_returned = equals_ignore_case_and_padding("event_name", rules.permit_returned)
    event_summary = (
        filter_not_deleted(records.permit_events)
        .where(is_issued | is_returned)
        .groupBy("permit_id")
        .agg(
            F.count_if(is_issued).alias("issue_events"),
            F.bool_or(is_returned).alias("was_returned"),
        )
    )
    meetings = (
        filter_not_deleted(records.permit_meetings).select("permit_id").distinct()
    )
    details = records.permit_details.withColumn("has_details", F.lit(True))
    return (
        with_test_flag(records.permits, rules)
        .join(details, "permit_id", "left")
        .join(event_summary, "permit_id", "left")
        .join(meetings.withColumn("had_meeting", F.lit(True)), "permit_id", "left")
        .fillna(0, "issue_events")
        .fillna(False, ["has_details", "had_meeting", "was_returned"])
        .withColumn("days_to_approve", days_between("filed_at", "issued_at"))
    )


def get_issued_permits(records: Records, rules: Rules) -> DataFrame:
    """Return non-deleted, non-test permits of any division issued on or after their filing date."""
    permits = filter_not_deleted(get_permit_reviews(records, rules))
    return permits.where("NOT is_test AND issue_events > 0 AND days_to_approve >= 0")


def get_staff_approved_permits(records: Records, rules: Rules) -> DataFrame:
    """Return the historic-district permits that staff approved without a meeting or a revision."""
    return get_issued_permits(records, rules).where(
        equals_ignore_case_and_padding("division", rules.historic_division)
        & F.expr("NOT had_meeting AND NOT was_returned")
    )


def get_staff_approval_events(records: Records, rules: Rules) -> DataFrame:
    """Return staff-approved permits, one row per issue event, or per permit with ``count_once``."""
    if rules.count_once:
        return get_staff_approved_permits(records, rules)
    return replicate_rows(
        get_staff_approved_permits(records, rules), "issue_events", "permit_id"
    )


def _is_permit_issued_event(rules: Rules) -> Column:
    return F.col("is_complete") & equals_ignore_case_and_padding(
        "event_name", rules.permit_issued
    )
