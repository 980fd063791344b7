"""Reports on hearing judgments and the outcomes that follow each judgment type."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.aggregates import sum_columns
from civitally.functions.periods import (
    days_between,
    epoch_micros,
    quarter_label,
    quarter_start,
)
from civitally.functions.text import normalize_text
from civitally.operators.chains import expected_steps
from civitally.operators.periods import aggregate_by_quarter
from civitally.operators.timeline import Fold, as_of_join, following, previous, scan
from civitally.plans import figures, selections
from civitally.plans.selections import EVENT_ORDER
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize


def _scan_hearings_by_case(
    records: Records, rules: Rules, folds: dict[str, Fold]
) -> DataFrame:
    """Apply ``folds`` over each case's dated hearings in time order, breaking ties by event id."""
    events = materialize(selections.get_dated_hearing_events(records, rules))
    cases = selections.get_hearing_cases(records, rules)
    return scan(
        events, "case_id", epoch_micros("event_at"), "event_id", folds, parents=cases
    )


def hearing_reset_percent(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Compute both reset types as percentages of judged initial and later hearings.

    Unlike in the published measures, judgment matching ignores case and surrounding whitespace.
    """
    conditions = {
        "hearings": F.lit(True),
        "judged": F.isnotnull("status"),
        "notice": normalize_text("status") == rules.notice_reset.lower(),
        "reinspection": normalize_text("status") == rules.reinspection_reset.lower(),
    }
    initial_sql = ", ".join(f"initial_{name}" for name in conditions)
    later_sql = ", ".join(f"{name} - initial_{name}" for name in conditions)
    unpivoted = figures.case_months(
        Records(spark, source), rules, conditions
    ).selectExpr(
        "month",
        f"stack(2, true, {initial_sql}, false, {later_sql}) AS (is_initial, {', '.join(conditions)})",
    )
    quarterly = aggregate_by_quarter(
        unpivoted.where("hearings > 0"),
        "month",
        *sum_columns(*conditions),
        keys=["is_initial"],
    )
    return quarterly.selectExpr(
        "yearqtr",
        "is_initial",
        "hearings",
        "judged",
        "try_divide(100 * notice, judged) AS notice_percent",
        "try_divide(100 * reinspection, judged) AS reinspection_percent",
    )


def reset_streaks(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Find streaks of two or more consecutive resets and the judgment that ended each streak."""
    is_reset = selections.is_reset()
    # Gaps and islands: a streak and the hearing that ends it share the previous non-reset hearing.
    previous_non_reset = previous(F.when(~is_reset, F.col("event_id")))
    return (
        _scan_hearings_by_case(
            Records(spark, source), rules, {"last_decided": previous_non_reset}
        )
        .withColumn("is_reset", is_reset)
        .groupBy("case_id", "last_decided")
        .agg(
            F.count_if("is_reset").alias("resets"),
            F.min(F.struct("event_at", "event_id")).alias("first"),
            F.expr("max(event_at) FILTER (WHERE is_reset) AS ended_at"),
            F.expr("max(status) FILTER (WHERE NOT is_reset) AS next_judgment"),
        )
        .where("resets >= 2")
        .selectExpr(
            "first.event_id AS first_event_id",
            "case_id",
            "resets",
            "date(first.event_at) AS started_on",
            "date(ended_at) AS ended_on",
            "next_judgment",
        )
    )


def judgment_transitions(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Count judgment transitions between a case's consecutive hearings, with mean days elapsed."""
    transitions = (
        selections.get_hearings_with_previous(Records(spark, source), rules)
        .where("previous IS NOT NULL")
        .groupBy(
            selections.normalize_judgment("previous.status").alias("from_judgment"),
            selections.normalize_judgment("status").alias("to_judgment"),
        )
        .agg(
            F.count("*").alias("hearings"),
            F.avg(days_between("previous.event_at", "event_at")).alias("mean_days"),
        )
    )
    return transitions.selectExpr(
        "from_judgment",
        "to_judgment",
        "hearings",
        "hearings / sum(hearings) OVER (PARTITION BY from_judgment) AS share",
        "mean_days",
    )


def expected_further_hearings(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Estimate the number of further hearings after each judgment type, by district."""
    judgment = selections.normalize_judgment("status")
    hearings = _scan_hearings_by_case(
        Records(spark, source), rules, {"next_state": following(judgment)}
    )
    # Wrap the district in a struct so a null district still has a non-null Markov chain key.
    chain_key = F.struct("council_district").alias("chain")
    transitions = hearings.groupBy(
        chain_key, judgment.alias("state"), "next_state"
    ).count()
    return expected_steps(transitions).selectExpr(
        "chain.council_district",
        "state AS judgment",
        "visits AS hearings",
        "expected_steps AS expected_further",
    )


def compliant_cases_distinct(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Count each case once, in the quarter of its first affirmative compliance judgment."""
    records = Records(spark, source)
    compliant_cases = (
        selections.get_hearing_events(records, rules)
        .where(F.isnotnull("event_at") & selections.is_affirmative_compliance(rules))
        .groupBy("case_id")
        .agg(quarter_start(F.min("event_at")).alias("quarter"))
        .join(selections.get_hearing_cases(records, rules), "case_id", "left_semi")
    )
    # The unpartitioned window is safe because its input has only one row per quarter.
    return (
        compliant_cases.groupBy("quarter")
        .count()
        .select(
            quarter_label("quarter").alias("yearqtr"),
            F.col("count").alias("cases"),
            F.sum("count").over(Window.orderBy("quarter")).alias("cases_to_date"),
        )
    )


def penalty_follow_through(
    spark: SparkSession, source: Source, rules: Rules = Rules(), within_days: int = 90
) -> DataFrame:
    """Count each quarter's guilty judgments and those followed by a penalty or city action.

    Test cases and judgments before the start date are excluded. Judgments must be at least
    ``within_days`` old so that all have the same follow-up window.
    """
    records = Records(spark, source)
    guilty_judgments = selections.get_dated_hearing_events(records, rules).where(
        selections.is_guilty()
        & (F.to_date("event_at") >= rules.start_date)
        & (F.date_add("event_at", within_days) <= rules.run_date)
    )
    penalties = selections.get_completed_events_by_category(
        records, rules.penalty_category
    ).select(*EVENT_ORDER)
    rules_with_test_filter = replace(rules, hearing_test_pattern=rules.test_pattern)
    cases = selections.get_hearing_cases(records, rules_with_test_filter)
    joined = as_of_join(
        guilty_judgments, penalties, *EVENT_ORDER, "penalty", ahead=True, parents=cases
    )
    days_to_penalty = days_between("event_at", "penalty.event_at")
    days_to_timely_penalty = F.when(days_to_penalty <= within_days, days_to_penalty)
    return aggregate_by_quarter(
        joined,
        "event_at",
        F.count("*").alias("guilty_judgments"),
        F.count(days_to_timely_penalty).alias("enforced"),
        F.avg(days_to_timely_penalty).alias("mean_days"),
    )
