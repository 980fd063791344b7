"""Hearing reports: volumes, wait times, preparation and docket load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.periods import (
    date_sequence,
    days_between,
    epoch_micros,
    quarter_label,
    quarter_start,
)
from civitally.functions.text import normalize_text
from civitally.operators.joins import null_safe_join_condition, union_all
from civitally.operators.periods import fill_calendar
from civitally.operators.ranks import (
    histogram,
    histogram_mean,
    histogram_percentile,
    top_n_per_key,
)
from civitally.operators.timeline import as_of_join, previous, scan, total_before
from civitally.plans import figures, selections
from civitally.plans.selections import EVENT_ORDER
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize


def hearing_trends(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Count initial hearings by district and quarter, with QoQ and YoY changes and a YTD total."""
    records = Records(spark, source)
    counts = (
        figures.keep_initial_hearings(figures.hearing_counts(records, rules), rules)
        .join(selections.get_hearing_cases(records, rules), "case_id")
        .groupBy("council_district", quarter_start("event_at").alias("quarter"))
        .agg(F.sum("initial_hearings").alias("value"))
    )
    # Start the calendar a year early so the first reported quarters have a comparison baseline.
    quarters = date_sequence(
        date(rules.start_date.year - 1, 1, 1), rules.run_date, "3 months"
    )
    district_window = Window.partitionBy("council_district").orderBy("quarter")
    ytd_window = Window.partitionBy("council_district", F.year("quarter")).orderBy(
        "quarter"
    )
    value = F.col("value")
    prior_year_value = F.lag("value", 4).over(district_window)
    trend_cols = {
        "quarter_change": value - F.lag("value").over(district_window),
        "year_change_percent": F.try_divide(
            100 * (value - prior_year_value), prior_year_value
        ),
        "year_to_date": F.sum("value").over(ytd_window),
    }
    return (
        fill_calendar(counts, "council_district", "quarter", quarters)
        .withColumns(trend_cols)
        .where(
            F.col("quarter").between(
                quarter_start(F.lit(rules.start_date)), rules.run_date
            )
        )
        .select(
            "council_district",
            quarter_label("quarter").alias("yearqtr"),
            "value",
            *trend_cols
        )
    )


def hearing_wait_percentiles(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Compute exact percentiles of days waited for initial and later hearings, by quarter."""
    wait_times = (
        selections.get_hearings_with_previous(Records(spark, source), rules)
        .where("days_to_hearing >= 0")
        .select(
            quarter_start("event_at").alias("quarter"),
            F.isnull("previous").alias("is_initial"),
            F.col("days_to_hearing").alias("days"),
        )
    )
    return (
        histogram(wait_times, ["quarter", "is_initial"], "days")
        .groupBy("quarter", "is_initial")
        .agg(
            F.sum("frequency").alias("hearings"),
            histogram_mean(F.col("days")).alias("mean_days"),
            histogram_percentile("days", 50).alias("p50_days"),
            histogram_percentile("days", 90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
        .select(quarter_label("quarter").alias("yearqtr"), "*")
        .drop("quarter")
    )


def hearing_docket_load(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Summarize hearing volume per sitting by year, weekday (1 is Monday) and hour."""
    records = Records(spark, source)
    sittings = (
        selections.get_dated_hearing_events(records, rules)
        .selectExpr("case_id", "date(event_at) AS day", "hour(event_at) AS start_hour")
        .groupBy("case_id", "day", "start_hour")
        .count()
        .join(selections.get_hearing_cases(records, rules), "case_id", "left_semi")
        .groupBy("day", "start_hour")
        .agg(F.sum("count").alias("count"))
    )
    return sittings.groupBy(
        F.year("day").alias("hearing_year"),
        (F.weekday("day") + 1).alias("weekday"),
        "start_hour",
    ).agg(
        F.count("*").alias("sittings"),
        F.sum("count").alias("hearings"),
        F.max("count").alias("peak_hearings"),
        F.expr("min_by(day, struct(-count, day)) AS peak_date"),
    )


def inspection_before_hearing(
    spark: SparkSession, source: Source, rules: Rules = Rules(), recent_days: int = 30
) -> DataFrame:
    """Return each hearing's latest prior inspection and the inspection count in ``recent_days``.

    To avoid a range join, hearings and inspections are unioned into one timeline. Each inspection
    adds 1 to a running total when it occurs and subtracts 1 when it leaves the lookback window.
    """
    records = Records(spark, source)
    hearings = materialize(
        selections.get_hearing_events(records, rules).select(*EVENT_ORDER, "status")
    )
    hearings = hearings.withColumn("position", epoch_micros("event_at"))
    inspected_micros = epoch_micros("inspected_at")
    expiry_micros = epoch_micros(F.date_add("inspected_at", recent_days + 1)) - 1
    inspection_deltas = (
        selections.get_dated_inspections(records)
        .withColumns({"made": inspected_micros, "last_recent": expiry_micros})
        .selectExpr(
            "case_id",
            "inspection_id",
            "stack(2, made, 1, inspected_at, last_recent, -1, NULL) AS (position, step, made_at)",
        )
    )
    timeline = union_all([hearings, inspection_deltas])
    timeline = timeline.withColumn("id", F.coalesce("event_id", "inspection_id"))
    folds = {
        "visit": previous(F.expr("if(step = 1, struct(inspection_id, made_at), NULL)")),
        "recent_inspections": total_before(F.col("step")),
    }
    cases = selections.get_hearing_cases(records, rules)
    scanned = scan(
        timeline, "case_id", F.col("position"), "id", folds, strict=True, parents=cases
    )
    return scanned.where("event_id IS NOT NULL").select(
        "event_id",
        F.col("status").alias("judgment"),
        "visit.inspection_id",
        days_between("visit.made_at", "event_at").alias("days_since"),
        "recent_inspections",
    )


def notice_effectiveness(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Compute the rate of resets for insufficient notice, by service method and lead time.

    Each hearing is matched to the latest preceding notice in the same case.
    """
    records = Records(spark, source)
    judged_hearings = selections.get_dated_hearing_events(records, rules).where(
        "status IS NOT NULL"
    )
    notices = selections.get_completed_events_by_category(
        records, rules.notice_category
    )
    notices = notices.select(*EVENT_ORDER, "status")
    cases = selections.get_hearing_cases(records, rules)
    lead_band = F.expr(
        """CASE WHEN lead_days < 7 THEN '0-6' WHEN lead_days < 14 THEN '7-13'
                WHEN lead_days < 28 THEN '14-27' WHEN lead_days >= 28 THEN '28 or more' END"""
    )
    service_method = F.when(F.isnull("notice"), "no notice").otherwise(
        selections.normalize_judgment("notice.status")
    )
    return (
        as_of_join(judged_hearings, notices, *EVENT_ORDER, "notice", parents=cases)
        .withColumn("lead_days", days_between("notice.event_at", "event_at"))
        .groupBy(service_method.alias("served"), lead_band.alias("lead_band"))
        .agg(
            F.count("*").alias("hearings"),
            F.count_if(normalize_text("status") == rules.notice_reset.lower()).alias(
                "notice_resets"
            ),
        )
        .withColumn("reset_percent", F.expr("100 * notice_resets / hearings"))
    )


def hearing_audit_sample(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    size: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` hearings per quarter for auditing against the paper files.

    Hearings are ranked by a hash of the event id and ``seed``, so the sample is deterministic.
    ``weight`` is the number of hearings that each sampled row represents.
    """
    hearings = selections.get_reported_hearings(Records(spark, source), rules)
    hearings = materialize(
        hearings.select(quarter_start("event_at").alias("quarter"), "event_id")
    )
    sort_keys = [F.xxhash64("event_id", F.lit(seed)), "event_id"]
    sample = top_n_per_key(hearings, "quarter", sort_keys, size, "draw").alias("drawn")
    strata = (
        hearings.groupBy("quarter")
        .agg(F.count("*").alias("stratum_size"))
        .alias("stratum")
    )
    return sample.join(
        strata, null_safe_join_condition("drawn", "stratum", ["quarter"])
    ).select(
        quarter_label("drawn.quarter").alias("yearqtr"),
        "draw",
        "event_id",
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(size))).alias("weight"),
    )
