"""Event history analysis across all event types: volume, sequence and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.periods import (
    GRAIN_MONTHS,
    days_between,
    explode_grains,
    month_start,
)
from civitally.functions.text import normalize_text
from civitally.operators.graph import trace_roots
from civitally.operators.joins import lookup_join, union_all
from civitally.operators.ranks import histogram, histogram_percentile
from civitally.operators.timeline import prune_large_groups, with_predecessor
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize, new_scratch_path
from civitally.sources.store import StoredTable

# HyperLogLog sketches with 2**14 registers use at most 16 KiB and have an average error below 1%.
_SKETCH_BITS = 14


def _dated_completed_events(records: Records) -> DataFrame:
    return selections.filter_completed(records.case_events).where(
        "event_at IS NOT NULL"
    )


def previous_case_event(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Match each completed event to its case's latest strictly earlier one to identify delays."""
    events = selections.filter_completed(Records(spark, source).case_events).where(
        "case_id IS NOT NULL"
    )
    events_with_previous = with_predecessor(
        events, *selections.EVENT_ORDER, ["event_id", "status"]
    )
    return events_with_previous.select(
        "event_id",
        "case_id",
        F.col("previous.event_id").alias("previous_event_id"),
        F.col("previous.status").alias("previous_status"),
        days_between("previous.event_at", "event_at").alias("gap_days"),
    )


def event_volume_by_period(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Count completed events and their distinct cases by category and month, quarter and year.

    No period crosses a year boundary, so pivoting to twelve monthly counts per case, category and
    year turns every distinct count into a plain count that needs no additional shuffle.
    """
    records = Records(spark, source)
    case_years = (
        _dated_completed_events(records)
        .join(records.event_types, "event_type_id", "left")
        .selectExpr(
            "year(event_at) AS year", "month(event_at) AS month", "category", "case_id"
        )
        .groupBy("year", "category", "case_id")
        .agg(
            *(
                F.expr(f"count_if(month = {month}) AS in_{month}")
                for month in range(1, 13)
            )
        )
    )

    def build_period_expr(grain: str, first_month: int, num_months: int) -> str:
        count_expr = " + ".join(
            f"in_{month}" for month in range(first_month, first_month + num_months)
        )
        return (
            f"struct('{grain}' AS grain, make_date(year, {first_month}, 1) AS period_start, category, "
            f"sum({count_expr}) AS events, count_if({count_expr} > 0 AND case_id IS NOT NULL) AS cases)"
        )

    period_exprs = ", ".join(
        build_period_expr(grain, first_month, num_months)
        for grain, num_months in GRAIN_MONTHS.items()
        for first_month in range(1, 13, num_months)
    )
    periods_by_year = case_years.groupBy("year", "category").agg(
        F.expr(f"array({period_exprs}) AS periods")
    )
    return periods_by_year.select(F.inline("periods")).where("events > 0")


def approx_active_cases(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    output: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct active cases per month, quarter and year.

    One HyperLogLog sketch is stored per month. All results are rolled up from that monthly table,
    so longer periods do not require rescanning the events.
    """
    monthly_sketches = (
        _dated_completed_events(Records(spark, source))
        .where("case_id IS NOT NULL")
        .groupBy(month_start("event_at").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("case_id", _SKETCH_BITS).alias("cases"),
        )
    )
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'sketches')}/monthly_case_sketches"
    )
    return (
        table.replace(monthly_sketches)
        .read()
        .select(explode_grains("month"), "events", "cases")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("cases")).alias("active_cases"),
        )
    )


def approx_busiest_cases(
    spark: SparkSession, source: Source, rules: Rules = Rules(), one_in: int = 100
) -> DataFrame:
    """Find heavy hitters: catch-all cases with at least ``1 / one_in`` of a month's events.

    One frequent-items sketch per month avoids shuffling by case. It never underestimates a count
    and overestimates by at most a quarter of the threshold. There are no false negatives, but
    cases just below the threshold may be included.
    """
    top_cases = F.expr(f"approx_top_k(case_id, {2 * one_in}, {12 * one_in})")
    return (
        selections.filter_not_deleted(Records(spark, source).case_events)
        .where("event_at IS NOT NULL AND case_id IS NOT NULL")
        .groupBy(month_start("event_at").alias("month_start"))
        .agg(F.count("*").alias("month_events"), top_cases.alias("leaders"))
        .select("*", F.inline("leaders").alias("case_id", "estimated_events"))
        .where(F.col("estimated_events") * one_in >= F.col("month_events"))
        .select("month_start", "case_id", "month_events", "estimated_events")
    )


def case_process_variants(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Compute frequency and median duration per variant (steps in order of first occurrence)."""
    records = Records(spark, source)
    steps = (
        prune_large_groups(
            _dated_completed_events(records),
            ["case_id", "event_name"],
            ["event_at", "event_id"],
        )
        .withColumn("step", normalize_text("event_name"))
        .where("step IS NOT NULL")
    )
    # After pruning repeats, list size depends on a case's distinct event names, not its event count.
    ordered_steps = F.array_distinct(
        F.sort_array(F.collect_list(F.struct("event_at", "step")))["step"]
    )
    # The join and aggregation share one shuffle. To leave memory for the lists, use a shuffle hash
    # join instead of sorting the events, and fix the partition count to prevent coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    enforcement_cases = selections.get_enforcement_cases(records, rules).repartition(
        num_partitions, "case_id"
    )
    case_variants = (
        steps.join(enforcement_cases.hint("shuffle_hash"), "case_id", "left_semi")
        .groupBy("case_id")
        .agg(
            F.array_join(ordered_steps, " > ").alias("variant"),
            days_between(F.min("event_at"), F.max("event_at")).alias("days"),
        )
    )
    variant_stats = materialize(
        histogram(case_variants, ["variant"], "days")
        .groupBy("variant")
        .agg(
            F.sum("frequency").alias("cases"),
            histogram_percentile("days", 50).alias("median_days"),
        )
    )
    share = F.col("cases") / variant_stats.agg(F.sum("cases")).scalar()
    return variant_stats.select("variant", "cases", share.alias("share"), "median_days")


def event_lineage(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Trace each event to its root event and that root's originating inspection.

    An event whose referenced parent does not exist is treated as a root. Events that are part of a
    cycle, or descend from one, have no root.
    """
    records = Records(spark, source)
    events = materialize(_with_known_origins(records, rules))
    roots = events.where("parent_id IS NULL").selectExpr(
        "event_id", "event_id AS root_event_id", "0 AS depth", "origin_inspection_id"
    )
    node_roots = trace_roots(
        events.where("parent_id IS NOT NULL").select("event_id", "parent_id")
    )
    descendants = node_roots.selectExpr(
        "node AS event_id", "root AS root_event_id", "int(depth)"
    )
    origins = roots.where("origin_inspection_id IS NOT NULL").drop("event_id", "depth")
    return roots.unionByName(lookup_join(descendants, origins, "root_event_id", "left"))


def _with_known_origins(records: Records, rules: Rules) -> DataFrame:
    """Resolve each event's ``parent_id`` or ``origin_inspection_id``, or null if unmatched."""
    events = records.case_events
    origin_lookups = {
        rules.spawned_by_event: events.selectExpr(
            "event_id AS spawn_id", "event_id AS parent_id"
        ),
        rules.spawned_by_inspection: records.inspections.selectExpr(
            "inspection_id AS spawn_id", "inspection_id AS origin_inspection_id"
        ),
    }
    spawned_dfs = (
        lookup_join(
            events.where(F.col("spawn_type") == spawn_type), lookup, "spawn_id", "left"
        )
        for spawn_type, lookup in origin_lookups.items()
    )
    other_events = events.where(
        F.isnull("spawn_type") | ~F.col("spawn_type").isin(*origin_lookups)
    )
    return union_all([*spawned_dfs, other_events]).select(
        "event_id", "parent_id", "origin_inspection_id"
    )
