"""Row-level tables that are updated incrementally after every micro-batch.

Each job takes its own output directory and a ``Records`` in which the streams listed in the job's
docstring are streaming DataFrames.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.periods import days_between, start_of_day, month_start
from civitally.operators.changes import get_latest_changes
from civitally.operators.joins import lookup_join, union_all
from civitally.plans import selections
from civitally.plans.inspections import TARGET_DAYS
from civitally.rules import Rules
from civitally.sources.records import Records
from civitally.sources.store import TOMBSTONE_COLUMN, StoredTable
from civitally.streaming.live import (
    BatchKeys,
    LiveTable,
    CaseLookupCache,
    kept,
    build_upsert_writer,
)


def live_events(records: Records, folder: str, rules: Rules = Rules()) -> LiveTable:
    """Maintain current events by applying the ``case_event_changes`` CDC stream to ``case_events``.

    A changed event carries the ``change_id`` of its latest change. A deleted one remains as a
    tombstone with null values and ``is_present`` false. A late-arriving older change neither
    overwrites nor restores an event.
    """
    events_table = StoredTable(records.spark, f"{folder}/case_events", ["event_id"])
    if not events_table.exists():
        events_table.replace(
            records.case_events.selectExpr(
                "*", "bigint(NULL) AS change_id", "true AS is_present"
            )
        )
    value_columns = [name for name in records.case_events.columns if name != "event_id"]
    changes_df = get_latest_changes(records.case_event_changes, "event_id").selectExpr(
        "event_id",
        *(f"if({TOMBSTONE_COLUMN}, NULL, {name}) AS {name}" for name in value_columns),
        "change_id",
        f"NOT {TOMBSTONE_COLUMN} AS is_present",
    )
    return LiveTable(
        records.spark,
        folder,
        build_upsert_writer(changes_df, events_table),
        events_table.read,
    )


def get_changed_events(events_df: DataFrame) -> DataFrame:
    """Return the current state of the ``live_events`` rows affected by the change log."""
    state_columns = ["case_id", "event_at", "status", "is_complete", "is_deleted"]
    changed_df = events_df.where("change_id IS NOT NULL")
    return changed_df.select("event_id", "change_id", "is_present", *state_columns)


def live_overdue_inspections(
    records: Records, folder: str, rules: Rules = Rules()
) -> LiveTable:
    """Track cases not inspected within 30 days, from streams of ``cases`` and ``inspections``.

    A case is inserted when filed and deleted when an on-time inspection arrives, which may be
    before the case or long after. Reads return it once its due date has passed. Both streams feed
    one aggregation, so each case has a single state row regardless of its number of inspections.
    """
    due_dates_df = (
        selections.get_enforcement_cases(records, rules)
        .where(F.col("filed_at") >= start_of_day(rules.start_date))
        .select("case_id", F.date_add("filed_at", TARGET_DAYS).alias("due_on"))
    )
    inspections_df = selections.get_dated_inspections(records).select(
        "case_id", F.to_date("inspected_at").alias("inspected_on")
    )
    cases_df = (
        union_all([due_dates_df, inspections_df])
        .groupBy("case_id")
        .agg(
            F.min("due_on").alias("due_on"), F.min("inspected_on").alias("inspected_on")
        )
        .where("due_on IS NOT NULL")
    )
    candidates_table = StoredTable(
        records.spark, f"{folder}/watched", ["case_id"], schema=cases_df.schema
    )

    def read() -> DataFrame:
        run_date = F.lit(rules.run_date)
        inspected_on = F.col("inspected_on")
        return (
            candidates_table.read_or_empty()
            .where(F.col("due_on") < run_date)
            .withColumn("inspected_on", F.when(inspected_on <= run_date, inspected_on))
            .withColumn(
                "days_overdue",
                days_between("due_on", F.coalesce(inspected_on, run_date)),
            )
        )

    changes_df = cases_df.withColumn(
        TOMBSTONE_COLUMN, F.expr("coalesce(inspected_on <= due_on, false)")
    )
    return LiveTable(
        records.spark, folder, build_upsert_writer(changes_df, candidates_table), read
    )


def live_inspection_pairs(
    records: Records, folder: str, rules: Rules = Rules()
) -> LiveTable:
    """Join inspections to their events, from streams of ``inspections`` and ``case_events``.

    Either side may arrive first, with unbounded delay. A stream-stream join would therefore keep
    every event in state forever, with all events for an inspection in one partition. Instead, an
    event is buffered only until its inspection arrives, and Spark can split skewed partitions in
    the join. Each batch reads only the inspections and pending events that match its keys.
    """
    spark, join_key = records.spark, "inspection_id"
    id_schema = "inspection_id BIGINT, event_id BIGINT"
    inspections_table = StoredTable(
        spark, f"{folder}/inspections_seen", sort_by=join_key
    )
    pending_table = StoredTable(
        spark,
        f"{folder}/events_waiting",
        ["event_id"],
        schema=id_schema,
        sort_by=join_key,
    )
    pairs_table = StoredTable(
        spark, f"{folder}/pairs", schema=f"{id_schema}, inspected_at TIMESTAMP_NTZ"
    )
    case_cache = CaseLookupCache(
        lambda: selections.get_activity_cases(records, rules).select("case_id")
    )

    def match_events(batch_df: DataFrame, batch_id: int) -> None:
        # Store non-reportable inspections with a null timestamp so their pending events are evicted.
        inspections_df = batch_df.where("event_id IS NULL")
        batch_records = Records(spark, records, inspections=inspections_df)
        in_period_df = selections.get_inspections_in_period(
            batch_records, replace(rules, run_date=date.max)
        )
        reportable_df = lookup_join(
            in_period_df, BatchKeys(inspections_df).rows_of(case_cache.read), "case_id"
        )
        timestamps_df = reportable_df.select(join_key, "inspected_at")
        inspections_table.append(
            inspections_df.select(join_key).join(timestamps_df, join_key, "left"),
            batch_id,
        )

        new_events_df = batch_df.where("event_id IS NOT NULL").select(
            join_key, "event_id"
        )
        pending_events_df = BatchKeys(inspections_df, join_key).rows_of(
            pending_table.read_or_empty
        )
        events_df = union_all(
            [new_events_df, pending_events_df.withColumn("has_waited", F.lit(True))]
        )
        seen_inspections_df = (
            BatchKeys(batch_df, join_key)
            .rows_of(inspections_table.read)
            .withColumn("has_arrived", F.lit(True))
        )
        with kept(
            lookup_join(events_df, seen_inspections_df, join_key, "left").fillna(False)
        ) as joined_df:
            # Write pairs first, so a replayed batch still sees the same pending events.
            pairs_df = joined_df.where("inspected_at IS NOT NULL")
            pairs_table.append(
                pairs_df.select(*new_events_df.columns, "inspected_at"), batch_id
            )
            pending_changes_df = joined_df.where("has_waited OR NOT has_arrived")
            pending_table.merge(
                pending_changes_df.select(
                    *new_events_df.columns, F.col("has_arrived").alias(TOMBSTONE_COLUMN)
                ),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch; otherwise every use of either stream rescans the new files of both.
        with kept(batch_df.drop("event_name")) as cached_df:
            match_events(cached_df, batch_id)

    def read() -> DataFrame:
        return pairs_table.read_or_empty().where(
            F.col("inspected_at") <= start_of_day(rules.run_date)
        )

    combined_df = union_all(
        [records.inspections, selections.get_inspection_events(records, rules)]
    )
    return LiveTable(
        spark, folder, combined_df.writeStream.foreachBatch(process_batch), read
    )


def count_pairs_by_month(pairs_df: DataFrame) -> DataFrame:
    """Count the rows of ``live_inspection_pairs`` and their distinct inspections by month."""
    return pairs_df.groupBy(month_start("inspected_at").alias("month_start")).agg(
        F.count("*").alias("pairs"),
        F.count_distinct("inspection_id").alias("inspections"),
    )
