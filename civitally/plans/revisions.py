"""Jobs that incrementally update stored tables from the event change log.

Each keeps a journal of the latest change per event alongside its table, so changes can be batched
arbitrarily and arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators.changes import apply_changes, record_changes
from civitally.operators.joins import lookup_join, null_safe_join_condition, union_all
from civitally.operators.periods import aggregate_by_quarter
from civitally.operators.timeline import (
    following,
    previous,
    scan,
    total_before,
    with_predecessor,
)
from civitally.plans import figures, selections
from civitally.plans.details import case_history_label
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize, new_scratch_path
from civitally.sources.store import TOMBSTONE_COLUMN, StoredTable


def _get_journal_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, f"{table.path}_journal", ["event_id"])


def case_events_upsert(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    output: str | None = None,
) -> DataFrame:
    """Merge the change log into a stored copy of the events, creating the copy if it is missing.

    Only changed events are written. The previous version stays readable until the write commits.
    """
    records = Records(spark, source)
    table = StoredTable(
        spark,
        f"{output or new_scratch_path(spark, 'events')}/case_events",
        ["event_id"],
    )
    if not table.exists():
        table.replace(records.case_events)
    changes = record_changes(
        _get_journal_table(table), records.case_event_changes, "event_id"
    )
    return table.merge(
        changes.select(*records.case_events.columns, TOMBSTONE_COLUMN)
    ).read()


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on ``keys``, with values in ``old`` and ``new`` structs."""
    value_columns = [name for name in old_df.columns if name not in keys]
    before = old_df.select(*keys, F.struct(*value_columns).alias("old")).alias("before")
    after = new_df.select(*keys, F.struct(*value_columns).alias("new")).alias("after")
    return before.join(
        after, null_safe_join_condition("before", "after", keys), "full"
    ).selectExpr(
        *(f"coalesce(before.{key}, after.{key}) AS {key}" for key in keys),
        "old",
        "new",
        """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                WHEN old <=> new THEN 'same' ELSE 'update' END AS action""",
        f"new IS NULL AS {TOMBSTONE_COLUMN}",
    )


def _get_hearing_history(records: Records, rules: Rules) -> DataFrame:
    hearings = selections.get_reported_hearings(records, rules)
    return hearings.selectExpr("event_id", "case_id", "event_at", "status AS judgment")


def _with_previous_hearing(hearings: DataFrame) -> DataFrame:
    """Link each hearing to the previous one. The input must include every hearing of its cases."""
    return with_predecessor(materialize(hearings), *selections.EVENT_ORDER).select(
        *hearings.columns,
        F.to_date("event_at").alias("hearing_date"),
        F.to_date("previous.event_at").alias("last_hearing"),
        case_history_label("previous.event_at").alias("case_history"),
    )


def hearing_history_refresh(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    output: str | None = None,
) -> DataFrame:
    """Apply the change log to a stored hearing history and return the affected rows.

    Changing one hearing can alter the predecessor of others, so both the old and the new case of
    each changed hearing are recomputed. This needs only the stored history; the events table is
    read only for the initial load. Deleted rows are returned with their old values.
    """
    records = Records(spark, source)
    path = f"{output or new_scratch_path(spark, 'history')}/hearing_history"
    table = StoredTable(spark, path, ["event_id"])
    if not table.exists():
        table.replace(_with_previous_hearing(_get_hearing_history(records, rules)))
    stored_history = table.read()

    changes = record_changes(
        _get_journal_table(table), records.case_event_changes, "event_id"
    )
    upserts = _get_hearing_history(
        Records(spark, records, case_events=changes.where(~F.col(TOMBSTONE_COLUMN))),
        rules,
    )
    stale_hearings = stored_history.join(changes, "event_id", "left_semi")
    affected_cases = union_all(
        df.select("case_id") for df in (upserts, stale_hearings)
    ).distinct()
    old_history = materialize(
        lookup_join(stored_history, affected_cases, "case_id", "left_semi")
    )
    unchanged_hearings = old_history.join(changes, "event_id", "left_anti").select(
        *upserts.columns
    )
    new_history = _with_previous_hearing(unchanged_hearings.unionByName(upserts))

    diff = materialize(
        _join_snapshots(old_history, new_history, ["event_id"]).where(
            "action != 'same'"
        )
    )
    table.merge(diff.select("event_id", "new.*", TOMBSTONE_COLUMN))

    # The timestamp is stored for ordering, but a change to the time of day alone is not reported.
    output_columns = [
        "case_id",
        "hearing_date",
        "judgment",
        "last_hearing",
        "case_history",
    ]
    return diff.where(
        ~null_safe_join_condition("old", "new", output_columns)
    ).selectExpr(
        "event_id",
        "action",
        *(f"coalesce(new, old).{name} AS {name}" for name in output_columns),
    )


def _compute_hearing_measures(
    events: DataFrame, records: Records, rules: Rules
) -> DataFrame:
    records = Records(records.spark, records, case_events=events)
    initial_counts = figures.first_hearings(records, rules)
    compliance_hearings = selections.get_reported_hearings(records, rules).where(
        selections.is_compliance_judgment(rules)
    )
    compliance_counts = aggregate_by_quarter(
        compliance_hearings, "event_at", F.count("*").alias("value")
    )
    return union_all(
        [
            initial_counts.selectExpr(
                "'initial' AS measure", "yearqtr", "initial_hearings AS value"
            ),
            compliance_counts.selectExpr("'compliance' AS measure", "yearqtr", "value"),
        ]
    )


def hearing_measure_restatement(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    output: str | None = None,
) -> DataFrame:
    """Restate the published initial-hearing and compliance counts after applying the change log.

    Returns the old and new value for every quarter. If nothing has been published yet, the
    pre-change values are published first as a baseline.
    """
    records = Records(spark, source)
    keys = ["measure", "yearqtr"]
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'restated')}/hearing_measures", keys
    )
    original_events = materialize(
        selections.get_events_by_category(records, rules.hearing_category)
    )
    if not table.exists():
        table.replace(_compute_hearing_measures(original_events, records, rules))
    journal = _get_journal_table(table)
    record_changes(journal, records.case_event_changes, "event_id")
    updated_events = apply_changes(original_events, journal.read(), "event_id")
    restated_measures = _compute_hearing_measures(updated_events, records, rules)
    diff = materialize(_join_snapshots(table.read(), restated_measures, keys))
    table.merge(
        diff.where("action != 'same'").select(*keys, "new.value", TOMBSTONE_COLUMN)
    )
    return diff.selectExpr(
        *keys, "old.value AS old_value", "new.value AS new_value", "action"
    )


def event_status_versions(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    output: str | None = None,
) -> DataFrame:
    """Store an SCD Type 2 history of each event's status and flags, with validity intervals.

    The history explains why a past report differs from the current one. A change that leaves the
    status and flags unchanged creates no version, and a delete closes one without opening another.
    """
    records = Records(spark, source)
    state_expr = "struct(status, is_complete, is_deleted)"
    change_log = records.case_event_changes.selectExpr(
        "event_id",
        "change_id",
        "changed_at",
        f"if(change_op = 'delete', NULL, {state_expr}) AS state",
    )
    changed_ids = change_log.select("event_id").distinct()
    initial_states = records.case_events.selectExpr(
        "event_id", f"{state_expr} AS state"
    )

    # Give the initial state the minimum change_id so that it sorts before every change.
    state_history = materialize(
        union_all(
            [
                change_log.distinct(),
                initial_states.join(changed_ids, "event_id", "left_semi"),
            ]
        )
        .withColumn("is_change", F.isnotnull("change_id"))
        .fillna(-(2**63), "change_id")
    )
    order = ("event_id", F.col("change_id"), "is_change")
    transitions = scan(state_history, *order, {"before": previous(F.struct("state"))})
    transitions = materialize(
        transitions.where("NOT state <=> before.state").drop("before")
    )
    intervals = scan(
        transitions,
        *order,
        {
            "earlier_versions": total_before(F.isnotnull("state").cast("int")),
            "valid_to": following(F.col("changed_at")),
        },
    )
    versions = intervals.where("state IS NOT NULL").selectExpr(
        "event_id",
        "int(earlier_versions + 1) AS version",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
    )
    unchanged = initial_states.join(changed_ids, "event_id", "left_anti")
    versions = union_all(
        [versions, unchanged.selectExpr("event_id", "1 AS version", "state.*")]
    )
    path = f"{output or new_scratch_path(spark, 'versions')}/event_status_versions"
    return StoredTable(spark, path).replace(versions).read()
