"""Data quality checks: referential integrity, timestamp validity, duplicates and consistency."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from civitally.functions.aggregates import sum_columns
from civitally.functions.periods import days_between
from civitally.operators.joins import lookup_join, union_all
from civitally.plans import selections
from civitally.rules import Rules
from civitally.session import run_concurrently
from civitally.sources.records import Records, Source
from civitally.sources.schemas import OPERATIONAL_SCHEMAS
from civitally.sources.scratch import materialize, new_scratch_path
from civitally.sources.store import StoredTable


@dataclass(frozen=True)
class _ForeignKey:
    """A foreign key. If ``spawn_type`` is set, it applies to ``spawn_id`` in rows of that type."""

    child: str
    parent: str
    key: str
    spawn_type: int | None = None

    def names(self) -> list[str]:
        return [f"'{self.child}' AS child_table", f"'{self.parent}' AS parent_table"]


def _get_foreign_keys(rules: Rules) -> list[_ForeignKey]:
    return [
        _ForeignKey("inspections", "cases", "case_id"),
        _ForeignKey("case_events", "cases", "case_id"),
        _ForeignKey("case_details", "cases", "case_id"),
        _ForeignKey("permit_details", "permits", "permit_id"),
        _ForeignKey("permit_events", "permits", "permit_id"),
        _ForeignKey("permit_meetings", "permits", "permit_id"),
        _ForeignKey("case_events", "event_types", "event_type_id"),
        _ForeignKey(
            "case_events", "inspections", "inspection_id", rules.spawned_by_inspection
        ),
        _ForeignKey("case_events", "case_events", "event_id", rules.spawned_by_event),
    ]


def _follow(link: _ForeignKey, records: Records, tasks: int) -> DataFrame:
    """Count child rows per ``parent_key``; ``parent_deleted`` is null if no parent matches.

    ``tasks`` sets the partition count explicitly. Spark would size partitions by compressed bytes,
    and key-only rows compress so well that each task would sort many millions of them. Child rows
    are aggregated before the join, which reduces a hot key to a single row.
    """
    children = records[link.child]
    child_key = link.key
    if link.spawn_type is not None:
        children = children.where(F.col("spawn_type") == link.spawn_type)
        child_key = "spawn_id"
    parents = records[link.parent].repartition(tasks, link.key)
    deleted_expr = "is_deleted <=> true" if "is_deleted" in parents.columns else "false"
    parents = parents.selectExpr(
        f"{link.key} AS parent_key", f"{deleted_expr} AS parent_deleted"
    )
    return (
        children.groupBy(F.col(child_key).alias("parent_key"))
        .count()
        .repartition(tasks, "parent_key")
        .join(parents, "parent_key", "left")
        .selectExpr(*link.names(), "parent_key", "parent_deleted", "count")
    )


def source_integrity_audit(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    output: str | None = None,
    keys_per_task: int = 1_000_000,
) -> DataFrame:
    """Count rows with a null key, missing parent or deleted parent for all nine foreign keys.

    Schemas are validated first. Keys with no matching parent are written to ``unmatched_keys``
    with their row counts. The join partition count scales with table size so that no task
    processes much more than ``keys_per_task`` keys.
    """
    records = Records(spark, source)
    records.check(OPERATIONAL_SCHEMAS)
    foreign_keys = _get_foreign_keys(rules)
    row_counts = run_concurrently(
        spark, lambda table: records[table].count(), OPERATIONAL_SCHEMAS
    )
    sizes = dict(zip(OPERATIONAL_SCHEMAS, row_counts))
    num_partitions = {
        fk: 1 + (sizes[fk.child] + sizes[fk.parent]) // keys_per_task
        for fk in foreign_keys
    }
    group_cols = ["child_table", "parent_table"]
    findings = materialize(
        union_all(_follow(fk, records, num_partitions[fk]) for fk in foreign_keys)
        .withColumn(
            "unmatched_key", F.expr("if(parent_deleted IS NULL, parent_key, NULL)")
        )
        .groupBy(*group_cols, "parent_deleted", "unmatched_key")
        .agg(F.sum("count").alias("child_rows"))
    )
    StoredTable(
        spark, f"{output or new_scratch_path(spark, 'audit')}/unmatched_keys"
    ).replace(findings.where("parent_deleted IS NULL").drop("parent_deleted"))

    counts = findings.selectExpr(
        *group_cols,
        "child_rows AS checked",
        "if(parent_deleted IS NULL AND unmatched_key IS NULL, child_rows, 0) AS null_keys",
        "if(unmatched_key IS NOT NULL, child_rows, 0) AS orphans",
        "if(parent_deleted, child_rows, 0) AS deleted_parents",
    )
    structs_sql = ", ".join(f"struct({', '.join(fk.names())})" for fk in foreign_keys)
    table_pairs = spark.range(1).selectExpr(f"inline(array({structs_sql}))")
    return (
        union_all([counts, table_pairs])
        .groupBy(*group_cols)
        .agg(*sum_columns(*counts.columns[2:]))
    )


def timestamp_audit(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    plausible_years: int = 20,
) -> DataFrame:
    """Count the null, implausible, future and exact-midnight values in each timestamp column.

    These explain the null and outlier quarters in the measures. A timestamp is implausible, and
    most likely a placeholder, if its year is more than ``plausible_years`` from the run date's.
    """
    records = Records(spark, source)
    timestamps = union_all(
        records[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{field.name}' AS column_name",
            f"{field.name} AS at",
        )
        for table, schema in OPERATIONAL_SCHEMAS.items()
        for field in schema
        if isinstance(field.dataType, TimestampNTZType)
    )
    is_implausible = F.abs(F.year("at") - rules.run_date.year) > plausible_years
    return timestamps.groupBy("table_name", "column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("at")).alias("missing"),
        F.count_if(is_implausible).alias("implausible"),
        F.count_if(~is_implausible & (F.to_date("at") > rules.run_date)).alias(
            "after_run_date"
        ),
        F.count_if(F.to_timestamp_ntz(F.to_date("at")) == F.col("at")).alias(
            "at_midnight"
        ),
    )


def double_entered_events(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Find duplicate events with different ids, treating each group's lowest id as the original."""
    dedup_key = F.struct(
        "case_id", "event_type_id", "event_at", "status", "spawn_type", "spawn_id"
    )
    events = (
        selections.filter_not_deleted(Records(spark, source).case_events)
        .where(
            "case_id IS NOT NULL AND event_type_id IS NOT NULL AND event_at IS NOT NULL"
        )
        .select("event_id", dedup_key.alias("content"))
    )
    duplicate_groups = (
        events.groupBy("content")
        .agg(F.min("event_id").alias("kept_event_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        lookup_join(events, duplicate_groups, "content")
        .where("event_id != kept_event_id")
        .select("event_id", "content.case_id", "kept_event_id", "copies")
    )


def case_details_drift(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Find cases whose manually entered first-inspection date differs from their inspections."""
    records = Records(spark, source)
    return (
        records.case_details.join(
            selections.summarize_inspections_by_case(records), "case_id", "left"
        )
        .selectExpr(
            "case_id", "date(first_inspection_at) AS noted", "inspected_on AS actual"
        )
        .where("NOT noted <=> actual")
        .withColumns(
            {
                "problem": F.when(F.isnull("noted"), "not_noted")
                .when(F.isnull("actual"), "no_inspection")
                .otherwise("different_day"),
                "days_off": days_between("actual", "noted"),
            }
        )
    )
