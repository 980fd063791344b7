"""Measures and totals that are updated incrementally after every micro-batch.

Each job takes its own output directory and a ``Records`` in which the tables listed in the job's
docstring are streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.aggregates import sum_or_zero, sum_columns
from civitally.functions.periods import month_start, quarter_label
from civitally.functions.text import parse_leading_date, parse_whole_number
from civitally.operators.periods import aggregate_by_quarter
from civitally.plans import figures, selections
from civitally.rules import Rules
from civitally.sources.records import Records
from civitally.sources.schemas import LIEN_WAIVERS
from civitally.sources.store import StoredTable
from civitally.streaming.live import (
    BatchKeys,
    LiveTable,
    CaseLookupCache,
    RestatedTotalsSink,
    build_upsert_writer,
)


def _get_case_keyed_table(records: Records, path: str) -> StoredTable:
    return StoredTable(records.spark, path, ["case_id"], sort_by="case_id")


def live_turnaround(records: Records, folder: str, rules: Rules = Rules()) -> LiveTable:
    """Maintain the mean days to first inspection from a stream of ``inspections``.

    A late-arriving earlier or undated inspection moves its case to another quarter or drops it.
    """
    spark = records.spark
    state_table = _get_case_keyed_table(records, f"{folder}/first_visits")
    daily_table = StoredTable(
        spark, f"{folder}/days", schema="period DATE, ages BIGINT, cases BIGINT"
    )
    case_cache = CaseLookupCache(
        lambda: selections.get_turnaround_cases(records, rules).select(
            "case_id", "filed_at"
        )
    )

    def build_case_state(inspections_df: DataFrame, batch_keys: BatchKeys) -> DataFrame:
        return selections.first_visits(inspections_df).join(
            batch_keys.rows_of(case_cache.read), "case_id", "left"
        )

    def aggregate_deltas(signed_df: DataFrame) -> DataFrame:
        return (
            selections.with_age(signed_df)
            .groupBy(F.to_date("inspected_at").alias("period"))
            .agg(
                F.expr("sum(sign * age_in_days) AS ages"), F.expr("sum(sign) AS cases")
            )
        )

    def read() -> DataFrame:
        return aggregate_by_quarter(
            daily_table.read_or_empty().where(F.col("period") <= rules.run_date),
            "period",
            F.expr("sum(ages) / sum(cases) AS value"),
            F.expr("sum(cases) AS count"),
        )

    inspections_df = selections.filter_completed(records.inspections).select(
        "case_id", "inspected_at"
    )
    writer = inspections_df.writeStream.foreachBatch(
        RestatedTotalsSink(state_table, daily_table, build_case_state, aggregate_deltas)
    )
    return LiveTable(spark, folder, writer, read)


def _build_hearing_case_cache(records: Records, rules: Rules) -> CaseLookupCache:
    columns = "case_id", "true AS is_reported"
    return CaseLookupCache(
        lambda: selections.get_hearing_cases(records, rules).selectExpr(*columns)
    )


def live_first_hearings(
    records: Records, folder: str, rules: Rules = Rules()
) -> LiveTable:
    """Maintain counts of first hearings and both reset types from a stream of ``case_events``.

    A late-arriving earlier hearing supersedes those previously counted as first.
    """
    spark = records.spark
    state_table = _get_case_keyed_table(records, f"{folder}/initial_hearings")
    schema = ", ".join(
        ["period STRING", *(f"{name} BIGINT" for name in figures.HEARING_COUNTS)]
    )
    quarterly_table = StoredTable(spark, f"{folder}/quarters", schema=schema)
    case_cache = _build_hearing_case_cache(records, rules)

    def build_case_state(counts_df: DataFrame, batch_keys: BatchKeys) -> DataFrame:
        cases_df = batch_keys.rows_of(case_cache.read)
        return figures.keep_initial_hearings(counts_df, rules).join(
            cases_df, "case_id", "left"
        )

    def aggregate_deltas(signed_df: DataFrame) -> DataFrame:
        return (
            signed_df.where("is_reported")
            .groupBy(quarter_label("event_at").alias("period"))
            .agg(
                *(
                    F.expr(f"sum(sign * {name}) AS {name}")
                    for name in figures.HEARING_COUNTS
                )
            )
        )

    def read() -> DataFrame:
        quarterly_df = quarterly_table.read_or_empty().withColumnRenamed(
            "period", "yearqtr"
        )
        return figures.nullify_unjudged_resets(quarterly_df, rules)

    counts_df = figures.hearing_counts(records, rules)
    writer = counts_df.writeStream.foreachBatch(
        RestatedTotalsSink(
            state_table, quarterly_table, build_case_state, aggregate_deltas
        )
    )
    return LiveTable(spark, folder, writer, read)


def live_compliance(records: Records, folder: str, rules: Rules = Rules()) -> LiveTable:
    """Maintain the compliance measure from a stream of ``case_events``.

    The state is one count per month. It is stored in a table rather than a streaming aggregation,
    so each batch can be pre-aggregated by case before the join with the cases. With
    ``rules.count_cases_once``, each case's first finding is stored as well.
    """
    spark = records.spark
    monthly_table = StoredTable(
        spark, f"{folder}/months", schema="period DATE, database_rows BIGINT"
    )
    quarterly_table = StoredTable(
        spark, f"{folder}/quarters", schema="yearqtr STRING, value BIGINT"
    )
    case_cache = _build_hearing_case_cache(records, rules)

    def update_hearing_counts(hearings_df: DataFrame, batch_id: int) -> None:
        cases_df = BatchKeys(hearings_df).rows_of(case_cache.read)
        batch_counts_df = figures.monthly_counts(
            hearings_df, "event_at", F.count("*"), cases_df
        )
        combined_df = monthly_table.read_or_empty().union(batch_counts_df)
        monthly_table.replace(
            combined_df.groupBy("period").agg(*sum_columns("database_rows")), batch_id
        )

    def build_case_state(hearings_df: DataFrame, batch_keys: BatchKeys) -> DataFrame:
        return figures.first_findings(hearings_df).join(
            batch_keys.rows_of(case_cache.read), "case_id", "left"
        )

    def aggregate_deltas(signed_df: DataFrame) -> DataFrame:
        dated_df = signed_df.where("is_reported AND event_at IS NOT NULL")
        by_month = dated_df.groupBy(month_start("event_at").alias("period"))
        return by_month.agg(F.sum("sign").alias("database_rows"))

    update_case_counts = RestatedTotalsSink(
        _get_case_keyed_table(records, f"{folder}/findings"),
        monthly_table,
        build_case_state,
        aggregate_deltas,
    )
    update_monthly_counts = (
        update_case_counts if rules.count_cases_once else update_hearing_counts
    )

    def process_batch(hearings_df: DataFrame, batch_id: int) -> None:
        update_monthly_counts(hearings_df, batch_id)
        monthly_df = monthly_table.read().withColumnRenamed("period", "month_start")
        quarterly_table.replace(
            figures.with_ledger(monthly_df, LIEN_WAIVERS, records, rules), batch_id
        )

    compliance_events_df = selections.get_compliance_events(records, rules).select(
        "case_id", "event_at"
    )
    writer = compliance_events_df.writeStream.foreachBatch(process_batch)
    return LiveTable(spark, folder, writer, quarterly_table.read_or_empty)


def live_demolitions(
    records: Records, folder: str, rules: Rules = Rules()
) -> LiveTable:
    """Maintain demolition and unit counts by program and month from a stream of ``demolitions``.

    Republished rows are deduplicated, no matter how late they arrive.
    """
    group_keys = ["program", "month_start"]
    counts_df = (
        records.demolitions.dropDuplicates()
        .withColumn("month_start", month_start(parse_leading_date("demolition_start")))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("demolitions"),
            sum_or_zero(parse_whole_number("units")).alias("units"),
        )
    )
    monthly_table = StoredTable(
        records.spark, f"{folder}/months", group_keys, schema=counts_df.schema
    )
    return LiveTable(
        records.spark,
        folder,
        build_upsert_writer(counts_df, monthly_table),
        monthly_table.read_or_empty,
    )
