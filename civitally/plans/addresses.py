"""Property-level case analysis: repeat offenders, duplicate complaints and demolitions.

Cases are aggregated to one row per address and day before any ordered window is applied. The date
range then bounds the rows a task sorts for an address, however skewed the addresses are.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.aggregates import sum_columns
from civitally.functions.periods import days_between
from civitally.functions.text import parse_leading_date, tidy_address
from civitally.operators.graph import connected_components
from civitally.operators.joins import lookup_join, union_all
from civitally.operators.periods import aggregate_by_quarter
from civitally.operators.proximity import has_valid_coordinates
from civitally.operators.ranks import top_n_per_key
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize


def _with_normalized_address(df: DataFrame, address_col: str = "location") -> DataFrame:
    return df.where(F.trim(address_col) != "").withColumn(
        "address", tidy_address(address_col)
    )


def repeat_addresses(
    spark: SparkSession, source: Source, rules: Rules = Rules(), places: int = 20
) -> DataFrame:
    """Return each district's top addresses by code-enforcement case count (minimum two cases)."""
    records = Records(spark, source)
    address_counts = (
        selections.with_district(
            _with_normalized_address(selections.get_enforcement_cases(records, rules)),
            records,
        )
        .groupBy("council_district", "address")
        .agg(
            F.count("*").alias("cases"),
            F.expr("count_if(NOT is_closed) AS open_cases"),
            F.expr("date(min(filed_at)) AS first_filed"),
            F.expr("date(max(filed_at)) AS last_filed"),
        )
        .where("cases >= 2")
    )
    ranked = top_n_per_key(
        address_counts,
        "council_district",
        [F.desc("cases"), "address"],
        places,
        "place",
    )
    return ranked.select("council_district", "place", *address_counts.columns[1:])


def duplicate_complaints(
    spark: SparkSession, source: Source, rules: Rules = Rules(), gap_days: int = 14
) -> DataFrame:
    """Sessionize complaints by address and division, allowing gaps of up to ``gap_days``.

    A single inspection can cover each group. Groups with only one complaint are excluded.
    """
    cases = (
        _with_normalized_address(
            selections.filter_not_deleted(Records(spark, source).cases)
        )
        .where("division_id IS NOT NULL AND filed_at IS NOT NULL")
        .withColumn("filed_on", F.to_date("filed_at"))
    )
    keys = ["address", "division_id"]
    date_window = Window.partitionBy(*keys).orderBy("filed_on")
    group_window = Window.partitionBy(*keys, "group")
    starts_new_group = (
        days_between(F.lag("filed_on").over(date_window), "filed_on") > gap_days
    )
    daily_groups = (
        cases.groupBy(*keys, "filed_on")
        .agg(
            F.count("*").alias("filed"),
            F.min(F.struct("filed_at", "case_id")).alias("first"),
        )
        .withColumn("follows_gap", starts_new_group)
        .withColumn("group", F.count_if("follows_gap").over(date_window))
        .withColumns(
            {
                "lead": F.min("first").over(group_window),
                "group_size": F.sum("filed").over(group_window),
            }
        )
        .where("group_size >= 2")
    )
    return lookup_join(cases, daily_groups, [*keys, "filed_on"]).select(
        "case_id",
        "address",
        F.col("lead.case_id").alias("lead_case_id"),
        "group_size",
        days_between("lead.filed_at", "filed_at").alias("days_after_lead"),
    )


def demolition_case_match(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Match each published demolition to the latest case at its address as of its start date."""
    records = Records(spark, source)
    demolitions = _with_normalized_address(records.demolitions, "address").select(
        "address", parse_leading_date("demolition_start").alias("day")
    )
    cases = _with_normalized_address(
        selections.get_enforcement_cases(records, rules)
    ).selectExpr(
        "address", "date(filed_at) AS day", "struct(filed_at, case_id) AS filing"
    )
    cumulative_window = Window.partitionBy("address").orderBy("day")
    return (
        union_all([demolitions, cases])
        .where("day IS NOT NULL")
        .groupBy("address", "day")
        .agg(
            F.expr("bool_or(filing IS NULL) AS demolished"),
            F.count("filing").alias("filed"),
            F.max("filing").alias("filing"),
        )
        .withColumns(
            {
                "prior_cases": F.sum("filed").over(cumulative_window),
                "latest": F.max("filing").over(cumulative_window),
            }
        )
        .where("demolished")
        .select(
            "address",
            F.col("day").alias("start_date"),
            "prior_cases",
            "latest.case_id",
            days_between("latest.filed_at", "day").alias("days_from_filing"),
        )
    )


def compliance_relapse(
    spark: SparkSession, source: Source, rules: Rules = Rules(), within_days: int = 365
) -> DataFrame:
    """Count the cases that reached compliance each quarter and how many of them relapsed.

    A relapse is a new case filed at the same address in the ``within_days`` days after compliance.
    Only cases whose follow-up period is complete by the run date are counted.
    """
    records = Records(spark, source)
    compliance_dates = (
        selections.get_hearing_events(records, rules)
        .where(selections.is_affirmative_compliance(rules))
        .groupBy("case_id")
        .agg(F.expr("date(min(event_at)) AS complied_on"))
    )
    cases = selections.exclude_test_records(
        _with_normalized_address(selections.get_enforcement_cases(records, rules)),
        rules.test_pattern,
    )
    daily_counts = (
        cases.join(compliance_dates, "case_id", "left")
        .withColumn("filed_on", F.to_date("filed_at"))
        .withColumn(
            "complied_on", F.expr("if(complied_on >= filed_on, complied_on, NULL)")
        )
        .selectExpr(
            "address",
            "stack(2, filed_on, 1, 0, complied_on, 0, 1) AS (day, filed, complied)",
        )
        .where("day IS NOT NULL")
        .groupBy("address", "day")
        .agg(*sum_columns("filed", "complied"))
    )
    descending_window = Window.partitionBy("address").orderBy(F.desc("day"))
    next_filing = F.expr("min(if(filed > 0, day, NULL))").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follow_up_end = F.date_add("day", within_days)
    outcomes = daily_counts.withColumn(
        "relapsed", F.when(next_filing <= follow_up_end, F.col("complied"))
    )
    outcomes = outcomes.where(
        (F.col("complied") > 0) & (follow_up_end <= rules.run_date)
    )
    return aggregate_by_quarter(outcomes, "day", *sum_columns("complied", "relapsed"))


def property_identity(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Resolve cases into properties: connected components over shared addresses and coordinates.

    Each property uses its lowest case ID as its ``property_id``.
    """
    cases = selections.filter_not_deleted(Records(spark, source).cases).select(
        "case_id",
        tidy_address("location").alias("address"),
        F.when(has_valid_coordinates(), F.struct("x", "y")).alias("point"),
    )
    # Addresses and points are nodes keyed by their lowest case ID; cases are the edges between them.
    linked = cases
    for match_key in ("address", "point"):
        min_case_ids = cases.groupBy(match_key).agg(
            F.min("case_id").alias(f"by_{match_key}")
        )
        linked = lookup_join(linked, min_case_ids, match_key, "left")
    linked = materialize(
        linked.selectExpr(
            "case_id", "coalesce(by_address, by_point, case_id) AS node", "by_point"
        )
    )
    components = connected_components(linked.select("node", "by_point"))
    case_components = materialize(
        lookup_join(linked, components, "node", "left").selectExpr(
            "case_id", "coalesce(component, node) AS component"
        )
    )
    properties = case_components.groupBy("component").agg(
        F.min("case_id").alias("property_id"), F.count("*").alias("property_cases")
    )
    return lookup_join(case_components, properties, "component").drop("component")
