"""Tests that physical plans scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally import Records, Rules
from civitally.catalog import BATCH_JOBS
from civitally.operators.joins import filter_by_codes, lookup_join
from civitally.plans import events, figures, quality

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of records written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    result = joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    assert len(result.collect()) == 5000
    assert "skew=true" in plan(result)


@pytest.mark.parametrize(("max_listed", "is_joined"), [(4, False), (3, True)])
def test_filter_by_codes_joins_only_above_in_list_limit(spark, max_listed, is_joined):
    df = spark.range(9).selectExpr("id", "nullif(id, 0) AS code")
    codes_df = spark.createDataFrame([(2,), (2,), (5,), (None,)], "code LONG")
    filtered_df = filter_by_codes(df, codes_df, "code", max_listed)
    assert sorted(filtered_df.collect()) == [(2, 2), (5, 5)]
    assert ("Join" in plan(filtered_df)) == is_joined


def test_initial_hearings_scan_events_once_without_a_window(spark, typical, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"})
    plan_text = plan(figures.first_hearings(Records(spark, typical), Rules()))
    (scan,) = [line for line in plan_text.splitlines() if "case_events.parquet" in line]
    assert "EqualTo(is_complete,true)" in scan
    assert "In(event_type_id" in scan
    assert "event_name" not in scan
    assert "description" not in plan_text
    assert "Window" not in plan_text


@pytest.mark.parametrize("name", ["nearby_open_cases"])
def test_job_does_not_force_broadcast(spark, typical, configure, name):
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in plan(BATCH_JOBS[name](spark, typical))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("case_milestones", 3),
        ("permit_exclusion_audit", 4),
    ],
)
def test_each_large_table_is_shuffled_once(spark, typical, configure, name, tables):
    configure(NO_BROADCAST_CONF)
    assert (
        plan(BATCH_JOBS[name](spark, typical)).count("Exchange hashpartitioning")
        == tables
    )


@pytest.mark.parametrize("name", ["repeat_addresses", "hearing_audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, typical, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan(BATCH_JOBS[name](spark, typical))
    )


@pytest.mark.parametrize(
    "name", ["district_scorecard", "hearing_reset_percent", "test_record_impact"]
)
def test_events_are_partially_aggregated_before_shuffle(
    spark, typical, configure, name
):
    configure({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"})
    *fragments_above_scans, _ = plan(BATCH_JOBS[name](spark, typical)).split(
        "case_events.parquet"
    )
    assert fragments_above_scans
    assert all(
        "partial_" in fragment.rpartition("Exchange")[2]
        for fragment in fragments_above_scans
    )


def test_hearing_metrics_scan_events_and_cases_once(spark, typical, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan_text = plan(figures.hearing_months(Records(spark, typical), Rules()))
    assert (
        plan_text.count("case_events.parquet"),
        plan_text.count("/cases.parquet"),
    ) == (1, 1)


def test_integrity_audit_scales_partitions_with_key_count(
    spark, empty, configure, monkeypatch
):
    configure({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "1"})
    inspections_df = spark.range(1_500_000).selectExpr(
        "id AS inspection_id",
        "if(id % 5 = 0, NULL, id) AS case_id",
        "CAST(NULL AS timestamp_ntz) AS inspected_at",
        "true AS is_complete",
        "false AS is_deleted",
    )
    original_follow = quality._follow
    captured_dfs = {}

    def follow_spy(link, *args):
        return captured_dfs.setdefault(
            (link.child, link.parent), original_follow(link, *args)
        )

    monkeypatch.setattr(quality, "_follow", follow_spy)
    audit_df = quality.source_integrity_audit(
        spark, Records(spark, empty, inspections=inspections_df)
    )
    assert audit_df.where("checked > 0").collect() == [
        ("inspections", "cases", 1_500_000, 300_000, 1_200_000, 0)
    ]
    partition_counts = (
        captured_dfs["inspections", "cases"]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(key_count for _, key_count in partition_counts) <= 1_000_000


def test_variants_shuffle_events_once_and_prune_skewed_case(
    spark, typical, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    events_df = spark.range(200_000).selectExpr(
        "id AS event_id",
        "if(id < 4000, id, 1) AS case_id",
        "1L AS event_type_id",
        "if(id % 2 = 0, 'Visit', 'Notice') AS event_name",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2015-01-01') AS event_at",
        "'Done' AS status",
        "bigint(NULL) AS spawn_id",
        "int(NULL) AS spawn_type",
        "true AS is_complete",
        "false AS is_deleted",
    )
    original_histogram = events.histogram
    captured_dfs = []

    def histogram_spy(df, *args):
        captured_dfs.append(df)
        return original_histogram(df, *args)

    monkeypatch.setattr(events, "histogram", histogram_spy)
    events.case_process_variants(spark, Records(spark, typical, case_events=events_df))
    shuffle_counts = count_shuffled_rows(*captured_dfs)
    assert len(shuffle_counts) == 2 and max(shuffle_counts) < 6_000


def test_spillover_limits_site_replication_in_shuffles(spark, typical, configure):
    configure(NO_BROADCAST_CONF)
    sites_df = BATCH_JOBS["demolition_spillover"](spark, typical)
    assert max(count_shuffled_rows(sites_df)) <= 12 * sites_df.count()
    assert "Broadcast" not in plan(sites_df)
