"""Tests that timeline scans match a brute-force reference regardless of slice size."""

from datetime import datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civitally.operators import timeline
from civitally.operators.timeline import (
    following,
    previous,
    scan,
    prune_large_groups,
    total_before,
)
from tests.tables import collect_by_key

SCHEMA = "key BIGINT, position BIGINT, id BIGINT, value BIGINT"
POSITIONS = [None, -(2**50), -1, 0, 1, 4095, 4096, 2**24, 2**36, 2**36 + 1, 2**50]


def brute_force_scan(rows: list[tuple], strict: bool) -> dict:
    def sort_key(row: tuple) -> tuple:
        return row[1:2] if strict else row[1:3]

    results = {}
    for row in rows:
        group_rows = sorted(
            other
            for other in rows
            if other[0] == row[0] and None not in (row[1], *other)
        )
        before = [other[3] for other in group_rows if sort_key(other) < sort_key(row)]
        after = [other[3] for other in group_rows if sort_key(other) > sort_key(row)]
        results[row[2]] = (
            before[-1] if before else None,
            after[0] if after else None,
            sum(before),
        )
    return results


def run_scan(spark, rows: list[tuple], strict: bool, slice_rows: int) -> dict:
    value = F.col("value")
    aggregations = {
        "last": previous(value),
        "next": following(value),
        "total": total_before(value),
    }
    result = scan(
        spark.createDataFrame(rows, SCHEMA),
        "key",
        F.col("position"),
        "id",
        aggregations,
        strict=strict,
        slice_rows=slice_rows,
    )
    assert result.columns == ["key", "position", "id", "value", *aggregations]
    return collect_by_key(result, "id", *aggregations)


@pytest.mark.parametrize("slice_rows", [1, 10, 5_000])
@pytest.mark.parametrize("strict", [False, True])
def test_scan_matches_brute_force_on_hot_key(spark, strict, slice_rows):
    rng = Random(slice_rows)
    rows = [
        (
            rng.choice([0, 0, rng.randint(1, 30)]),
            rng.choice(POSITIONS),
            rng.choice([-(2**55), 0, 2**13, 2**30, 2**40]) + index,
            rng.choice([None, index]),
        )
        for index in range(400)
    ]
    assert run_scan(spark, rows, strict, slice_rows) == brute_force_scan(rows, strict)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    entries=st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.tuples(
            st.integers(0, 2),
            st.sampled_from(POSITIONS),
            st.none() | st.integers(-9, 9),
        ),
        max_size=30,
    ),
    strict=st.booleans(),
)
def test_scan_matches_brute_force_on_arbitrary_input(spark, entries, strict):
    rows = [
        (key, position, row_id, value)
        for row_id, (key, position, value) in entries.items()
    ]
    assert run_scan(spark, rows, strict, slice_rows=2) == brute_force_scan(rows, strict)


@pytest.mark.parametrize("slice_rows", [2, 5_000])
def test_scan_joins_parents_without_duplicating_rows(spark, slice_rows):
    # Keys 0 and 1 are hot; 1 and 41 have no parent, and parent 99 has no rows.
    df = spark.range(42).selectExpr("if(id < 40, id % 2, id) AS key", "id")
    parents_df = spark.createDataFrame(
        [(0, "hot"), (40, "lone"), (99, "idle")], ["key", "name"]
    )
    aggregations = {"earlier": total_before(F.lit(1))}
    position = F.col("id") * 2**33
    result = scan(
        df,
        "key",
        position,
        "id",
        aggregations,
        parents=parents_df,
        slice_rows=slice_rows,
    )
    assert collect_by_key(result, "id", "name", "earlier") == {
        **{row_id: ("hot", row_id // 2) for row_id in range(0, 40, 2)},
        40: ("lone", 0),
    }


@pytest.mark.parametrize("position", ["id * 1000000000", "id", "7L"])
def test_hot_key_slices_stay_within_row_limit(spark, position):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{position} AS _position", "id AS _id"
    )
    skewed_slices = timeline._find_skewed_slices(df, "key", 5_000)
    slices = df.groupBy("key", timeline._assign_slice("key", skewed_slices))
    assert slices.count().agg(F.max("count")).first()[0] <= 5_000


def test_earliest_counts_can_be_computed_incrementally(spark):
    early = datetime(2015, 1, 1)
    late = datetime(2015, 6, 1)
    schema = "key INT, at TIMESTAMP_NTZ, n BIGINT"
    first_batch_df = spark.createDataFrame(
        [(1, late, 1), (1, None, 2), (2, early, 4)], schema
    )
    second_batch_df = spark.createDataFrame(
        [(1, early, 8), (1, None, 16), (2, early, 32), (2, late, 64)], schema
    )

    def aggregate(df):
        return timeline.earliest_counts(df, "key", "at", ["n"])

    merged = aggregate(aggregate(first_batch_df).union(second_batch_df)).collect()
    assert set(map(tuple, merged)) == {(1, early, 8), (1, None, 18), (2, early, 36)}


@pytest.mark.parametrize("group_rows", [10, 1_000])
def test_pruning_shrinks_large_groups_and_preserves_first_and_last_rows(
    spark, group_rows
):
    df = spark.range(0, 120_000, 1, 4).selectExpr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN id DIV 12 END AS key",
        "CASE WHEN key = -2 THEN 7 WHEN id % 1001 != 0 THEN xxhash64(id) END AS position",
        "id",
    )
    pruned_df = prune_large_groups(df, ["key"], ["position", "id"], group_rows)
    sort_key = F.struct("position", "id")
    aggregations = (
        F.min(sort_key),
        F.max(sort_key),
        F.expr("count_if(key IS NULL OR key >= 0)"),
    )
    before, after = (
        set(input_df.groupBy("key").agg(*aggregations).collect())
        for input_df in (df, pruned_df)
    )
    assert after == before
    assert pruned_df.where("key < 0").count() < group_rows
