"""Tests that tasks run without the package installed and broadcasts depend on measured size."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from civitally.llm.blocks import MAX_BROADCAST_BYTES_KEY, broadcast_join_if_small
from civitally.llm.jobs import document_packing
from civitally.llm.order_minhash import OrderMinHash
from civitally.llm.toxicity.grammar import Grammar, Matcher
from tests.compare import assert_same_rows
from tests.llm.rows import plan
from tests.test_lost_executors import lose_executor_data, unreliable_executors


def test_pickled_task_runs_without_package_installed():
    def task() -> None:
        assert len(OrderMinHash().shingles("a b c d e f")) == 2
        assert Matcher(Grammar()).judge("Hello")[1] == []

    script = "import pickle, sys; sys.modules['civitally'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), check=True
    )


@pytest.mark.parametrize(("text_bytes", "is_broadcast"), [(10, True), (1_000, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, configure, text_bytes, is_broadcast
):
    configure(
        {MAX_BROADCAST_BYTES_KEY: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {text_bytes}) AS name")
    joined = broadcast_join_if_small(spark.range(20), lookup_df, "id")
    assert joined.count() == 10 and ("Broadcast" in plan(joined)) == is_broadcast


def test_result_is_unchanged_after_executor_data_loss(spark, typical):
    with unreliable_executors(spark):
        result = document_packing(spark, typical)
        result.collect()
    lose_executor_data(spark)
    assert_same_rows(result, document_packing(spark, typical))
