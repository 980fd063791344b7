"""Tests that job results are unchanged when all executor data is lost during a run."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from civitally.catalog import BATCH_JOBS
from civitally.statements import load_statement
from tests.compare import assert_matches_sql


def lose_executor_data(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@contextmanager
def unreliable_executors(spark: SparkSession) -> Iterator[None]:
    stop_event = threading.Event()

    def inject_failures() -> None:
        # Inject at most three failures: Spark aborts a stage after four consecutive ones.
        for delay_seconds in (0.5, 0.7, 1.0):
            if not stop_event.wait(delay_seconds):
                lose_executor_data(spark)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "previous_case_event",
        "hearing_history_refresh",
        "event_lineage",
        "blight_clusters",
    ],
)
def test_job_recovers_from_executor_loss_during_and_after_run(spark, messy, name):
    with unreliable_executors(spark):
        result = BATCH_JOBS[name](spark, messy)
        result.collect()
    lose_executor_data(spark)
    assert_matches_sql(result, load_statement(name), messy)
