"""Tests that jobs expressible in SQL exactly match their reference queries."""

import pytest

from civitally.catalog import BATCH_JOBS
from civitally.statements import SQL_FILES

JOBS_WITH_SQL = [name for name in BATCH_JOBS if name in SQL_FILES]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def test_release_on_empty_input_writes_all_directories_with_zero_rows(spark, empty):
    manifest_df = BATCH_JOBS["release"](spark, empty).select("row_count", "total")
    assert manifest_df.collect() == [(0, None)] * 26
