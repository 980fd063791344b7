"""Tests for StoredTable and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civitally import StoredTable
from civitally.sources.scratch import materialize, get_shared_folder
from civitally.sources.store import TOMBSTONE_COLUMN
from tests.tables import collect_by_key


def make_changes_df(spark, values: str):
    return spark.sql(
        f"SELECT int(k) AS k, v, {TOMBSTONE_COLUMN} FROM VALUES {values} t(k, v, {TOMBSTONE_COLUMN})"
    )


def content(spark, path) -> dict:
    return collect_by_key(StoredTable(spark, path, ["k"]).read(), "k", "v")


@pytest.mark.parametrize("max_merges", [1, 2, 32])
def test_merge_applies_upserts_and_deletes(spark, tmp_path, max_merges):
    table = StoredTable(spark, tmp_path, ["k"], max_merges=max_merges)
    table.replace(
        make_changes_df(spark, "(1, 'a', 0), (2, 'b', 0), (NULL, 'c', 0)").drop(
            TOMBSTONE_COLUMN
        )
    )
    table.merge(
        make_changes_df(
            spark, "(1, '', true), (NULL, 'd', false), (3, 'e', false), (9, '', true)"
        )
    )
    assert content(spark, tmp_path) == {2: "b", None: "d", 3: "e"}
    table.merge(make_changes_df(spark, "(1, 'f', false), (3, '', true)"))
    table.merge(make_changes_df(spark, "(NULL, 'g', false)"))
    assert content(spark, tmp_path) == {1: "f", 2: "b", None: "g"}


@pytest.mark.parametrize("key", [["id"], []])
def test_small_batches_do_not_rewrite_large_table(spark, tmp_path, key):
    base_df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS v")
    table = StoredTable(spark, tmp_path, key).replace(base_df)
    for batch_id in range(40):
        batch_df = spark.sql(f"SELECT {batch_id % 30}L AS id, 'batch {batch_id}' AS v")
        if key:
            table.merge(
                batch_df.withColumn(TOMBSTONE_COLUMN, F.lit(batch_id == 15)), batch_id
            )
        else:
            table.append(batch_df, batch_id)

    data_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert "000001-whole" in data_dirs and len(data_dirs) <= 9 and table.holds(39)
    changed_values = {row.v for row in table.read().where("v LIKE 'batch%'").collect()}
    expected_batch_ids = set(range(10, 40)) - {15} if key else range(40)
    assert changed_values == {
        f"batch {expected_id}" for expected_id in expected_batch_ids
    }
    assert table.read().count() == (49_999 if key else 50_040)


def test_failed_write_preserves_existing_rows_and_allows_next_write(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["k"]).merge(
        make_changes_df(spark, "(1, 'a', false)")
    )
    failing_df = spark.range(2).select(
        F.col("id").alias("k"), F.raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.merge(failing_df.toDF("k", "v"))
    # Simulate partial output from a crashed writer, using dummy file content.
    (tmp_path / "000007-whole").mkdir()
    (tmp_path / "000007-whole" / "part-0.parquet").write_text("half a file")

    assert content(spark, tmp_path) == {1: "a"}
    table.merge(make_changes_df(spark, "(2, 'b', false)"))
    assert content(spark, tmp_path) == {1: "a", 2: "b"}


def test_replayed_batch_is_appended_once(spark, tmp_path):
    for batch_id in (0, 0, 1, 1):
        StoredTable(spark, tmp_path).append(spark.range(3), batch_id)
    assert StoredTable(spark, tmp_path).read().count() == 6
    assert (
        StoredTable(spark, tmp_path).compact().append(spark.range(3), 1).read().count()
        == 6
    )


def test_lost_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    table = StoredTable(spark, tmp_path).append(spark.range(3), batch_id=5)
    with pytest.raises(ValueError, match="already holds batch 5"):
        table.append(spark.range(3), batch_id=0)


def test_replace_preserves_reader_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, tmp_path)
    snapshot_df = table.replace(spark.range(3)).read()
    assert (table.replace(spark.range(5)).read().count(), snapshot_df.count()) == (5, 3)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_missing_table_fails_read_but_supports_read_or_empty(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "absent", schema="k INT, v STRING")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert (table.read_or_empty().columns, table.read_or_empty().count()) == (
        ["k", "v"],
        0,
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
