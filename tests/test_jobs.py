"""Tests for persisted job output after reruns, interruptions and invalid input."""

import json
from datetime import date
from pathlib import Path

import duckdb
import pytest

from civitally import Records, Rules, StoredTable
from civitally.cli import main
from civitally.plans import quality, revisions
from civitally.sources.schemas import SchemaError
from tests.compare import assert_same_rows
from tests.tables import collect_by_key
from tests.town import write_test_tables

RULES = Rules(run_date=date(2015, 7, 15))


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_case_events_upsert_is_idempotent(spark, messy, tmp_path):
    first_df = revisions.case_events_upsert(spark, messy, output=tmp_path)
    assert_same_rows(
        revisions.case_events_upsert(spark, messy, output=tmp_path), first_df
    )


@pytest.mark.parametrize(
    ("job", "table", "status"),
    [
        (revisions.case_events_upsert, "case_events", "status"),
    ],
)
def test_replayed_changes_do_not_revert_updates_or_deletes(
    spark, tmp_path, job, table, status
):
    stale_log = "change_id,event_id,change_op,status;1,1,update,Old;2,2,update,Old"
    for name, log in (
        ("all", f"{stale_log};9,1,update,New;10,2,delete,"),
        ("again", stale_log),
    ):
        source = write_test_tables(
            tmp_path / name, case_events="event_id;1;2", case_event_changes=log
        )
        job(spark, source, output=tmp_path)
    stored_df = StoredTable(spark, tmp_path / table, ["event_id"]).read()
    assert collect_by_key(stored_df, "event_id", status) == {1: "New"}


def test_upserted_events_are_readable_as_source(spark, messy, tmp_path):
    merged_df = revisions.case_events_upsert(spark, messy, output=tmp_path)
    assert_same_rows(Records(spark, tmp_path).case_events, merged_df)


def test_second_restatement_reports_no_changes(spark, messy, tmp_path):
    first_df = revisions.hearing_measure_restatement(spark, messy, output=tmp_path)
    second_df = revisions.hearing_measure_restatement(spark, messy, output=tmp_path)
    expected_df = first_df.where("action != 'delete'").selectExpr(
        "measure", "yearqtr", "new_value AS old_value", "new_value", "'same' AS action"
    )
    assert_same_rows(second_df, expected_df)
    assert second_df.where("yearqtr IS NULL").count() == 2


def test_integrity_audit_writes_unmatched_keys(spark, city, tmp_path):
    records = Records(
        spark, city, permits=Records(spark, city).permits.where("permit_id != 1")
    )
    quality.source_integrity_audit(spark, records, output=tmp_path)
    unmatched_df = StoredTable(spark, tmp_path / "unmatched_keys").read()
    assert collect_by_key(
        unmatched_df, "child_table", "parent_table", "unmatched_key", "child_rows"
    ) == {
        "permit_details": ("permits", 1, 1),
        "permit_events": ("permits", 1, 2),
        "permit_meetings": ("permits", None, 1),
    }


def test_cli_writes_query_result(spark, city, tmp_path):
    main(
        f"run case_milestones --source {city} --output {tmp_path} --show 0".split(),
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "results" / "case_milestones")).count() == 8
    )


def test_cli_publishes_nothing_when_source_column_is_missing(spark, city, tmp_path):
    source = tmp_path / "source"
    Records(spark, city).cases.write.parquet(str(source / "cases.parquet"))
    inspections_df = Records(spark, city).inspections.drop("is_complete")
    inspections_df.write.parquet(str(source / "inspections.parquet"))
    command = f"run avg_days_to_first_inspection --source {source} --output {tmp_path}"
    with pytest.raises(SchemaError, match="inspections.is_complete is missing"):
        main(command.split(), spark)
    assert not (tmp_path / "measures").exists()


def test_cli_reports_unknown_rule(tmp_path, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"count_twice": True}))
    with pytest.raises(SystemExit):
        main(
            f"run initial_hearings --source in --output out --rules {rules_path}".split()
        )
    assert "count_twice" in capsys.readouterr().err


def test_cli_lists_jobs_with_descriptions(capsys):
    main(["list"])
    assert "run hearing_history\n    Each hearing" in capsys.readouterr().out
