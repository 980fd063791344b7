"""Tests that streaming jobs match batch results despite late data, restarts and replayed batches."""

import os
from collections.abc import Callable
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally import Records, Rules, StoredTable
from civitally.catalog import STREAMING_JOBS
from civitally.streaming.live import BatchKeys, CaseLookupCache, read_parquet_stream
from tests.tables import make_arrow_table, collect_by_key


class StreamingJobHarness:
    """Feed input files to a streaming job, restarting the job on each ``deliver`` call."""

    def __init__(self, spark, name: str, source: str, folder: Path):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.job, self.streamed = STREAMING_JOBS[name]
        self.rules = Rules()
        self.numbers = count()
        for table in self.streamed:
            (folder / table).mkdir()

    def deliver(self, **tables: str | pa.Table) -> DataFrame:
        for table, rows in tables.items():
            rows = make_arrow_table(table, rows) if isinstance(rows, str) else rows
            pa.parquet.write_table(
                rows, self.folder / table / f"{next(self.numbers)}.parquet"
            )
        streams = {
            name: read_parquet_stream(self.spark, self.folder / name, name)
            for name in self.streamed
        }
        records = Records(self.spark, self.source, **streams)
        return self.job(records, self.folder / "job", self.rules).catch_up().read()

    def lose_last_commit(self) -> None:
        """Simulate a crash just before the last batch was committed to the checkpoint."""
        commits_dir = self.folder / "job" / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def lose_last_write(self, table: str) -> None:
        """Simulate a crash during the last write to ``table``."""
        max((self.folder / "job" / table).glob("*/_SUCCESS")).unlink()
        self.lose_last_commit()


@pytest.fixture
def office(spark, tmp_path) -> Callable[[str, str], StreamingJobHarness]:
    return lambda name, source: StreamingJobHarness(spark, name, source, tmp_path)


def test_state_is_stored_on_disk_without_changing_session_conf(
    spark, office, city, tmp_path
):
    original_conf = spark.conf.getAll
    office("demolitions", city).deliver(demolitions="address,units\n1 Elm,2\n")
    assert list(tmp_path.rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_file_with_old_modification_time_is_ingested(office, city, tmp_path):
    job = office("demolitions", city)
    job.deliver(demolitions="address,units\n1 Elm,2\n")
    late_file = tmp_path / "demolitions" / "mislaid.parquet"
    pa.parquet.write_table(
        make_arrow_table("demolitions", "address,units\n2 Elm,3\n"), late_file
    )
    year_ago = late_file.stat().st_mtime - 365 * 24 * 3600
    os.utime(late_file, (year_ago, year_ago))
    assert job.deliver().first().units == 5


def make_inspection_csv(inspection_id: int, case_id: int, inspected_at: str) -> str:
    header = "inspection_id,case_id,inspected_at,is_complete,is_deleted"
    return f"{header}\n{inspection_id},{case_id},{inspected_at},true,false\n"


def test_late_inspections_change_case_quarter_then_retract_case(office, city):
    job = office("turnaround", city)

    def run_batch(**tables) -> dict:
        return collect_by_key(job.deliver(**tables), "yearqtr", "value", "count")

    assert run_batch(inspections=make_inspection_csv(1, 2, "2015-04-10")) == {
        "2015 Q2": (90.0, 1)
    }
    assert run_batch(inspections=make_inspection_csv(2, 2, "2015-01-12")) == {
        "2015 Q1": (2.0, 1)
    }
    job.lose_last_write("first_visits")
    assert run_batch() == {"2015 Q1": (2.0, 1)}
    assert run_batch(inspections=make_inspection_csv(3, 2, "")) == {}


def test_case_added_between_batches_causes_no_retraction(office, city, empty):
    job = office("turnaround", empty)
    assert job.deliver(inspections=make_inspection_csv(1, 2, "2015-04-10")).isEmpty()
    job.source = city
    result = job.deliver(inspections=make_inspection_csv(2, 2, "2015-01-12"))
    assert collect_by_key(result, "yearqtr", "value", "count") == {"2015 Q1": (2.0, 1)}


def test_overdue_case_is_inserted_updated_and_deleted(office, city):
    job = office("overdue_inspections", city)

    def run_batch(**tables) -> dict:
        return collect_by_key(
            job.deliver(**tables), "case_id", "inspected_on", "days_overdue"
        )

    case_csv = "case_id,filed_at,division_id,is_deleted\n1,2016-01-01,3,false\n"
    assert run_batch(cases=case_csv) == {1: (None, 44)}
    assert run_batch(inspections=make_inspection_csv(1, 1, "2016-02-03")) == {
        1: (date(2016, 2, 3), 3)
    }
    assert run_batch(inspections=make_inspection_csv(2, 1, "2016-01-31 23:59")) == {}


def test_event_is_buffered_until_inspection_arrives_and_paired_once(office, city):
    job = office("inspection_pairs", city)
    event_csv = "event_id,spawn_id,spawn_type,is_deleted\n7,1,1,false\n"
    assert job.deliver(case_events=event_csv).isEmpty()
    job.deliver(inspections=make_inspection_csv(1, 1, "2015-01-02"))
    job.lose_last_write("events_waiting")
    assert collect_by_key(job.deliver(), "event_id", "inspection_id") == {7: 1}
    assert job.deliver(inspections=make_inspection_csv(2, 1, "2015-01-03")).count() == 1


def test_pairing_scans_each_input_row_once_and_releases_cache(spark, typical, tmp_path):
    job, streamed_tables = STREAMING_JOBS["inspection_pairs"]
    streams, input_row_count = {}, 0
    for table in streamed_tables:
        rows = pa.parquet.read_table(f"{typical}/{table}.parquet")
        pa.parquet.write_to_dataset(rows, tmp_path / table)
        streams[table] = read_parquet_stream(spark, tmp_path / table, table)
        input_row_count += len(rows)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    query = job(Records(spark, typical, **streams), tmp_path / "job").start(
        availableNow=True
    )
    query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == input_row_count
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_pairing_skips_null_ids_and_keeps_duplicates(office, city):
    job = office("inspection_pairs", city)
    inspection_header = "inspection_id,case_id,inspected_at,is_complete,is_deleted\n"
    event_header = "event_id,spawn_id,spawn_type,is_deleted\n"

    def run_batch(**tables) -> list[tuple[int, int]]:
        return sorted(
            (row.inspection_id, row.event_id) for row in job.deliver(**tables).collect()
        )

    inspection_rows = "".join(
        f"{ids},2015-01-02,true,false\n" for ids in ("1,1", "2,1", "2,1", "3,", ",1")
    )
    event_rows = "".join(
        f"{ids},1,false\n" for ids in ("5,1", "5,1", "6,2", "7,3", "8,", ",1", "9,4")
    )
    expected_pairs = [(1, 5)] * 4 + [(2, 6)] * 4
    assert (
        run_batch(
            inspections=inspection_header + inspection_rows,
            case_events=event_header + event_rows,
        )
        == expected_pairs
    )
    assert (
        run_batch(inspections=inspection_header, case_events=event_header)
        == expected_pairs
    )
    assert run_batch(inspections=make_inspection_csv(4, 1, "2015-01-03")) == [
        *expected_pairs,
        (4, 9),
    ]


@pytest.mark.parametrize(
    ("name", "state"), [("events", "case_events"), ("turnaround", "first_visits")]
)
def test_small_batches_do_not_rewrite_large_state_table(
    spark, configure, large, tmp_path, name, state
):
    configure({"spark.sql.shuffle.partitions": "1"})
    job, [table] = STREAMING_JOBS[name]
    rows = pa.parquet.read_table(f"{large}/{table}.parquet")
    batches = [rows[:-400]] if name == "turnaround" else []
    batches += [rows[-400:][start : start + 10] for start in range(0, 400, 10)]
    (tmp_path / "inbox").mkdir()
    for index, batch in enumerate(batches):
        pa.parquet.write_table(batch, file := tmp_path / "inbox" / f"{index}.parquet")
        os.utime(file, (index + 1, index + 1))
    stream = read_parquet_stream(spark, tmp_path / "inbox", table, files_per_batch=1)
    job(Records(spark, large, **{table: stream}), tmp_path).catch_up()

    state_df = StoredTable(spark, tmp_path / state, ["case_id"]).read()
    data_dirs = sorted({Path(file).parent.name for file in state_df.inputFiles()})
    assert (
        data_dirs[0].startswith("000001")
        and int(data_dirs[-1][:6]) > 40
        and len(data_dirs) <= 9
    )


def test_state_scan_is_pruned_to_batch_key_ranges(spark, configure, tmp_path):
    configure(
        {"spark.sql.adaptive.enabled": "false", "parquet.page.row.count.limit": "1000"}
    )
    state = StoredTable(spark, tmp_path, ["case_id"], sort_by="case_id")
    state.replace(spark.range(400_000).selectExpr("id * 7919 % 400000 AS case_id"))
    batch_keys_df = (
        spark.range(299_990, 300_000).union(spark.range(5, 6)).toDF("case_id")
    )

    df = state.read(BatchKeys(batch_keys_df).ranges)
    assert len(df.collect()) == 11
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 5_000


@pytest.mark.parametrize("max_ranges", [1, 20])
def test_batch_keys_match_all_sparse_ids(spark, max_ranges):
    ids_df = spark.range(300).selectExpr(
        "nullif(xxhash64(id), xxhash64(0L)) AS case_id"
    )
    assert BatchKeys(ids_df, max_ranges=max_ranges).rows_of(ids_df.where).count() == 299


def with_read_counter(ids_df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame of ``id`` aliased to ``case_id`` and an accumulator counting rows read."""
    rows_read = ids_df.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: rows_read.add(1) or value, "bigint"
    ).asNondeterministic()
    return ids_df.select(counting_udf("id").alias("case_id")), rows_read


def test_ranges_of_sparse_ids_are_computed_in_one_pass(spark):
    ids_df, rows_read = with_read_counter(spark.range(0, 100_000_000, 10_000))
    ranges = BatchKeys(ids_df).ranges
    assert rows_read.value == 10_000
    assert ranges.count(" OR ") + 1 == 96 and ids_df.where(ranges).count() == 10_000


@pytest.mark.parametrize(
    ("ids", "max_ranges", "covered"),
    [
        ([], 2, []),
        ([None], 2, []),
        ([-9_000, -1, None, 5, 5, 70_000], 4, [-9_000, -1, 5, 70_000]),
        ([-9_000, -1, None, 5, 5, 70_000], 3, [-9_000, -2, -1, 5, 70_000]),
        ([-9_000, -1, None, 5, 5, 70_000], 1, [-9_000, -2, -1, 0, 5, 6, 70_000]),
    ],
)
def test_ranges_cover_negative_and_duplicate_ids_but_not_nulls(
    spark, ids, max_ranges, covered
):
    def make_ids_df(values: list) -> DataFrame:
        return spark.createDataFrame([(value,) for value in values], "case_id BIGINT")

    ranges = BatchKeys(make_ids_df(ids), max_ranges=max_ranges).ranges
    matched_df = make_ids_df([-9_000, -2, -1, 0, 5, 6, 70_000]).where(ranges)
    assert sorted(row.case_id for row in matched_df.collect()) == covered


def test_case_cache_is_reused_until_source_files_change(spark, tmp_path):
    source = StoredTable(spark, tmp_path).replace(spark.range(3).toDF("case_id"))
    cache = CaseLookupCache(source.read)
    assert cache.read("true").inputFiles() == cache.read("case_id > 0").inputFiles()
    source.replace(spark.range(5).toDF("case_id"))
    assert cache.read("true").count() == 5


def test_case_cache_scans_source_once_and_keeps_null_and_duplicate_ids(spark, tmp_path):
    source = StoredTable(spark, tmp_path)
    source.replace(spark.createDataFrame([(2,), (None,), (1,), (2,)], "id BIGINT"))
    source_df, rows_read = with_read_counter(source.read())
    cases_df = CaseLookupCache(lambda: source_df).read("true")
    assert [row.case_id for row in cases_df.orderBy("case_id").collect()] == [
        None,
        1,
        2,
        2,
    ]
    assert rows_read.value == 4 and not source_df.is_cached
