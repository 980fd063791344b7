"""Shared streaming utilities: file sources, starting and resuming queries, and restating totals."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from civitally.functions.aggregates import sum_columns
from civitally.sources.schemas import SCHEMAS
from civitally.sources.scratch import materialize
from civitally.sources.store import StoredTable

_DEFAULT_STREAM_CONF = {
    # Let AQE coalesce and split partitions by size for DataFrames cached within a batch too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # State is never evicted, so keep it on disk in RocksDB and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Maximum number of ID buckets collected to the driver, regardless of batch size (about 1 MB).
_MAX_CELLS = 2**15


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        # By default Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(str(folder))
    )


def _merge_ranges(
    ranges: list[tuple[int, int]], shift_bits: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges whose IDs differ only in the lowest ``shift_bits`` bits."""
    buckets = (
        list(group)
        for _, group in groupby(ranges, key=lambda bounds: bounds[0] >> shift_bits)
    )
    return [(bucket[0][0], bucket[-1][1]) for bucket in buckets]


class BatchKeys:
    """The keys in a micro-batch, used to look up matching rows in tables sorted by that key.

    The keys are covered by at most ``max_ranges`` ranges, as narrow as that limit allows. The
    ranges are pushed down as a predicate, so the scan skips the rest of the table.
    """

    def __init__(
        self, batch_df: DataFrame, key: str = "case_id", max_ranges: int = 128
    ):
        self._key = key
        self._ids = batch_df.select(key).dropna()
        # Collecting extra buckets and merging them on the driver saves passes over the batch.
        for shift_bits in range(12, 64, 12):
            buckets_df = self._ids.groupBy(F.shiftright(key, shift_bits)).agg(
                F.min(key), F.max(key)
            )
            if len(buckets := buckets_df.take(_MAX_CELLS + 1)) <= _MAX_CELLS:
                break
        ranges = sorted((low, high) for _, low, high in buckets)
        while len(ranges) > max_ranges and shift_bits < 60:
            shift_bits += 4
            ranges = _merge_ranges(ranges, shift_bits)
        predicates = [f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges]
        self.ranges = (
            "true" if len(ranges) > max_ranges else " OR ".join(predicates) or "false"
        )

    def rows_of(self, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        """Return the rows matching these keys. ``read_fn`` reads a table given a SQL predicate."""
        return read_fn(self.ranges).join(self._ids.distinct(), self._key, "left_semi")


class CaseLookupCache:
    """A sorted, materialized projection of selected cases, refreshed when its input files change."""

    def __init__(self, select_cases: Callable[[], DataFrame]):
        self._select = select_cases
        self._files = self._copy = None

    def read(self, predicate: str) -> DataFrame:
        """Return the selected cases that match ``predicate``."""
        cases_df = self._select()
        input_files = sorted(cases_df.inputFiles())
        if not input_files:
            return cases_df.where(predicate)
        if input_files != self._files:
            # A global sort reads its input twice, so cache it to avoid rescanning the wide table.
            with kept(cases_df) as cached_df:
                self._files, self._copy = input_files, materialize(
                    cached_df.orderBy("case_id")
                )
        return self._copy.where(predicate)


@contextmanager
def _use_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for any unset streaming configs while a query starts."""
    unset_keys = [
        key for key in _DEFAULT_STREAM_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _DEFAULT_STREAM_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a batch, spilling to disk if needed. Unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class LiveTable:
    """A streaming job and the table it maintains in ``folder``.

    ``read()`` returns the table as of the last completed batch. A job recreated with the same
    ``folder`` resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        with _use_stream_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self) -> "LiveTable":
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self


def build_upsert_writer(
    aggregate_df: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into ``table``.

    A replayed batch is merged again, which is idempotent and lets Spark rebuild its state.
    """
    writer = aggregate_df.writeStream.foreachBatch(lambda rows, _: table.merge(rows))
    return writer.outputMode("update")


@dataclass(frozen=True)
class RestatedTotalsSink:
    """A sink for per-period totals, where a late row can retract its case's earlier contribution.

    ``remember`` receives all rows for the cases in a batch, plus their keys. It reduces the rows to
    per-case state, preserving the input columns so the state can be reprocessed. It also adds every
    column that ``tally`` needs, so a retraction exactly matches the earlier contribution. ``tally``
    sums state rows by ``period``, weighted by a ``sign`` of 1 (add) or -1 (retract). A period is
    dropped once all its sums are 0.
    """

    cases: StoredTable
    periods: StoredTable
    remember: Callable[[DataFrame, BatchKeys], DataFrame]
    tally: Callable[[DataFrame], DataFrame]

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.cases.holds(batch_id):
            return
        with kept(self._before_and_after(batch_df)) as signed_df:
            # Write totals first, so a replayed batch still sees the previous case state.
            self.periods.replace(self._plus_stored(self.tally(signed_df)), batch_id)
            self.cases.merge(signed_df.where("sign = 1").drop("sign"), batch_id)

    def _before_and_after(self, batch_df: DataFrame) -> DataFrame:
        batch_keys = BatchKeys(batch_df)
        if not self.cases.exists():
            return self.remember(batch_df, batch_keys).withColumn("sign", F.lit(1))
        old_state_df = batch_keys.rows_of(self.cases.read)
        new_state_df = self.remember(
            batch_df.unionByName(old_state_df.select(*batch_df.columns)), batch_keys
        )
        return new_state_df.withColumn("sign", F.lit(1)).unionByName(
            old_state_df.withColumn("sign", F.lit(-1))
        )

    def _plus_stored(self, deltas_df: DataFrame) -> DataFrame:
        metric_columns = deltas_df.drop("period").columns
        combined_df = deltas_df.unionByName(self.periods.read_or_empty())
        totals_df = combined_df.groupBy("period").agg(*sum_columns(*metric_columns))
        return totals_df.where(" OR ".join(f"{name} != 0" for name in metric_columns))
