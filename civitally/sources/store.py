"""Result tables with atomic overwrites and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from civitally.operators.joins import null_safe_join_condition, union_all
from civitally.sources.files import Version, VersionedFolder, get_size_bytes

TOMBSTONE_COLUMN = "_removed"

_KIND_SNAPSHOT = "whole"
_KIND_APPEND = "added"
_KIND_CHANGES = "changes"


class StoredTable:
    """A merge-on-read Parquet table, stored as its latest snapshot plus subsequent deltas.

    A table with a ``key`` supports merges and one without supports appends. Both write only the new
    rows. Once a read spans more than ``max_merges`` versions, the newest ones of similar size are
    compacted into one, so the snapshot is rewritten only when the deltas approach it in size.
    Superseded versions are no longer read and are left to the storage retention policy.

    Files are sorted by ``sort_by`` to enable data skipping for range filters on that column.
    A write with a streaming ``batch_id`` is skipped if that batch is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        *,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
        max_merges: int = 8,
    ):
        self.spark = spark
        self.path = path
        self._folder = VersionedFolder(spark, path)
        self._key = list(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._sort_by = sort_by
        self._max_merges = max_merges

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.newest() is not None

    def holds(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` matches the latest commit, meaning the batch is a replay."""
        latest = None if batch_id is None else self._folder.newest()
        if latest is None or latest.batch_id is None:
            return False
        if latest.batch_id > batch_id:
            raise ValueError(
                f"{self.path} already holds batch {latest.batch_id}, but batch {batch_id} arrived; "
                "the stream seems to have lost its progress"
            )
        return latest.batch_id == batch_id

    def replace(self, df: DataFrame, batch_id: int | None = None) -> "StoredTable":
        """Overwrite the table with ``df``."""
        if not self.holds(batch_id):
            self._write(df, _KIND_SNAPSHOT, batch_id)
        return self

    def append(self, df: DataFrame, batch_id: int | None = None) -> "StoredTable":
        """Append ``df`` to the table."""
        if self._key:
            raise ValueError(f"{self.path} has a key; merge into it instead")
        if not self.holds(batch_id):
            self._write(df, _KIND_APPEND, batch_id)
            self._fold_small_parts()
        return self

    def merge(
        self, changes_df: DataFrame, batch_id: int | None = None
    ) -> "StoredTable":
        """Upsert ``changes_df``, replacing stored rows with the same key (null-safe match).

        A change whose optional ``TOMBSTONE_COLUMN`` is true only deletes the matching rows.
        """
        if not self._key:
            raise ValueError(f"merging into {self.path} needs a key")
        if self.holds(batch_id):
            return self
        if TOMBSTONE_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        self._write(changes_df, _KIND_CHANGES, batch_id)
        self._fold_small_parts()
        return self

    def compact(self) -> "StoredTable":
        """Rewrite the table as a single snapshot, preserving the last committed batch ID."""
        self._write(self.read(), _KIND_SNAPSHOT, self._folder.newest().batch_id)
        return self

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame.

        ``predicate`` is pushed down to every version, so it may only reference columns whose
        values never change for a given key.
        """
        versions = self._folder.since_last(_KIND_SNAPSHOT)
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        merge_versions = [
            version for version in versions if version.kind == _KIND_CHANGES
        ]
        base_versions = [
            version for version in versions if version.kind != _KIND_CHANGES
        ]
        if not merge_versions:
            return self._load(base_versions).where(predicate)
        changes_df = self._last_changes(merge_versions, predicate)
        upserts_df = changes_df.where(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        if not base_versions:
            return upserts_df
        unchanged_df = (
            self._load(base_versions)
            .where(predicate)
            .alias("stored")
            .join(
                changes_df.alias("change"),
                null_safe_join_condition("stored", "change", self._key),
                "left_anti",
            )
        )
        return unchanged_df.unionByName(upserts_df)

    def read_or_empty(self, predicate: Column | str = "true") -> DataFrame:
        """Like ``read``, but return no rows before the first write. The schema must be known."""
        if self.exists():
            return self.read(predicate)
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self.spark.range(1).where("false").select(*columns)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch_id: int | None,
        first_version: int | None = None,
    ) -> None:
        if self._sort_by:
            df = df.orderBy(self._sort_by)
        elif first_version:
            df = df.hint("rebalance")
        writer = df.write.format("parquet").partitionBy(*self._partition_by)
        self._folder.add(writer, kind, batch_id, first_version)
        self._schema = StructType(
            [field for field in df.schema if field.name != TOMBSTONE_COLUMN]
        )

    def _fold_small_parts(self) -> None:
        versions = self._folder.since_last(_KIND_SNAPSHOT)
        if len(versions) <= self._max_merges:
            return
        sizes = {
            version: get_size_bytes(self.spark, version.path) for version in versions
        }
        to_compact = [versions.pop()]
        while versions and sizes[versions[-1]] <= 2 * sum(map(sizes.get, to_compact)):
            to_compact.insert(0, versions.pop())
        if not versions:
            self.compact()
        elif len(to_compact) > 1:
            df = self._last_changes(to_compact) if self._key else self._load(to_compact)
            self._write(
                df, to_compact[-1].kind, to_compact[-1].batch_id, to_compact[0].first
            )

    def _load(self, versions: list[Version]) -> DataFrame:
        return self.spark.read.load(
            [version.path for version in versions], "parquet", self._schema
        )

    def _last_changes(
        self, merge_versions: list[Version], predicate: Column | str = "true"
    ) -> DataFrame:
        """Return each key's rows from the latest merge that contains it."""
        if not self._key:
            raise ValueError(
                f"{self.path} holds merged changes; reading it needs its key"
            )
        schema = self._schema and StructType(
            [*self._schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        changes_df = union_all(
            self.spark.read.load(version.path, "parquet", schema).withColumn(
                "_merge", F.lit(index)
            )
            for index, version in enumerate(merge_versions)
        ).where(predicate)
        if len(merge_versions) > 1:
            last_merge = F.max("_merge").over(Window.partitionBy(*self._key))
            changes_df = changes_df.withColumn("_last_merge", last_merge).where(
                "_merge = _last_merge"
            )
        return changes_df.drop("_merge", "_last_merge")
