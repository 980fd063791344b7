"""Operators for applying a change data capture (CDC) log to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.sources.scratch import materialize
from civitally.sources.store import TOMBSTONE_COLUMN, StoredTable


def get_latest_changes(change_log: DataFrame, key: str) -> DataFrame:
    """Return each key's latest change by ``change_id``, flagging deletes in ``TOMBSTONE_COLUMN``.

    Out-of-order and duplicate changes do not affect the result. The log may be a stream.
    """
    payload_columns = [name for name in change_log.columns if name != key]
    latest_changes = change_log.groupBy(key).agg(
        F.max_by(F.struct(*payload_columns), "change_id").alias("change")
    )
    return latest_changes.select(
        key, "change.*", (F.col("change.change_op") == "delete").alias(TOMBSTONE_COLUMN)
    )


def apply_changes(df: DataFrame, change_log: DataFrame, key: str) -> DataFrame:
    """Apply the change log to ``df``: deletes remove rows, and all other changes are upserted."""
    upserts = (
        get_latest_changes(change_log, key)
        .where(~F.col(TOMBSTONE_COLUMN))
        .select(*df.columns)
    )
    return df.join(change_log.select(key).distinct(), key, "left_anti").unionByName(
        upserts
    )


def record_changes(journal: StoredTable, change_log: DataFrame, key: str) -> DataFrame:
    """Merge ``change_log`` into the journal and return the latest known change for each of its keys.

    The ``journal`` persists each key's latest change across runs, including deletes. Replaying an
    older change therefore neither reverts a row nor restores a deleted one.
    """
    if journal.exists():
        change_log = change_log.unionByName(
            journal.read().join(change_log.select(key).distinct(), key, "left_semi")
        )
    latest_changes = materialize(get_latest_changes(change_log, key))
    journal.merge(latest_changes.drop(TOMBSTONE_COLUMN))
    return latest_changes
