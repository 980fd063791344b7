"""Skew-resistant window operations over each key's preceding or following rows.

A window partitioned by key is sufficient for ordinary keys. A hot key's history is instead split
into consecutive slices: each slice is its own window partition, and values from the other slices
are merged in from one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName
from civitally.functions.aggregates import sum_columns
from civitally.functions.periods import epoch_micros
from civitally.operators.joins import lookup_join, union_all
from civitally.sources.scratch import materialize

# Progressively finer slices of a key's history: the full history, position ranges down to a single
# position, then id ranges within that position. For positions in microseconds, the first range
# spans 19 hours, and each later level splits a slice into at most 4,096 parts.
_SLICE_PREFIX_EXPRS = (
    "0L",
    *(f"shiftright(_position, {bits})" for bits in (36, 24, 12, 0)),
    *(f"_position, shiftright(_id, {bits})" for bits in (48, 36, 24, 12)),
)
_SLICE_KEY_EXPRS = tuple(
    f"array({depth}L, {prefix})" for depth, prefix in enumerate(_SLICE_PREFIX_EXPRS)
)

# Only the largest slices are split further, which bounds the number of summary rows. Every other
# slice is smaller than each of these, so it holds only a tiny fraction of the rows.
_MAX_SKEWED_SLICES = 2_000
_SAMPLES_PER_SLICE = 50
_SAMPLES_PER_GROUP = 10


@dataclass(frozen=True)
class Fold:
    """An aggregation over the rows preceding or following each row.

    ``aggregate`` must give the same result when it is applied to its own partial results.
    ``finish`` merges the partial results from the row's slice and from other slices, in that order.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    finish: Callable[[list[Column]], Column]
    ahead: bool = False


def _with_sort_key(value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct("_position", "_id", value.alias("value")))


def previous(value: Column) -> Fold:
    """Build a fold for the last non-null value before the row, or null if there is none."""
    return Fold(
        _with_sort_key(value), F.max, lambda partials: F.coalesce(*partials)["value"]
    )


def following(value: Column) -> Fold:
    """Build a fold for the first non-null value after the row, or null if there is none."""
    return Fold(
        _with_sort_key(value),
        F.min,
        lambda partials: F.coalesce(*partials)["value"],
        ahead=True,
    )


def total_before(value: Column) -> Fold:
    """Build a fold for the sum of the values before the row, or 0 if there are none."""
    return Fold(
        value,
        F.sum,
        lambda partials: sum(F.zeroifnull(partial) for partial in partials),
    )


def scan(
    df: DataFrame,
    key: str,
    position: Column,
    id_col: str,
    folds: dict[str, Fold],
    *,
    strict: bool = False,
    parents: DataFrame | None = None,
    slice_rows: int = 5_000,
) -> DataFrame:
    """Add one column per fold, partitioning by ``key`` and ordering by ``position``, then ``id_col``.

    Both sort columns must be integers. With ``strict``, rows at the same position are excluded from
    each other's frames. Rows with a null position have an empty frame and contribute to no other.

    ``parents``, a table with one row per key, is inner-joined to the result. Joining here avoids
    another shuffle of the rows and keeps hot keys distributed across partitions.

    One small job runs eagerly to find slices with more than about ``slice_rows`` rows. It affects
    only the partitioning, never the result. ``df`` is read up to three times in total, so
    materialize it first if it is a small subset of a large table.
    """
    df = df.withColumns({"_position": position, "_id": F.col(id_col).cast("bigint")})
    skewed_slices = _find_skewed_slices(df, key, slice_rows)
    has_position = F.col("_position").isNotNull()
    df = df.withColumns(
        {name: F.when(has_position, fold.value) for name, fold in folds.items()}
    )

    if skewed_slices:
        aggregated = _aggregate_by_slice(df, key, folds, strict, skewed_slices, parents)
    else:
        aggregated = df.withColumn(
            "_near", _aggregate_over_window([key], folds, strict)
        )
        aggregated = aggregated if parents is None else aggregated.join(parents, key)

    partial_columns = ["_near", "_far"] if skewed_slices else ["_near"]
    result_columns = {
        name: fold.finish(
            [F.when(has_position, F.col(column)[name]) for column in partial_columns]
        )
        for name, fold in folds.items()
    }
    return aggregated.withColumns(result_columns).drop(
        "_position", "_id", "_slice", *partial_columns
    )


def _aggregate_by_slice(
    df: DataFrame,
    key: str,
    folds: dict[str, Fold],
    strict: bool,
    skewed_slices: list[list[int]],
    parents: DataFrame | None,
) -> DataFrame:
    """Add partial aggregates from each row's own slice as ``_near`` and from the others as ``_far``."""
    df = df.withColumn("_slice", _assign_slice(key, skewed_slices))
    within_slice = df.withColumn(
        "_near", _aggregate_over_window([key, "_slice"], folds, strict)
    )
    summaries = _summarize_slices(
        df.where(_is_skewed_sql(key, 0, skewed_slices)), key, folds
    )
    across_slices = summaries.select(
        key, "_slice", _aggregate_over_window([key], folds, strict).alias("_far")
    )
    if parents is None:
        return within_slice.join(across_slices, [key, "_slice"], "left")
    # Replicate the parent row for each slice to avoid reshuffling the input rows.
    root_slice = F.expr(_SLICE_KEY_EXPRS[0])
    across_slices = parents.join(across_slices, key, "left").withColumn(
        "_slice", F.coalesce("_slice", root_slice)
    )
    return within_slice.join(across_slices, [key, "_slice"])


def _summarize_slices(df: DataFrame, key: str, folds: dict[str, Fold]) -> DataFrame:
    """Aggregate each slice into one summary row positioned at the start of the slice."""
    return df.groupBy(key, "_slice").agg(
        F.min("_position").alias("_position"),
        F.min("_id").alias("_id"),
        *(fold.aggregate(name).alias(name) for name, fold in folds.items()),
    )


def _aggregate_over_window(
    partition_by: list[str], folds: dict[str, Fold], strict: bool
) -> Column:
    """Return a struct of each fold's aggregate over the partition's preceding or following rows."""
    return F.struct(
        *(
            fold.aggregate(name)
            .over(_window_frame(partition_by, strict, fold.ahead))
            .alias(name)
            for name, fold in folds.items()
        )
    )


def _window_frame(partition_by: list[str], strict: bool, ahead: bool) -> WindowSpec:
    # Reverse the sort order to look ahead, since Spark evaluates growing frames in linear time.
    sort_order = F.desc if ahead else F.asc
    window = Window.partitionBy(*partition_by)
    if strict:
        return window.orderBy(sort_order("_position")).rangeBetween(
            Window.unboundedPreceding, -1
        )
    return window.orderBy(sort_order("_position"), sort_order("_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _find_skewed_slices(df: DataFrame, key: str, slice_rows: int) -> list[list[int]]:
    """Return the hashes of the slices that need further splitting, grouped by depth."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    largest_slices = (
        df.sample(fraction, seed=0)
        .selectExpr(
            f"`{key}`",
            f"posexplode(array({', '.join(_SLICE_KEY_EXPRS[:-1])})) AS (depth, part)",
        )
        .groupBy("depth", F.xxhash64(key, "part").alias("fingerprint"))
        .count()
        .where(F.col("count") > slice_rows * fraction)
        .orderBy(F.desc("count"), "depth")
        .take(_MAX_SKEWED_SLICES)
    )
    skewed_slices = []
    while slice_hashes := [
        row.fingerprint for row in largest_slices if row.depth == len(skewed_slices)
    ]:
        skewed_slices.append(slice_hashes)
    return skewed_slices


def _is_skewed_sql(key: str, depth: int, skewed_slices: list[list[int]]) -> str:
    hash_literals = ", ".join(f"{slice_hash}L" for slice_hash in skewed_slices[depth])
    return f"xxhash64(`{key}`, {_SLICE_KEY_EXPRS[depth]}) IN ({hash_literals})"


def _assign_slice(key: str, skewed_slices: list[list[int]]) -> Column:
    """Return the coarsest non-skewed slice that contains the row."""
    when_clauses = " ".join(
        f"WHEN NOT {_is_skewed_sql(key, depth, skewed_slices)} THEN {_SLICE_KEY_EXPRS[depth]}"
        for depth in range(len(skewed_slices))
    )
    return F.expr(
        f"CASE {when_clauses} ELSE {_SLICE_KEY_EXPRS[len(skewed_slices)]} END"
    )


def with_predecessor(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    columns: Sequence[str] = (),
    *,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: the timestamp and ``columns`` of the key's latest strictly earlier row.

    Ties are broken by the highest ``id_col``. Unlike with ``lag``, rows with the same timestamp
    share a predecessor. Rows with a null timestamp have no predecessor and are never used as one.
    """
    folds = {"previous": previous(F.struct(time_col, *columns))}
    return scan(
        df, key, epoch_micros(time_col), id_col, folds, strict=True, parents=parents
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    output_col: str,
    *,
    ahead: bool = False,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Add the key's latest strictly earlier ``right_df`` row as ``output_col``, or null if unmatched.

    With ``ahead``, match the earliest strictly later row instead. Both sides must have ``key``,
    ``time_col`` and ``id_col``. They are unioned and scanned in time order to avoid a range join.
    """
    right_struct = F.struct(*right_df.drop(key).columns).alias("_other")
    combined = materialize(
        union_all([left_df, right_df.select(key, time_col, id_col, right_struct)])
    )
    folds = {output_col: (following if ahead else previous)(F.col("_other"))}
    scanned = scan(
        combined,
        key,
        epoch_micros(time_col),
        id_col,
        folds,
        strict=True,
        parents=parents,
    )
    return scanned.where("_other IS NULL").drop("_other")


def earliest_counts(
    df: DataFrame, key: str, time_col: str, count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` over the rows without a predecessor, returning at most two rows per key.

    One row covers the key's earliest timestamp and the other its null timestamps. Only aggregates
    are used, so hot keys are reduced before the shuffle and the result can be re-aggregated with
    new rows.
    """
    counts_by_time = df.groupBy(key, time_col).agg(*sum_columns(*count_columns))
    earliest_aggs = [
        F.min(time_col).alias(time_col),
        *(F.min_by(name, time_col).alias(name) for name in count_columns),
    ]
    null_time_aggs = [
        F.lit(None).cast(df.schema[time_col].dataType).alias(time_col),
        *(
            F.sum(F.when(F.isnull(time_col), F.col(name))).alias(name)
            for name in count_columns
        ),
    ]
    aggregated = counts_by_time.groupBy(key).agg(
        F.array(F.struct(*earliest_aggs), F.struct(*null_time_aggs)).alias("both")
    )
    return aggregated.select(key, F.inline("both")).where(
        F.col(count_columns[0]).isNotNull()
    )


def prune_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_group_rows: int = 1_000,
) -> DataFrame:
    """Drop most interior rows of large groups, always keeping the first and last by ``order_by``.

    Groups above roughly ``max_group_rows`` rows shrink below that size, so the rows can be shuffled
    unaggregated without skew. End ``order_by`` with an id, since all rows that tie with the first
    or last are kept. Rows with a null key are also kept.

    One job runs eagerly, at the cost of a second scan, to sample a lower and an upper bound from each
    large group. Only rows strictly between the bounds are dropped, so sampling affects how many
    rows remain but never which is first or last.
    """
    sort_key = F.struct(*order_by)
    bounds = materialize(
        df.sample(fraction=min(1.0, _SAMPLES_PER_GROUP / max_group_rows), seed=0)
        .groupBy(*keys)
        .agg(
            F.min(sort_key).alias("_early"),
            F.max(sort_key).alias("_late"),
            F.count("*").alias("_rows"),
        )
        .where(F.col("_rows") >= _SAMPLES_PER_GROUP)
    )
    is_inside = F.coalesce(
        (F.col("_early") < sort_key) & (F.col("_late") > sort_key), F.lit(False)
    )
    return lookup_join(df, bounds, keys, "left").where(~is_inside).select(*df.columns)
