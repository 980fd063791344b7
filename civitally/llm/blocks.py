"""Join, sampling and blocking helpers that bound task size regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.joins import lookup_join, union_all
from civitally.sources.scratch import materialize

MAX_BROADCAST_BYTES_KEY = "spark.civitally.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 48 << 20


def broadcast_join_if_small(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a derived ``lookup`` with a flat schema, avoiding a shuffle if possible.

    The lookup is materialized and its size is estimated. It is broadcast if it fits the session's
    ``MAX_BROADCAST_BYTES_KEY`` setting; otherwise both sides are shuffled and hot keys are split.
    """
    lookup = materialize(lookup)
    row_bytes = F.lit(8 * (len(lookup.columns) + 1))
    for name, dtype in lookup.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if total_bytes <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    ):
        return df.join(
            F.broadcast(lookup), keys if isinstance(keys, str) else list(keys), how
        )
    return lookup_join(df, lookup, keys, how)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing their unique ``id``.

    Rows are pre-filtered, since every partition would otherwise send ``max_rows`` rows to one task.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(max(1, df.count())))
    return df.where(bucket < 2 * max_rows).orderBy(bucket, "id").limit(max_rows)


def assign_block(n_blocks_col: str) -> Column:
    """Hash each row's ``id`` to a block index, reading the block count from ``n_blocks_col``."""
    return F.pmod(F.xxhash64("id"), F.col(n_blocks_col))


def explode_blocks(n_blocks_col: str) -> Column:
    """Explode each row into one row per block index."""
    return F.explode(F.sequence(F.lit(0), F.col(n_blocks_col) - 1))


def replicate_to_tiles(
    members: DataFrame, probes: DataFrame, block_counts: DataFrame, key: str
) -> DataFrame:
    """Replicate rows so that each probe-member pair with the same ``key`` shares exactly one tile.

    Both inputs need an ``id``. ``block_counts`` holds ``member_blocks`` and ``probe_blocks`` per
    key; rows with other keys are dropped. A tile is identified by the key, ``member_block`` and
    ``probe_block``, and ``is_probe`` indicates which input a row came from.
    """
    combined = union_all([members, probes.withColumn("is_probe", F.lit(True))])
    joined = broadcast_join_if_small(
        combined.fillna({"is_probe": False}), block_counts, key
    ).withColumns(
        {
            "own": F.expr("if(is_probe, probe_blocks, member_blocks)"),
            "other": F.expr("if(is_probe, member_blocks, probe_blocks)"),
        }
    )
    replicated = joined.withColumn("own", assign_block("own")).withColumn(
        "other", explode_blocks("other")
    )
    return replicated.withColumns(
        {
            "member_block": F.expr("if(is_probe, other, own)"),
            "probe_block": F.expr("if(is_probe, own, other)"),
        }
    ).drop("own", "other", "member_blocks", "probe_blocks")
