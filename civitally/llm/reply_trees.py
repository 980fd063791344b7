"""Select the highest-scoring conversation paths from reply trees.

Trees are traversed by pointer doubling with self-joins, so a chain of n replies takes log n passes
and no tree has to fit in a single task. The traversal uses only ids; texts are joined afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitally.operators.joins import lookup_join, union_all
from civitally.operators.ranks import top_n_per_key
from civitally.sources.scratch import materialize

_MESSAGE_KEYS = ["tree_id", "message_id"]
_PATH_COLUMNS = ["tree_id", "branch", "path_score", "length"]


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` root-to-leaf paths of each tree.

    ``replies`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``. Paths are ranked by
    mean message score, then length (both descending), then lowest leaf id. Returns ``tree_id``,
    ``branch`` (the 1-based rank), the path's ``path_score`` and ``length``, and each message's
    0-based ``position`` and ``message_id``.

    Null and NaN scores are treated as 0. A message with a null or missing parent is a root. Rows
    with a null tree or message id are dropped, as are messages whose ancestors form a cycle.
    Duplicate messages are merged using the minimum parent id and maximum score.
    """
    passes = _run_pointer_doubling(_initial_ancestor_links(replies))
    leaves = union_all(
        pass_df.where("is_leaf AND ancestor IS NULL") for pass_df in passes
    )
    scored_leaves = leaves.withColumn("path_score", F.col("total") / F.col("length"))
    order = [F.desc("path_score"), F.desc("length"), "message_id"]
    paths = top_n_per_key(
        scored_leaves, "tree_id", order, branches, "branch"
    ).selectExpr(*_PATH_COLUMNS, "length - 1 AS position", "message_id")
    # Expand the jumps from longest to shortest so each message on a path is emitted exactly once.
    for level, pass_df in reversed(list(enumerate(passes[:-1]))):
        jumps = pass_df.where("ancestor IS NOT NULL").select(*_MESSAGE_KEYS, "ancestor")
        stack_expr = f"stack(2, position, message_id, position - {2**level}L, ancestor)"
        paths = (
            lookup_join(paths, jumps, _MESSAGE_KEYS, "left")
            .selectExpr(*_PATH_COLUMNS, f"{stack_expr} AS (position, message_id)")
            .where("message_id IS NOT NULL")
        )
    return paths


def chain_replies(messages: DataFrame, slice_size: int = 65_536) -> DataFrame:
    """Build ``replies`` for linear conversations, using the previous message id as the parent.

    Conversations are sorted in slices of ``slice_size`` consecutive ids, so they can be any length.
    """
    ids = messages.select(*_MESSAGE_KEYS).dropna().distinct()
    sliced_df = ids.withColumn("slice", F.expr(f"message_id DIV {slice_size}"))
    prev_slice_last_id = F.lag("last").over(
        Window.partitionBy("tree_id").orderBy("slice")
    )
    boundaries = sliced_df.groupBy("tree_id", "slice").agg(
        F.max("message_id").alias("last")
    )
    boundaries = boundaries.select(
        "tree_id", "slice", prev_slice_last_id.alias("before")
    )
    slice_window = Window.partitionBy("tree_id", "slice").orderBy("message_id")
    prev_id = F.lag("message_id").over(slice_window)
    return sliced_df.join(boundaries, ["tree_id", "slice"]).select(
        *_MESSAGE_KEYS,
        F.coalesce(prev_id, "before").alias("parent_id"),
        F.lit(0.0).alias("score"),
    )


def _initial_ancestor_links(replies: DataFrame) -> DataFrame:
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    messages = materialize(
        replies.dropna(subset=_MESSAGE_KEYS)
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.min("parent_id").alias("parent_id"), F.max(score).alias("total"))
    )
    parent_lookup = messages.selectExpr(
        "tree_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    parent_ids = messages.selectExpr(
        "tree_id", "parent_id AS message_id", "true AS answered"
    )
    linked_df = lookup_join(messages, parent_lookup, ["tree_id", "parent_id"], "left")
    return linked_df.join(parent_ids.distinct(), _MESSAGE_KEYS, "left").selectExpr(
        *_MESSAGE_KEYS,
        "answered IS NULL AS is_leaf",
        "ancestor",
        "1L AS length",
        "total",
    )


def _run_pointer_doubling(initial_links: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per pass, where pass k links messages to the ancestor 2**k levels up.

    ``length`` and ``total`` cover the path up to, but excluding, ``ancestor``, which is null once
    the jump passes the root. Such resolved messages are retained only while others still point to
    them. A chain has a message at every depth, so if a pass resolves none, only cycles remain.
    """
    passes = [materialize(initial_links)]
    prev_active_count = None
    while True:
        active_df = passes[-1].where("ancestor IS NOT NULL")
        if (active_count := active_df.count()) in (0, prev_active_count):
            return passes
        prev_active_count = active_count
        ancestor_lookup = (
            passes[-1]
            .drop("is_leaf")
            .toDF("tree_id", "ancestor", "further", "steps", "gain")
        )
        advanced_df = lookup_join(
            active_df, ancestor_lookup, ["tree_id", "ancestor"]
        ).selectExpr(
            *_MESSAGE_KEYS, "is_leaf", "further", "length + steps", "total + gain"
        )
        ancestor_ids = active_df.selectExpr(
            "tree_id", "ancestor AS message_id"
        ).distinct()
        retained_df = (
            passes[-1]
            .where("ancestor IS NULL")
            .join(ancestor_ids, _MESSAGE_KEYS, "left_semi")
        )
        passes.append(materialize(retained_df.union(advanced_df)))
