"""Format conversations as ChatML with a loss mask, and parse the formatted text.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and another newline. Text is
escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes, so
it cannot contain a special token. Removing one backslash restores it. Roles are URL-encoded.
"""

import hashlib
import re
from itertools import chain
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitally.llm.blocks import broadcast_join_if_small
from civitally.llm.columns import text_or_empty
from civitally.llm.reply_trees import best_paths, chain_replies
from civitally.llm.tasks import Rows, map_groups, map_rows
from civitally.operators.joins import lookup_join, union_all
from civitally.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_NULL_TURN_ID = 2**63 - 1
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPED_MARKER_PATTERN = re.compile(r"<\\(\\*)\|")
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    *,
    trained_role: str = "assistant",
    part_turns: int = 1_024,
) -> DataFrame:
    """Format each path from ``best_paths`` as a ChatML conversation.

    ``messages`` has ``tree_id``, ``message_id``, ``role`` and ``text``. Returns ``tree_id``,
    ``branch``, ``path_score``, ``parts``, ``part``, ``text`` and ``loss_spans``: the ``start`` and
    exclusive ``end`` of each ``trained_role`` text, as zero-based code point offsets. Conversations
    over ``part_turns`` messages are split into several rows, to be concatenated in ``part`` order.

    Null roles and texts are treated as empty. Rows with duplicate message ids all become turns,
    ordered by role and then text. Text is never truncated, empty ``paths`` gives an empty result,
    and other columns are ignored.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    path_messages = _partition_path_messages(paths, messages, part_turns).withColumn(
        "header", header
    )
    part_keys = ["tree_id", "branch", "path_score", "parts", "part"]
    footer = f"{TURN_END}\n"
    turn = F.concat(
        "header", F.regexp_replace("text", r"<(\\*+)\|", r"<\\$1|"), F.lit(footer)
    )
    part_window = Window.partitionBy(*part_keys).orderBy("position", "role", "text")
    end_offset = F.sum(F.length(turn)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = path_messages.withColumn("end", end_offset).withColumn("turn", turn)
    span = F.struct(
        (F.col("end") - F.length("turn") + F.length("header")).alias("start"),
        (F.col("end") - len(footer)).alias("end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"]
    loss_spans = F.sort_array(
        F.collect_list(F.when(F.col("role") == trained_role, span))
    )
    return turns.groupBy(*part_keys).agg(
        F.array_join(sorted_turns, "").alias("text"), loss_spans.alias("loss_spans")
    )


def format_linear(turns: DataFrame) -> DataFrame:
    """Apply ``format_paths`` to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation is treated as a single-branch tree. Rows with a null ``turn`` sort last, and
    rows with a null ``conv_id`` are dropped.
    """
    turn_id = F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_ID))
    messages = turns.select("conv_id", turn_id, "role", "text")
    messages = messages.toDF("tree_id", "message_id", "role", "text")
    return format_paths(best_paths(chain_replies(messages)), messages)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse ChatML into the role and unescaped text of each turn."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Reverse the special-token escaping in a turn's text."""
    return _ESCAPED_MARKER_PATTERN.sub(r"<\1|", text)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_paths`` and compute counts and digests of the training content.

    Returns for each ``tree_id`` and ``branch``: ``n_turns``; ``turns_sha256`` over each role and
    text, both newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text
    under the loss mask; and ``formatted_chars``. Single-part conversations are hashed map-side,
    before the shuffle. Multipart conversations are hashed incrementally in part order.
    """
    key_schema = f"tree_id {dict(formatted.dtypes)['tree_id']}, branch int"
    spans_type = "array<struct<start long, end long>>"
    parts = map_rows(
        formatted.select("tree_id", "branch", "parts", "part", "text", "loss_spans"),
        _digest_single_part,
        f"{key_schema}, part long, finished struct<{_DIGEST_SCHEMA}>, text string, spans {spans_type}",
    )
    return map_groups(
        parts,
        ["tree_id", "branch"],
        _digest_multipart,
        f"{key_schema}, {_DIGEST_SCHEMA}",
        ["part"],
    )


def _partition_path_messages(
    paths: DataFrame, messages: DataFrame, part_turns: int
) -> DataFrame:
    """Attach path positions to messages, partitioned by tree and part.

    Messages of a tree that fits in one part are shuffled directly and matched to their paths within
    the partition. Larger trees need a join first, to drop unselected messages and assign parts.
    """
    message_keys = ["tree_id", "message_id"]
    position = F.expr(
        f"struct(branch, path_score, position, ceil(length / {part_turns}) AS parts)"
    )
    part = F.expr(f"position DIV {part_turns} AS part")
    positions = materialize(paths.select(*message_keys, part, position.alias("place")))

    texts = messages.select(*message_keys, text_or_empty("role"), text_or_empty("text"))
    texts = texts.toDF(*message_keys, "role", "text").dropna(subset=message_keys)
    large_trees = materialize(
        texts.groupBy("tree_id").count().where(F.col("count") > part_turns)
    )
    part_lookup = (
        lookup_join(positions, large_trees, "tree_id", "left_semi")
        .select(*message_keys, "part")
        .distinct()
    )
    assigned = broadcast_join_if_small(
        broadcast_join_if_small(texts, large_trees, "tree_id", "left"),
        part_lookup,
        message_keys,
        "left",
    )
    assigned = assigned.where("count IS NULL OR part IS NOT NULL").fillna({"part": 0})

    message_window = Window.partitionBy(*message_keys, "part")
    return (
        union_all([assigned, positions])
        .repartition("tree_id", "part")
        .withColumn("places", F.collect_list("place").over(message_window))
        .where("place IS NULL")
        .select("tree_id", "part", "role", "text", F.inline("places"))
    )


def _digest_single_part(parts: Rows) -> Rows:
    for *key, n_parts, part, text, spans in parts:
        if n_parts == 1:
            yield *key, part, _digest([(text, spans)]), None, None
        else:
            yield *key, part, None, text, spans


def _digest_multipart(key: tuple, parts: Rows) -> Rows:
    _, precomputed, *first = next(parts)
    digests = (
        precomputed.values()
        if precomputed
        else _digest(chain([first], (row[2:] for row in parts)))
    )
    yield *key, *digests


def _digest(parts: Rows) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for formatted, spans in parts:
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in spans:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
