"""Exact token counting with a compiled transducer, splitting long texts across tasks."""

import pickle
from collections.abc import Callable
from functools import partial
from os import PathLike
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.columns import fingerprint, text_or_empty
from civitally.llm.tasks import Rows, map_groups, map_rows, broadcast_model
from civitally.llm.token_transducer import START_STATE, StateMap, TokenTransducer

Item = TypeVar("Item")

_COUNT_SCHEMA = "id long, n_bytes long, n_tokens long, running_tokens array<long>"
_CHUNK_SCHEMA = "id long, n_bytes long, content string, chunk int, specials long"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | PathLike,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    chunk_chars: int = 16_384,
) -> DataFrame:
    """Count tokens as ``tokenizers`` would, without adding special tokens or truncating.

    Texts are split every ``chunk_chars`` characters, regardless of token boundaries. Chunks of a
    long text are distributed across tasks and reduced to state maps, which are composed with a
    prefix scan. Texts that fit in one chunk are counted without a shuffle.

    Returns one row per input row, including duplicates and null ids, with ``id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``running_tokens``, the cumulative non-special token count at the end
    of each chunk. Each special token in a text counts as one token. Null text is treated as empty,
    empty input returns no rows, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    transducer_bc = broadcast_model(
        documents.sparkSession, TokenTransducer(tokenizer_json)
    )
    texts = documents.select(F.col(id_column).cast("long"), text_or_empty(text_column))
    texts = texts.toDF("id", "text").withColumn("n_bytes", F.octet_length("text"))
    is_short = F.col("n_bytes") <= chunk_chars

    short_texts = texts.where(is_short).select("id", "n_bytes", "text")
    long_texts = texts.where(~is_short).select(
        "id", "n_bytes", fingerprint("text"), "text"
    )
    split_texts = partial(
        _split_into_chunks, shared=transducer_bc, chunk_chars=chunk_chars
    )
    chunks = map_rows(
        long_texts, split_texts, f"{_CHUNK_SCHEMA}, text string"
    ).repartition("id", "content", "chunk")
    state_maps = map_rows(
        chunks,
        partial(_map_chunks, shared=transducer_bc),
        f"{_CHUNK_SCHEMA}, state_map binary",
    )
    combine_counts = partial(_combine_chunk_counts, shared=transducer_bc)
    long_text_counts = map_groups(
        state_maps,
        ["id", "n_bytes", "content"],
        combine_counts,
        _COUNT_SCHEMA,
        order=["chunk"],
    )
    return map_rows(
        short_texts,
        partial(_count_short_text_tokens, shared=transducer_bc),
        _COUNT_SCHEMA,
    ).union(long_text_counts)


def prefix_scan(items: list[Item], combine: Callable[[Item, Item], Item]) -> list[Item]:
    """Compute an inclusive prefix scan in O(log n) levels of independent operations."""
    if len(items) < 2:
        return items
    prefixes = items.copy()
    prefixes[1::2] = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    prefixes[2::2] = map(combine, prefixes[1::2], items[2::2])
    return prefixes


def _compute_token_totals(
    transducer: TokenTransducer, state_maps: list[StateMap], n_special: int
) -> tuple[int, list[int]]:
    prefixes = prefix_scan(
        [StateMap("", 0, START_STATE), *state_maps], transducer.compose
    )
    return prefixes[-1].tokens + n_special, [prefix.tokens for prefix in prefixes[1:]]


def _count_short_text_tokens(texts: Rows, shared: Broadcast) -> Rows:
    for doc_id, n_bytes, text in texts:
        transducer = shared.value
        text, n_special = transducer.prepare(text)
        yield doc_id, n_bytes, *_compute_token_totals(
            transducer, [transducer.state_map(text)], n_special
        )


def _split_into_chunks(texts: Rows, shared: Broadcast, chunk_chars: int) -> Rows:
    for *key, text in texts:
        text, n_special = shared.value.prepare(text)
        for chunk_index, start in enumerate(range(0, len(text), chunk_chars)):
            yield *key, chunk_index, n_special, text[start : start + chunk_chars]


def _map_chunks(chunks: Rows, shared: Broadcast) -> Rows:
    for *metadata, text in chunks:
        yield *metadata, pickle.dumps(tuple(shared.value.state_map(text)))


def _combine_chunk_counts(key: tuple, chunks: Rows, shared: Broadcast) -> Rows:
    state_maps, n_copies = {}, 0
    for chunk_index, n_special, pickled_map in chunks:
        state_maps[chunk_index] = StateMap(*pickle.loads(pickled_map))
        n_copies += chunk_index == 0
    doc_id, n_bytes, _ = key
    yield from [
        (
            doc_id,
            n_bytes,
            *_compute_token_totals(shared.value, list(state_maps.values()), n_special),
        )
    ] * n_copies
