"""Tests that the transducer's token counts exactly match the ``tokenizers`` library."""

import operator
import os
from collections import Counter
from functools import reduce
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civitally.llm.jobs import TOKENIZER_FILE, document_token_counts
from civitally.llm.token_counts import count_tokens, prefix_scan
from civitally.llm.token_transducer import START_STATE, StateMap, TokenTransducer
from tests.llm.rows import make_documents_df
from tests.tables import collect_by_key

FRAGMENTS = [
    *"''''sStrevmld aaa!?.-07\n\t",
    *[
        "'re",
        "'LL",
        "ing",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
    ],
    *["e\u0301", "\u0338", "\u00a0", "\u0085", "\x1c", "\0", *"éİΣßſ½٣語💑"],
]
PIECES = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PIECES, max_size=30).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def machine(tokenizer_file) -> TokenTransducer:
    return TokenTransducer(
        tokenizer_file.read_text(encoding="utf-8"), max_transitions=5_000
    )


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, size=st.integers(1, 9))
def test_composed_count_matches_library_for_any_chunk_size(
    machine, library_count, text, size
):
    prepared, n_special = machine.prepare(text)
    chunks = (prepared[start : start + size] for start in range(0, len(prepared), size))
    composed = reduce(machine.compose, map(machine.state_map, chunks), StateMap(""))
    assert machine.compose(
        StateMap("", 0, START_STATE), composed
    ).tokens + n_special == library_count(text)


def test_repeated_characters_merge_left_to_right(machine, library_count):
    for text in (
        unit * count for unit in ("a", "!", ".", "ha", "😂") for count in range(40)
    ):
        assert machine.run(text)[0] == library_count(text)


@pytest.mark.parametrize("count", range(10))
def test_prefix_scan_preserves_order(count):
    letters = list("abcdefghij"[:count])
    assert prefix_scan(letters, operator.add) == list(accumulate(letters))


def test_rejects_unsupported_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="supported"):
        TokenTransducer(
            tokenizer_file.with_name("byte_bpe_50k.json").read_text(encoding="utf-8")
        )


def test_document_token_counts_match_library(spark, typical, library_count):
    docs = pyarrow.parquet.read_table(f"{typical}/documents.parquet").to_pylist()
    counts_df = document_token_counts(spark, typical)
    actual = collect_by_key(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert len(actual) == len(docs)
    for row in docs:
        n_tokens = library_count(row["text"])
        assert actual[row["doc_id"]] == (
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 2048,
        )


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_file, library_count):
    prose = "They'll say it's <|endoftext|> not über-long. " * 2_000
    rows = [
        (1, None),
        (2, ""),
        (None, prose),
        (3, prose),
        (3, prose),
        (3, "x"),
        (4, "語ab" * 5_000),
    ]
    actual = count_tokens(
        make_documents_df(spark, rows), tokenizer_file, chunk_chars=701
    ).collect()
    expected = [
        (key, len((text or "").encode()), library_count(text)) for key, text in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    [running_totals] = [row.running_tokens for row in actual if row.id == 4]
    assert running_totals[:3] == [
        library_count(rows[-1][1][: 701 * n]) for n in (1, 2, 3)
    ]
    assert count_tokens(make_documents_df(spark, []), tokenizer_file).collect() == []
