"""A byte-pair encoding (BPE) tokenizer compiled into a deterministic token-counting transducer.

The transducer consumes one character at a time. Each transition emits the change in the running
token count, which is negative when the character causes earlier tokens to merge. A state stores no
more text than the longest token, so the state space is finite. It is still too large to enumerate,
so states are compiled lazily.
"""

import json
import math
import re
import unicodedata
from typing import NamedTuple

from tokenizers import Regex, normalizers, pre_tokenizers

# Normalization and pre-tokenization steps, as they appear in a supported tokenizer file.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PIECE_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_SPACE, _LETTER, _NUMBER, _SYMBOL = range(4)
_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SYMBOL: r"\S"}
_CONTRACTION_PREFIXES = {
    contraction[:end] for contraction in _CONTRACTIONS for end in (1, -1)
}

# Candidate token start positions. Each holds the bytes read since that position, the previous
# token, and the token count at that position minus the count already emitted.
Openings = tuple[tuple[str, str, int], ...]
# The current piece's character class, pending contraction prefix and candidate token starts.
State = tuple[int, str, Openings]

_NEW_PIECE: Openings = (("", "", 0),)
START_STATE: State = (_SPACE, "", _NEW_PIECE)


class _Vocabulary:
    """Incremental BPE encoder that consumes one byte at a time.

    Any contiguous run of tokens in an encoding is itself the encoding of its bytes. The last token
    of a piece is therefore the one that does not merge with the last token of the preceding bytes.
    """

    def __init__(self, model: dict):
        self._word_end = model["end_of_word_suffix"] or ""
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._rank = {pair: rank for rank, pair in enumerate(pairs)}
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        self._made = {
            byte + suffix: (-1, "", "")
            for byte in alphabet
            for suffix in ("", self._word_end)
        }
        if not self._made.keys() <= model["vocab"].keys():
            raise ValueError("the vocabulary must hold every single byte")
        for rank, (left, right) in enumerate(pairs):
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made.setdefault(left + right, (rank, left, right))
        texts = (token.removesuffix(self._word_end) for token in self._made)
        # Intern the token prefixes so that all states share one copy of each.
        self._beginnings = {
            text[:end]: text[:end] for text in texts for end in range(len(text))
        }

    def extend(self, candidates: Openings, byte: str) -> tuple[Openings, int]:
        """Consume one byte and return the new candidate token starts and the token count delta."""
        extended = [
            (text + byte, prev_token, count) for text, prev_token, count in candidates
        ]
        last_token, mid_word_delta = self._last_token(extended, "")
        _, delta = self._last_token(extended, self._word_end)
        remaining = [
            (self._beginnings[text], prev_token, count - delta)
            for text, prev_token, count in extended
            if text in self._beginnings
        ]
        return (*remaining, ("", last_token, mid_word_delta - delta)), delta

    def _last_token(self, candidates: list, suffix: str) -> tuple[str, int]:
        for text, prev_token, count in candidates:
            token = text + suffix
            if token in self._made and (
                not prev_token or self._stay_apart(prev_token, token)
            ):
                return token, count + 1
        raise ValueError(
            "the merges are not in an order in which they could have been learnt"
        )

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the tokens' boundary."""
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._made[left]
            right_rank, right_start, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # When two occurrences of a merge overlap, the leftmost takes precedence.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


class StateMap(NamedTuple):
    """The effect of a text chunk on the transducer, for any entry state.

    Whitespace and digits reset the transducer to the start state. Only ``head``, the text through
    the first reset character, depends on the entry state; the rest always emits ``tokens`` and ends
    in ``exit``. If there is no reset character, ``head`` is the whole chunk and ``exit`` is None.
    """

    head: str
    tokens: int = 0
    exit: State | None = None


class _Node(dict):
    """Cached transitions from one state, mapping a character to (next node, token count delta)."""

    __slots__ = ("state",)


class TokenTransducer:
    """Transducer built from the ``tokenizers`` JSON of a lowercasing, end-of-word BPE tokenizer.

    Unsupported tokenizers raise ``ValueError``. At most ``max_transitions`` transitions are cached;
    when the cache is full, it is cleared and transitions are recompiled on demand.
    """

    _RESET = re.compile(r"[ \t\r\n0-9]")

    def __init__(self, tokenizer_json: str, max_transitions: int = 1_000_000):
        tokenizer = json.loads(tokenizer_json)
        _check_supported(tokenizer)
        self._vocabulary = _Vocabulary(tokenizer["model"])
        special_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._max_transitions = max_transitions
        self._transitions = 0
        self._nodes: dict[State, _Node] = {}
        self._spellings: dict[str, list[tuple[int, str, str]]] = {}

    def prepare(self, text: str) -> tuple[str, int]:
        """Return NFC-normalized text with special tokens replaced by spaces, and their count."""
        text, n_special = self._special.subn(" ", text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text, n_special

    def run(self, text: str, state: State = START_STATE) -> tuple[int, State]:
        """Consume prepared text and return the emitted token count and the final state."""
        node, total = self._node(state), 0
        for character in text:
            try:
                node, delta = node[character]
            except KeyError:
                node, delta = self._compile(node, character)
            total += delta
        return total, node.state

    def state_map(self, chunk: str) -> StateMap:
        """Compute the state map for an arbitrary slice of prepared text."""
        reset = self._RESET.search(chunk)
        if reset is None:
            return StateMap(chunk)
        return StateMap(chunk[: reset.end()], *self.run(chunk[reset.end() :]))

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. This operation is associative."""
        if first.exit is None:
            return StateMap(first.head + second.head, second.tokens, second.exit)
        head_tokens, state = self.run(second.head, first.exit)
        return StateMap(
            first.head, first.tokens + head_tokens + second.tokens, second.exit or state
        )

    def _node(self, state: State) -> _Node:
        node = self._nodes.get(state)
        if node is None:
            node = self._nodes[state] = _Node()
            node.state = state
        return node

    def _compile(self, node: _Node, character: str) -> tuple[_Node, int]:
        if self._transitions >= self._max_transitions:
            while self._nodes:
                self._nodes.popitem()[1].clear()
            self._spellings.clear()
            self._transitions = 0
        state, total = node.state, 0
        for char_class, lower_char, encoded in self._spell(character):
            state, delta = self._step(state, char_class, lower_char, encoded)
            total += delta
        self._transitions += 1
        node[character] = transition = self._node(state), total
        return transition

    def _step(
        self, state: State, char_class: int, character: str, encoded: str
    ) -> tuple[State, int]:
        """Consume one character, splitting pieces like ``_PIECE_PATTERN`` and applying BPE."""
        piece_class, prefix, candidates = state
        if char_class == _SPACE:
            return START_STATE, 0
        if prefix + character in _CONTRACTIONS:
            # The apostrophe and any letter after it were already counted as one token each.
            return START_STATE, self._feed(_NEW_PIECE, prefix + character)[1] - len(
                prefix
            )
        if char_class == piece_class:
            prefix = ""
        else:
            candidates = _NEW_PIECE
            possible_prefixes = prefix + character, character
            prefix = next(
                (part for part in possible_prefixes if part in _CONTRACTION_PREFIXES),
                "",
            )
        candidates, delta = self._feed(candidates, encoded)
        return (
            START_STATE if char_class == _NUMBER else (char_class, prefix, candidates)
        ), delta

    def _feed(self, candidates: Openings, encoded: str) -> tuple[Openings, int]:
        total = 0
        for byte in encoded:
            candidates, delta = self._vocabulary.extend(candidates, byte)
            total += delta
        return candidates, total

    def _spell(self, character: str) -> list[tuple[int, str, str]]:
        """Lowercase with the tokenizer's Unicode tables and return (class, char, bytes) tuples."""
        if character not in self._spellings:
            byte_encoder = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._spellings[character] = [
                (
                    _classify_character(lower_char),
                    lower_char,
                    byte_encoder.pre_tokenize_str(lower_char)[0][0],
                )
                for lower_char in normalizers.Lowercase().normalize_str(character)
            ]
        return self._spellings[character]


def _classify_character(character: str) -> int:
    return next(
        char_class
        for char_class, pattern in _CLASS_PATTERNS.items()
        if not normalizers.Replace(Regex(pattern), "").normalize_str(character)
    )


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "normalized")
    if (
        (tokenizer["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (tokenizer["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in tokenizer["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only lower-casing byte-pair tokenizers over words are supported"
        )
