"""Score text toxicity from the abusive clauses matched by the composed transducer."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from civitally.functions import ColumnOrName
from civitally.llm.columns import text_or_empty
from civitally.llm.toxicity.lexicon import SEED_CUES, SEED_WORDS
from civitally.llm.toxicity.transducers import (
    CLAUSE_ENDS,
    HARM,
    INSULT,
    MATCH,
    WORD,
    build_clause_matcher,
)

THRESHOLD = 0.7
STEM_LENGTHS = range(4, 9)

_TOKEN_PATTERN = re.compile(r"""\w+(?:['’]\w+)?|["“”„«»,;:.!?\n]""")
_CLAUSE_SCHEMA = "struct<start int, end int, score double, cues array<string>>"


@dataclass(frozen=True)
class Grammar:
    """Transducer weights in log odds. The defaults work without training.

    ``words`` maps each word to its class and weight. Any other word that starts with a prefix in
    ``stems`` is treated as an insult with that weight. A clause's log odds are the sum of the
    weights of its words and ``cues``.

    ``background`` is a text's baseline log odds. Each clause adds ``gain`` times the negative log
    probability, in nats, that the clause is harmless.
    """

    words: Mapping[str, tuple[int, float]] = field(default_factory=SEED_WORDS.copy)
    stems: Mapping[str, float] = field(default_factory=dict)
    cues: Mapping[str, float] = field(default_factory=SEED_CUES.copy)
    background: float = -4.5
    gain: float = 3.5


class Clause(NamedTuple):
    """A matched clause with its span in code points, total word weight and cues."""

    start: int
    end: int
    weight: float
    cues: tuple[str, ...]


class Matcher:
    """Applies a grammar to texts within a single task."""

    def __init__(self, grammar: Grammar):
        self._grammar = grammar
        self._arcs = build_clause_matcher().arcs
        self._entry = lru_cache(maxsize=1 << 17)(self._look_up)
        self._screen = _KeywordPrefilter(grammar)

    def clauses(self, text: str) -> Iterator[Clause]:
        """Return an iterator over the clauses that contain an insult or a threat."""
        return self.transduce(text) if self._screen.may_attack(text) else iter(())

    def transduce(self, text: str) -> Iterator[Clause]:
        """Yield the same matches as ``clauses`` by scanning every token, without the prefilter."""
        state, start, weight, cues = 0, None, 0.0, []
        for token in _TOKEN_PATTERN.finditer(text + "\n"):
            symbol, word_weight = self._entry(token[0])
            state, output, arc_cues = self._arcs[state][symbol]
            start = token.start() if start is None else start
            weight += word_weight
            cues += arc_cues
            if output == MATCH:
                yield Clause(start, token.start(), weight, tuple(cues))
            if symbol in CLAUSE_ENDS:
                start, weight, cues = None, 0.0, []

    def judge(self, text: str) -> tuple[float, list[tuple]]:
        """Return the text's toxicity probability and the matched clauses with their scores."""
        surprisal, scored_clauses = 0.0, []
        for start, end, weight, cues in self.clauses(text):
            log_odds = weight + sum(self._grammar.cues[cue] for cue in cues)
            surprisal += np.logaddexp(0, log_odds)
            scored_clauses.append(
                (start, end, probability(log_odds), sorted(set(cues) - {"clause"}))
            )
        return (
            probability(self._grammar.background + self._grammar.gain * surprisal),
            scored_clauses,
        )

    def _look_up(self, token: str) -> tuple[int, float]:
        word = as_word(token)
        if word in self._grammar.words:
            return self._grammar.words[word]
        for length in reversed(STEM_LENGTHS):
            if word[:length] in self._grammar.stems:
                return INSULT, self._grammar.stems[word[:length]]
        return WORD, 0.0


class _KeywordPrefilter:
    """Scans for all abusive words and stems in one pass. No clause can match without one."""

    def __init__(self, grammar: Grammar):
        words = [
            word
            for word, (symbol, _) in grammar.words.items()
            if symbol in (INSULT, HARM)
        ]
        self._terms = ahocorasick.Automaton()
        for terms, is_stem in ((words, False), (grammar.stems, True)):
            for term in map(self._fold, terms):
                self._terms.add_word(term, (len(term), is_stem))
        self._terms.make_automaton()

    def may_attack(self, text: str) -> bool:
        """Return whether any word in the text is an abusive word or starts with an abusive stem."""
        if not self._terms:
            return False
        text = self._fold(f" {text} ")
        for end_index, (length, is_stem) in self._terms.iter(text):
            at_word_start = not text[
                end_index - length : end_index - length + 2
            ].isalnum()
            if at_word_start and (
                is_stem or not text[end_index : end_index + 2].isalnum()
            ):
                return True
        return False

    @staticmethod
    def _fold(text: str) -> str:
        """Fold case, normalizing sigma, the only letter whose lowercase form depends on context."""
        return as_word(text).replace("ς", "σ")


def probability(log_odds: float | np.ndarray) -> float | np.ndarray:
    """Convert log odds to a probability using an overflow-safe logistic function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def distinct_tokens(text: str) -> set[str]:
    """Return the distinct word and punctuation tokens in a text, without normalization."""
    return set(_TOKEN_PATTERN.findall(text))


def as_word(token: str) -> str:
    """Normalize a token's case and apostrophes for lexicon lookup."""
    return token.lower().replace("’", "'")


def score_toxicity(text: ColumnOrName, grammar: Grammar = Grammar()) -> Column:
    """Return a struct column with the text's ``score`` from 0 to 1 and its matched ``clauses``.

    Each clause has a ``start`` and exclusive ``end`` as 0-based code point offsets, a ``score`` and
    the names of its ``cues``. Null or empty text gets no clauses and the grammar's background score.
    Rows are scored independently, so there is no shuffle and duplicate rows get the same score.
    """
    result_schema = StructType.fromDDL(f"score double, clauses array<{_CLAUSE_SCHEMA}>")
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(grammar)
        for texts in batches:
            yield pa.array(
                [matcher.judge(value.as_py()) for value in texts], arrow_type
            )

    return judge(text_or_empty(text))


def drop_toxic(
    documents: DataFrame,
    grammar: Grammar = Grammar(),
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all columns. Empty input returns no rows."""
    return documents.where(score_toxicity(text_column, grammar)["score"] < threshold)
