"""Five finite-state transducers over token classes, composed to match abusive clauses.

Each transducer rewrites the symbol stream for the next and labels its arcs with cues. Composition
concatenates the cues, and a grammar assigns each cue a weight.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

# Input symbols: the token classes that the lexicon assigns to words and punctuation.
WORD, INSULT, HARM, INTENT, PERSON, FILLER, NEGATOR, REPORTER = range(8)
QUOTE, PAUSE, STOP, NEW_LINE = range(8, 12)
# Output symbols: ATTACK marks an insult or threat, and MATCH ends a clause containing one.
ATTACK, MATCH = range(12, 14)

SYMBOLS = range(14)
CLAUSE_ENDS = (PAUSE, STOP, NEW_LINE)

Arc = tuple[Hashable, int, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """Transition table from state and input symbol to (next state, output, cues). Starts at 0."""

    arcs: list[list[Arc]]

    @classmethod
    def from_rule(
        cls, start: Hashable, rule: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start`` under ``rule``."""
        state_ids, states, arcs = {start: 0}, [start], []
        for state in states:
            transitions = [rule(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output, cues)
                    for next_state, output, cues in transitions
                ]
            )
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output."""

        def composed_transition(state: tuple[int, int], symbol: int) -> Arc:
            next_state, intermediate, cues = self.arcs[state[0]][symbol]
            other_next_state, output, other_cues = other.arcs[state[1]][intermediate]
            return (next_state, other_next_state), output, cues + other_cues

        return Transducer.from_rule((0, 0), composed_transition)


def build_clause_matcher() -> Transducer:
    """Compose the insult, threat, negation, reported speech and target transducers, in order."""
    transducers = [
        Transducer.from_rule(False, _insult_transition),
        Transducer.from_rule(1, _threat_transition),
        Transducer.from_rule(0, _negation_transition),
        Transducer.from_rule((False, False), _reported_speech_transition),
        Transducer.from_rule((0, False, False, False), _target_transition),
    ]
    return reduce(Transducer.then, transducers)


def _remaining_scope(reach: int, symbol: int) -> int:
    """Return the scope left after ``symbol``, in content words, or 0 at a clause boundary."""
    return 0 if symbol in CLAUSE_ENDS else max(0, reach - (symbol in (WORD, REPORTER)))


def _insult_transition(after_insult: bool, symbol: int) -> Arc:
    """Tag an insult, either standalone or directly after another, as in "stupid fool"."""
    if symbol == INSULT:
        return True, ATTACK, ("piled" if after_insult else "insult",)
    return False, symbol, ()


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Tag harm verbs that follow intent ("I will hurt") or start a clause ("kill yourself")."""
    if symbol == HARM:
        return 0, ATTACK, ("threat" if reach else "bare harm",)
    if symbol == INTENT:
        return 2, symbol, ()
    return 1 if symbol in CLAUSE_ENDS else _remaining_scope(reach, symbol), symbol, ()


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Tag an attack within the scope of a negation, as in "not a fool" or "never hurt"."""
    if symbol == NEGATOR:
        return 1, symbol, ()
    return (
        _remaining_scope(reach, symbol),
        symbol,
        ("negated",) if symbol == ATTACK and reach else (),
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Tag an attack inside quotes on one line, or after a reporting verb in the same sentence."""
    quoted, reported = state
    quoted = (quoted != (symbol == QUOTE)) and symbol != NEW_LINE
    reported = (reported or symbol == REPORTER) and symbol not in (STOP, NEW_LINE)
    cues = ("reported",) if symbol == ATTACK and (quoted or reported) else ()
    return (quoted, reported), symbol, cues


def _target_transition(state: tuple[int, bool, bool, bool], symbol: int) -> Arc:
    """Tag attacks near a second-person word, and emit MATCH at the end of each matched clause."""
    person_reach, after_attack, matched, targeted = state
    if symbol in CLAUSE_ENDS:
        cues = ("clause", "aimed") if targeted else ("clause",) if matched else ()
        return (0, False, False, False), MATCH if matched else symbol, cues
    if symbol == ATTACK:
        return (0, True, True, targeted or person_reach > 0), symbol, ()
    if symbol == PERSON:
        return (2, False, matched, targeted or after_attack), symbol, ()
    after_attack = after_attack and symbol == FILLER
    return (
        (_remaining_scope(person_reach, symbol), after_attack, matched, targeted),
        symbol,
        (),
    )
