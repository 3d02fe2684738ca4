"""A grammar for detecting abusive clauses, composed from five weighted finite-state transducers.

Each transducer maps a state and an input symbol to (next state, output symbol, weight). Composition multiplies
the weights along the cascade, and a clause's weight is the sum over its matches.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum, auto
from functools import cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Symbol(IntEnum):
    """Lexicon classes for words and punctuation. Members from `AIMED_INSULT` on are emitted only by transducers."""

    WORD = 0
    PAUSE = auto()
    STOP = auto()
    LINE_END = auto()
    QUOTE = auto()
    REPORTING = auto()
    NEGATION = auto()
    SPEAKER = auto()
    TARGET = auto()
    INTENT = auto()
    INSULT = auto()
    VIOLENCE = auto()
    HARM = auto()
    AIMED_INSULT = auto()
    AIMED_HARM = auto()
    INSULT_MATCH = auto()
    THREAT_MATCH = auto()


END_SYMBOLS = (Symbol.STOP, Symbol.LINE_END)
TRIGGER_SYMBOLS = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.HARM)
MATCH_SYMBOLS = (Symbol.INSULT_MATCH, Symbol.THREAT_MATCH)
# Number of following words that a negation, target or intent applies to.
SCOPE = 4
# The toxicity threshold is a total weight of ln 2 (about 0.69): one targeted insult or threat, or two untargeted insults.
UNTARGETED_INSULT_WEIGHT = 0.45
AIMED_INSULT = 1.6
BARE_THREAT_WEIGHT = 1.0
DECLARED_THREAT_WEIGHT = 2.5
REPORTED_SPEECH_FACTOR = 0.15

type Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


class Grammar(NamedTuple):
    """Transition tables indexed by state and input symbol. State 0 is the start state, and each line end resets to it."""

    following: list[list[int]]
    outputs: np.ndarray
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over `symbols` and return the output symbol and weight of each transition."""
        transitions = self.following
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        states = np.fromiter(path, np.int32, len(symbols))
        return self.outputs[states, symbols], self.weights[states, symbols]


def reported_speech(state: str, symbol: Symbol) -> Arc:
    """Down-weight quoted text and reported speech ("she said"). Text after "I said" keeps its full weight."""
    if symbol == Symbol.LINE_END:
        state = "own"
    elif symbol == Symbol.QUOTE:
        state = "own" if state == "quoted" else "quoted"
    elif state == "told":
        state = "own" if symbol == Symbol.STOP else state
    elif symbol == Symbol.REPORTING and state == "own":
        state = "told"
    elif state != "quoted":
        state = "speaker" if symbol == Symbol.SPEAKER else "own"
    return state, symbol, REPORTED_SPEECH_FACTOR if state in ("quoted", "told") else 1


def negation(scope: int, symbol: Symbol) -> Arc:
    """Suppress trigger symbols in the scope of a negation ("not"). A pause or a second negation ends the scope."""
    if symbol == Symbol.NEGATION:
        return 0 if scope else SCOPE, symbol, 1
    if symbol in (*END_SYMBOLS, Symbol.PAUSE):
        return 0, symbol, 1
    return (
        max(scope - 1, 0),
        Symbol.WORD if scope and symbol in TRIGGER_SYMBOLS else symbol,
        1,
    )


def target(scope: int, symbol: Symbol) -> Arc:
    """Mark insult and harm symbols in the scope of a target ("you") as targeted."""
    if symbol == Symbol.TARGET:
        return SCOPE, symbol, 1
    if symbol in (*END_SYMBOLS, Symbol.SPEAKER):
        return 0, symbol, 1
    targeted_symbols = {
        Symbol.INSULT: Symbol.AIMED_INSULT,
        Symbol.HARM: Symbol.AIMED_HARM,
    }
    return (
        max(scope - 1, 0),
        targeted_symbols.get(symbol, symbol) if scope else symbol,
        1,
    )


def insult(is_after_stray: bool, symbol: Symbol) -> Arc:
    """Match targeted insults ("you are an idiot", "what an idiot you are") and, at a lower weight, untargeted ones."""
    weights = {
        Symbol.INSULT: UNTARGETED_INSULT_WEIGHT,
        Symbol.AIMED_INSULT: AIMED_INSULT,
    }
    if is_after_stray:
        weights[Symbol.TARGET] = AIMED_INSULT - UNTARGETED_INSULT_WEIGHT
    return (
        symbol == Symbol.INSULT,
        Symbol.INSULT_MATCH if symbol in weights else symbol,
        weights.get(symbol, 1),
    )


def threat(state: tuple[int, float], symbol: Symbol) -> Arc:
    """Match threats such as "I will hurt you", "hurt them" and "you should die". Untargeted violence does not match.

    The state is (remaining intent scope, weight of the immediately preceding violent verb).
    """
    intent_scope, verb_weight = state
    if verb_weight and symbol == Symbol.TARGET:
        return (0, 0), Symbol.THREAT_MATCH, verb_weight
    if intent_scope and symbol == Symbol.AIMED_HARM:
        return (0, 0), Symbol.THREAT_MATCH, BARE_THREAT_WEIGHT
    if symbol == Symbol.VIOLENCE:
        return (
            (0, DECLARED_THREAT_WEIGHT if intent_scope else BARE_THREAT_WEIGHT),
            symbol,
            1,
        )
    if symbol == Symbol.INTENT:
        return (SCOPE, 0), symbol, 1
    return (0 if symbol in END_SYMBOLS else max(intent_scope - 1, 0), 0), symbol, 1


CASCADE = (
    Transducer("own", reported_speech),
    Transducer(0, negation),
    Transducer(0, target),
    Transducer(False, insult),
    Transducer((0, 0), threat),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def step(states: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


@cache
def abuse_grammar() -> Grammar:
    """Compile `CASCADE` into tables over its reachable states. Only arcs that complete a match have nonzero weight."""
    transducer = reduce(compose, CASCADE)
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        arcs = [
            transducer.step(state, symbol)
            for symbol in Symbol
            if symbol < Symbol.AIMED_INSULT
        ]
        for next_state, _, _ in arcs:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        table.append(
            [
                (state_ids[next_state], output, weight * (output in MATCH_SYMBOLS))
                for next_state, output, weight in arcs
            ]
        )
    transitions, outputs, weights = np.moveaxis(np.array(table), 2, 0)
    return Grammar(transitions.astype(int).tolist(), outputs.astype(np.int8), weights)
