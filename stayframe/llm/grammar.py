"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers consume the roles of a sentence's words. Each maps (state, symbol) to (state,
symbol, weight) and starts in state 0. The first two rewrite insults and threats as `MATCH`; the
others weight a match by its preceding context. They compose into one transition table that scores a
sentence in a single pass: weights are multiplied along an arc and summed over the sentence's matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from enum import IntEnum
from typing import NamedTuple


class Role(IntEnum):
    """The role of a word in a clause. `MATCH` is only emitted by transducers."""

    OTHER = 0
    INSULT = 1
    INTENSIFIER = 2
    VIOLENCE = 3
    INTENT = 4
    PERSON = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    STOP = 10
    MATCH = 11


Arc = tuple[int, Role, float]
Transducer = Callable[[int, Role], Arc]

# English words and punctuation by role. Words are split on apostrophes, so "t" stands for n't and "ll" for 'll.
ENGLISH_LEXICON = {
    Role.INSULT: "asshole bastard cretin dumbass idiot idiots imbecile loser losers moron morons scum scumbag stupid",
    Role.INTENSIFIER: "absolute bloody complete damn such total utter",
    Role.VIOLENCE: "beat choke hang hurt kill murder punch shoot stab strangle",
    Role.INTENT: "going gonna ll shall should want will",
    Role.PERSON: "he her him she them they u you your yourself",
    Role.NEGATION: "neither never no nobody nor not t",
    Role.REPORT: "alleged called claimed quoted reported said says shouted told wrote",
    Role.QUOTE: '" “ ” « »',
    Role.PAUSE: ", ; but",
    Role.STOP: ". ! ?",
}
PUNCTUATION_MARKS = '"“”«»,;.!?\n'

_CLAUSE_ENDS = (Role.PAUSE, Role.STOP)


def insult(state: int, symbol: Role) -> Arc:
    """Match an insult, weighted 1.5x if it directly follows an intensifier."""
    if symbol == Role.INSULT:
        return 0, Role.MATCH, 1.5 if state else 1.0
    return int(symbol == Role.INTENSIFIER), symbol, 1.0


def threat(state: int, symbol: Role) -> Arc:
    """Match a violent verb and its target, weighted higher if intent is stated up to three words before the verb."""
    after_violence, after_intended_violence = -1, -2
    if symbol == Role.PERSON and state < 0:
        return 0, Role.MATCH, 3.0 if state == after_intended_violence else 0.5
    if symbol == Role.VIOLENCE:
        return after_intended_violence if state > 0 else after_violence, symbol, 1.0
    return _remaining_scope(state, symbol, Role.INTENT, 3), symbol, 1.0


def target(state: int, symbol: Role) -> Arc:
    """Triple the weight of a match up to four words after a reference to a person."""
    return (
        _remaining_scope(state, symbol, Role.PERSON, 4),
        symbol,
        3.0 if state else 1.0,
    )


def negation(state: int, symbol: Role) -> Arc:
    """Scale the weight of a match by 0.1 up to four words after a negation."""
    return (
        _remaining_scope(state, symbol, Role.NEGATION, 4),
        symbol,
        0.1 if state else 1.0,
    )


def reported_speech(state: int, symbol: Role) -> Arc:
    """Down-weight a match inside quotation marks, or after a reporting verb in the same clause."""
    reported, quoted = 1, 2
    if symbol == Role.QUOTE:
        return 0 if state == quoted else quoted, symbol, 1.0
    if state != quoted and symbol in (Role.REPORT, *_CLAUSE_ENDS):
        return reported if symbol == Role.REPORT else 0, symbol, 1.0
    return state, symbol, 0.15 if state else 1.0


def _remaining_scope(state: int, symbol: Role, trigger: Role, n_words: int) -> int:
    """Return the number of words left in the scope of the last `trigger`. A clause boundary ends the scope."""
    if symbol == trigger:
        return n_words
    return 0 if symbol in _CLAUSE_ENDS else max(0, state - 1)


class Grammar(NamedTuple):
    """A composed transducer. `arcs[state][symbol]` holds the next state and the match weight (0 if no match)."""

    arcs: list[list[tuple[int, float]]]

    def score(self, roles: Iterable[int], weights: Iterable[float]) -> float:
        """Sum a sentence's match weights, each multiplied by the weight of the word that completes the match."""
        state, total = 0, 0.0
        for role, weight in zip(roles, weights):
            state, match_weight = self.arcs[state][role]
            total += match_weight * weight
        return total


def compose(
    transducers: Sequence[Transducer] = (
        insult,
        threat,
        target,
        negation,
        reported_speech,
    )
) -> Grammar:
    """Compose the transducers in order into one transition table over all reachable product states."""
    product_states = [(0,) * len(transducers)]
    state_ids, arcs = {product_states[0]: 0}, []
    for states in product_states:
        arcs.append([])
        for symbol in Role:
            next_states, weight = (), 1.0
            for transducer, state in zip(transducers, states):
                state, symbol, factor = transducer(state, symbol)
                next_states = (*next_states, state)
                weight = weight * factor
            if next_states not in state_ids:
                state_ids[next_states] = len(product_states)
                product_states.append(next_states)
            arcs[-1].append(
                (state_ids[next_states], weight if symbol == Role.MATCH else 0.0)
            )
    return Grammar(arcs)
