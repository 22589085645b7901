"""A weighted finite-state grammar for detecting abusive clauses.

The grammar composes five transducers. The first three tag abusive words as negated, reported or
targeted. The last two match threats and insults, and weight each match by its tags. For example, "you
are an idiot" scores higher than "what an idiot", which scores higher than "you are not an idiot".
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick

from chalkbook.llm import abuse_lexicon as roles
from chalkbook.llm.per_row import lower_preserving_offsets
from chalkbook.llm.transducers import Arc, Step, Transducer

THREAT = "threat"
TARGETED = "targeted"
NEGATED = "negated"
REPORTED = "reported"

# The weight of a match is the product of the factors for its type and its tags.
DEFAULT_FACTORS = {
    roles.INSULT: 1.0,
    THREAT: 3.0,
    TARGETED: 3.0,
    NEGATED: 0.1,
    REPORTED: 0.25,
}

WORD = re.compile(r"[^\W\d_]+(?:'t\b)?")
_TOKEN_PATTERN = re.compile(rf'{WORD.pattern}|[,"“”„«»]')
_SENTENCE_PATTERN = re.compile(r"[^.!?;\n]+")

_ABUSIVE_ROLES = frozenset({roles.INSULT, roles.HARM, roles.FATE})
# A symbol is a set containing one role and zero or more tags.
_ROLE_SYMBOLS = {role: frozenset({role}) for role in roles.ROLES}


class Clause(NamedTuple):
    """A matched clause: its span in the text, its weight, and its matches such as ``insult+targeted``."""

    start: int
    end: int
    weight: float
    patterns: list[str]


def build_clause_grammar(factors: Mapping[str, float]) -> Transducer:
    """Build the composed transducer. Its path weight over a clause's symbols is the weight of that clause."""
    cascade = [
        (0, _make_scope_step(roles.NEGATION, NEGATED, words=3, closer=roles.PAUSE)),
        (0, _make_scope_step(roles.TARGET, TARGETED, words=4)),
        (None, _make_threat_step(factors)),
        (None, _make_insult_step(factors)),
    ]
    transducer = Transducer(
        _ROLE_SYMBOLS.values(), (False, False), _reported_speech_step
    )
    for initial_state, step in cascade:
        transducer = transducer.compose(
            Transducer(transducer.outputs, initial_state, step)
        )
    return transducer


class ClauseMatcher:
    """Finds the clauses in a text that match the grammar."""

    def __init__(self, lexicon: Mapping[str, str], factors: Mapping[str, float]):
        self._lexicon = lexicon
        self._grammar = build_clause_grammar(factors)
        self._abusive = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, role in lexicon.items():
            if role in _ABUSIVE_ROLES:
                self._abusive.add_word(entry.removesuffix("*"))
        self._abusive.make_automaton()

    def clauses(self, text: str) -> list[Clause]:
        """Return all matched clauses in order. Sentences without an abusive word cannot match and are skipped."""
        text = lower_preserving_offsets(text).replace("’", "'")
        hits = self._abusive.iter(text) if len(self._abusive) else ()
        hit_offsets = [
            last
            for last, length in hits
            if last < length or not text[last - length].isalpha()
        ]
        return [
            clause
            for sentence in (_SENTENCE_PATTERN.finditer(text) if hit_offsets else ())
            if bisect_left(hit_offsets, sentence.start())
            < bisect_left(hit_offsets, sentence.end())
            for tokens, symbols in self._split(text, *sentence.span())
            if (clause := self._match(tokens, symbols))
        ]

    def _split(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[list[re.Match], list[frozenset]]]:
        tokens, symbols = [], []
        for token in _TOKEN_PATTERN.finditer(text, start, end):
            role = next(
                filter(
                    None,
                    map(
                        self._lexicon.get, [token[0], *roles.candidate_stems(token[0])]
                    ),
                ),
                roles.OTHER,
            )
            if role == roles.END:
                yield tokens, symbols
                tokens, symbols = [], []
            else:
                tokens.append(token)
                symbols.append(_ROLE_SYMBOLS[role])
        yield tokens, symbols

    def _match(self, tokens: list[re.Match], symbols: list[frozenset]) -> Clause | None:
        matches = [arc for arc in self._grammar.path(symbols) if arc.weight]
        if not matches:
            return None
        patterns = [
            "+".join(name for name in DEFAULT_FACTORS if name in arc.output)
            for arc in matches
        ]
        return Clause(
            tokens[0].start(),
            tokens[-1].end(),
            sum(arc.weight for arc in matches),
            patterns,
        )


def _mark_if_abusive(symbol: frozenset, tag: str, in_scope: bool) -> frozenset:
    return symbol | {tag} if in_scope and symbol & _ABUSIVE_ROLES else symbol


def _reported_speech_step(state: tuple[bool, bool], symbol: frozenset) -> Arc:
    """Tag abusive words that follow a reporting verb or appear inside quotation marks."""
    after_verb, in_quote = state
    next_state = (
        after_verb or roles.REPORT in symbol,
        in_quote != (roles.QUOTE in symbol),
    )
    return Arc(next_state, _mark_if_abusive(symbol, REPORTED, after_verb or in_quote))


def _make_scope_step(
    opener: str, tag: str, words: int, closer: str | None = None
) -> Step:
    """Build a step that tags abusive words up to ``words`` tokens after ``opener``. The state counts tokens left."""

    def step(remaining: int, symbol: frozenset) -> Arc:
        next_state = (
            words
            if opener in symbol
            else 0 if closer in symbol else max(remaining - 1, 0)
        )
        return Arc(next_state, _mark_if_abusive(symbol, tag, remaining > 0))

    return step


def _make_threat_step(factors: Mapping[str, float]) -> Step:
    """Build a step that matches a violent word with its target. The state is the violent word just read, if any."""

    def step(violent_symbol: frozenset | None, symbol: frozenset) -> Arc:
        if {roles.FATE, TARGETED} <= symbol:
            violent_symbol = symbol
        elif not (violent_symbol and roles.TARGET in symbol):
            return Arc(symbol if roles.HARM in symbol else None, symbol)
        threat = (violent_symbol & {NEGATED, REPORTED}) | {THREAT}
        return Arc(None, threat, _match_weight(threat, factors))

    return step


def _make_insult_step(factors: Mapping[str, float]) -> Step:
    """Build a step that matches insults and weights them by their tags."""
    return lambda state, symbol: Arc(
        state, symbol, _match_weight(symbol, factors) if roles.INSULT in symbol else 0.0
    )


def _match_weight(match: frozenset, factors: Mapping[str, float]) -> float:
    return math.prod(factors[name] for name in sorted(match))
