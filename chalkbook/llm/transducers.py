"""Deterministic weighted finite-state transducers. The weight of a path is the sum of its arc weights."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: the next state, the output symbol and the weight."""

    state: Hashable
    output: Hashable
    weight: float = 0.0


Step = Callable[[Hashable, Hashable], Arc]


class Transducer:
    """A transition table indexed by state and input symbol. States are numbered, and 0 is the start state."""

    def __init__(self, alphabet: Iterable[Hashable], start: Hashable, step: Step):
        """Build the table by evaluating ``step(state, symbol)`` for every state reachable from ``start``."""
        self.alphabet = frozenset(alphabet)
        self.arcs: list[dict[Hashable, Arc]] = []
        states, state_ids = [start], {start: 0}
        while len(self.arcs) < len(states):
            arcs = {
                symbol: step(states[len(self.arcs)], symbol) for symbol in self.alphabet
            }
            for arc in arcs.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            self.arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in arcs.items()
                }
            )

    @property
    def outputs(self) -> set[Hashable]:
        """The set of symbols this transducer can emit."""
        return {arc.output for arcs in self.arcs for arc in arcs.values()}

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer that feeds the output of this one into ``other``."""

        def step(state_pair: tuple[int, int], symbol: Hashable) -> Arc:
            inner = self.arcs[state_pair[0]][symbol]
            outer = other.arcs[state_pair[1]][inner.output]
            return Arc(
                (inner.state, outer.state), outer.output, inner.weight + outer.weight
            )

        return Transducer(self.alphabet, (0, 0), step)

    def path(self, symbols: Iterable[Hashable]) -> Iterator[Arc]:
        """Yield the arcs traversed when reading ``symbols`` from the start state."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
