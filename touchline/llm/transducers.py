"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are summed along a path, and the best path has the highest total. See Mohri, "Finite-State
Transducers in Language and Speech Processing" (1997).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

Reading = tuple[str, float]


class Arc(NamedTuple):
    state: Hashable
    output: str
    weight: float = 0.0


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by a start state, a transition function and a final-state predicate."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    is_final: Callable[[Hashable], bool] = lambda state: True

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def arcs(states: tuple, symbol: str) -> Iterator[Arc]:
            for left in self.arcs(states[0], symbol):
                for right in other.arcs(states[1], left.output):
                    yield Arc(
                        (left.state, right.state),
                        right.output,
                        left.weight + right.weight,
                    )

        def is_final(states: tuple) -> bool:
            return self.is_final(states[0]) and other.is_final(states[1])

        return Transducer((self.start, other.start), arcs, is_final)


class ArcTable:
    """A precomputed transition table for an alphabet, with reachable states numbered from 0."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[str]):
        states = [transducer.start]
        self._arcs: dict[tuple[int, str], list[Arc]] = {}
        for state_id, state in enumerate(states):
            for symbol in alphabet:
                outgoing_arcs = list(transducer.arcs(state, symbol))
                states += dict.fromkeys(
                    arc.state for arc in outgoing_arcs if arc.state not in states
                )
                self._arcs[state_id, symbol] = [
                    arc._replace(state=states.index(arc.state)) for arc in outgoing_arcs
                ]
        self._is_final = [transducer.is_final(state) for state in states]

    def best_path(
        self, steps: Iterable[Sequence[Reading]]
    ) -> tuple[float, list[str]] | None:
        """Return the Viterbi path's weight and outputs, given each input word's weighted readings."""
        paths = {0: (0.0, None)}
        for readings in steps:
            next_paths = {}
            for state, (path_weight, backpointer) in paths.items():
                for symbol, prior in readings:
                    for target, output, weight in self._arcs[state, symbol]:
                        total = path_weight + prior + weight
                        if target not in next_paths or total > next_paths[target][0]:
                            next_paths[target] = total, (backpointer, output)
            paths = next_paths
        accepting_paths = [
            path for state, path in paths.items() if self._is_final[state]
        ]
        if not accepting_paths:
            return None
        weight, backpointer = max(accepting_paths, key=lambda path: path[0])
        outputs = []
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return weight, outputs[::-1]
