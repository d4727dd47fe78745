"""Deterministic weighted finite-state transducers and their composition (Mohri 1997).

Symbols are small non-negative integers. Every arc reads one symbol and writes one, and weights multiply along a path.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Arc(NamedTuple):
    """A transition. None is a wildcard for ``source`` and ``reads``; for ``target`` and ``writes`` it is a no-op."""

    source: str | None
    reads: Collection[int] | None
    target: str | None
    writes: int | None = None
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """Transition, output and weight tables indexed by state and input symbol. State 0 is the initial state."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_arcs(cls, n_symbols: int, start: str, arcs: Sequence[Arc]) -> Transducer:
        """Build a transducer that takes the first matching arc. Unmatched symbols pass through unchanged."""
        states = list(
            dict.fromkeys([start, *(arc.target for arc in arcs if arc.target)])
        )

        def resolve_transition(state: str, symbol: int) -> tuple[int, int, float]:
            matching_arcs = (
                arc
                for arc in arcs
                if arc.source in (None, state) and symbol in (arc.reads or [symbol])
            )
            arc = next(matching_arcs, Arc(None, None, None))
            return (
                states.index(arc.target or state),
                symbol if arc.writes is None else arc.writes,
                arc.weight,
            )

        table = np.array(
            [
                [resolve_transition(state, symbol) for symbol in range(n_symbols)]
                for state in states
            ]
        )
        return cls(table[..., 0].astype(int), table[..., 1].astype(int), table[..., 2])

    def compose(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which reads this transducer's output. The new states are the reachable state pairs."""
        state_ids = {(0, 0): 0}
        state_pairs = [(0, 0)]
        rows = []
        for state, other_state in state_pairs:
            outputs = self.outputs[state]
            next_pairs = list(
                zip(
                    self.targets[state].tolist(),
                    other.targets[other_state, outputs].tolist(),
                )
            )
            for pair in next_pairs:
                if state_ids.setdefault(pair, len(state_pairs)) == len(state_pairs):
                    state_pairs.append(pair)
            weights = self.weights[state] * other.weights[other_state, outputs]
            rows.append(
                (
                    [state_ids[pair] for pair in next_pairs],
                    other.outputs[other_state, outputs],
                    weights,
                )
            )
        return Transducer(*map(np.array, zip(*rows)))

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on ``symbols`` and return the output symbol and weight of each arc taken."""
        targets = self.targets.tolist()
        path = itertools.accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        states = np.fromiter(path, int, len(symbols))
        return self.outputs[states, symbols], self.weights[states, symbols]
