"""Deterministic weighted finite-state transducers that emit one symbol per input symbol. Weights are multiplicative."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np

from tilltrail.llm.arrays import iter_lockstep, lengths_to_offsets

Arc = tuple[Hashable, int, float]  # (next state, output symbol, weight)


@dataclass(frozen=True)
class Transducer:
    """Transition tables indexed by state and input symbol. State 0 is the initial state."""

    target: np.ndarray
    output: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_rule(
        cls,
        start: Hashable,
        transition: Callable[[Hashable, int], Arc],
        num_symbols: int,
    ) -> "Transducer":
        """Build a transducer by evaluating ``transition(state, symbol)`` for every state reachable from ``start``."""
        states, state_ids, rows = [start], {start: 0}, []
        while len(rows) < len(states):
            arcs = [
                transition(states[len(rows)], symbol) for symbol in range(num_symbols)
            ]
            for state, _, _ in arcs:
                if state_ids.setdefault(state, len(states)) == len(states):
                    states.append(state)
            rows.append(
                [
                    (state_ids[state], output_symbol, weight)
                    for state, output_symbol, weight in arcs
                ]
            )
        target, output, weight = np.moveaxis(np.array(rows, float), 2, 0)
        return cls(target.astype(np.int64), output.astype(np.int64), weight)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first = states[0], symbol
            second = states[1], self.output[first]
            targets = self.target[first], other.target[second]
            return (
                targets,
                other.output[second],
                self.weight[first] * other.weight[second],
            )

        return Transducer.from_rule((0, 0), transition, self.target.shape[1])

    def run(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process concatenated sequences and return the output symbol and arc weight for each input symbol."""
        outputs = np.zeros(len(symbols), np.int64)
        weights = np.zeros(len(symbols))
        states = np.zeros(len(lengths), np.int64)
        for positions in iter_lockstep(lengths_to_offsets(lengths)[:-1], lengths):
            arcs = states[: len(positions)], symbols[positions]
            states, outputs[positions], weights[positions] = (
                self.target[arcs],
                self.output[arcs],
                self.weight[arcs],
            )
        return outputs, weights
