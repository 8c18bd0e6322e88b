"""An n-gram model represented as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state is a context seen in training. Each arc consumes a word observed after that context and is weighted by
the n-gram's smoothed log-probability. Any other word follows the failure arc, incurring the backoff weight, and is
retried in the context one word shorter. The empty context has an arc for every word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

START, END = 0, 1

_EMPTY_CONTEXT = 0
_LANE_TOKENS = 32


class Ngrams(NamedTuple):
    """The n-grams of one order, sorted lexicographically. Unigrams cover the whole vocabulary, with IDs from 0."""

    context: (
        np.ndarray
    )  # index in the next lower order of the n-gram without its last word
    suffix: (
        np.ndarray
    )  # index in the next lower order of the n-gram without its first word
    word: np.ndarray  # ID of the last word
    count: np.ndarray  # training count, possibly zero
    followers: np.ndarray  # number of distinct words that follow the n-gram in training


@dataclass(frozen=True)
class BackoffAutomaton:
    """A deterministic automaton over word IDs in ``range(words)``. Weights are base-10 logarithms."""

    order: int
    words: int
    arc_key: np.ndarray  # state * words + word, sorted ascending
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and the words' log-probabilities."""
        states, weights = states.astype(np.int64), np.zeros(len(states))
        # Sort by state to improve the cache locality of table lookups.
        pending = np.argsort(states)
        while len(pending):
            current_states = states[pending]
            keys = current_states * self.words + words[pending]
            arc_indices = np.searchsorted(self.arc_key, keys).clip(
                max=len(self.arc_key) - 1
            )
            is_match = self.arc_key[arc_indices] == keys
            weights[pending] += np.where(
                is_match,
                self.arc_weight[arc_indices],
                self.failure_weight[current_states],
            )
            states[pending] = np.where(
                is_match,
                self.arc_target[arc_indices],
                self.failure_target[current_states],
            )
            pending = pending.compress(~is_match)
        return states, weights

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log-probability given its left context, for concatenated ``END``-terminated texts.

        A state depends only on the last ``order - 1`` tokens, so the stream is split into lanes that advance in
        lockstep, each after a warm-up of that length. The number of steps is therefore independent of text length.
        """
        warmup_length = self.order - 1
        padded = np.pad(
            tokens, (warmup_length, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _EMPTY_CONTEXT)
        weights = np.empty((warmup_length + _LANE_TOKENS, len(lane_starts)))
        for step in range(len(weights)):
            states, weights[step] = self.step(states, padded[lane_starts + step])
        return weights[warmup_length:].T.ravel()[: len(tokens)]


def compile_automaton(
    ngram_tables: Sequence[Ngrams],
    unigram_probs: np.ndarray,
    discounts: Sequence[float],
) -> BackoffAutomaton:
    """Build a backoff automaton using interpolated absolute discounting (Ney, Essen and Kneser, 1994).

    ``ngram_tables`` holds the n-grams from order 1 up, ``unigram_probs`` each word's probability, and ``discounts``
    the amount subtracted from each count from order 2 up. A context's backoff weight is the probability mass this frees.
    """
    vocab_size = len(unigram_probs)
    state_offsets = np.cumsum(
        [0, 1] + [len(ngrams.word) for ngrams in ngram_tables]
    )  # indexed by context length
    start_state = (
        state_offsets[1] + START
        if len(ngram_tables) > 1 and ngram_tables[0].count[START]
        else _EMPTY_CONTEXT
    )
    keys, weights, targets = [], [], []
    failure_weights = [np.zeros(1)]
    failure_targets = [np.zeros(1, np.int32)]
    probs = unigram_probs
    for n, ngrams in enumerate(ngram_tables, 1):
        if n > 1:
            contexts = ngram_tables[n - 2]
            discount = discounts[n - 2]
            context_counts = np.maximum(contexts.count, 1)
            backoff_weights = np.where(
                contexts.followers > 0,
                discount * contexts.followers / context_counts,
                1,
            )
            discounted_probs = (
                np.maximum(ngrams.count - discount, 0) / context_counts[ngrams.context]
            )
            probs = (
                discounted_probs
                + backoff_weights[ngrams.context] * probs[ngrams.suffix]
            )
            failure_weights.append(np.log10(backoff_weights))
            failure_targets.append(
                (state_offsets[n - 2] + contexts.suffix).astype(np.int32)
            )
        arcs = np.flatnonzero((ngrams.count > 0) | (n == 1))
        is_context = (ngrams.count[arcs] > 0) & (n < len(ngram_tables))
        target_states = np.where(
            is_context,
            state_offsets[n] + arcs,
            state_offsets[n - 1] + ngrams.suffix[arcs],
        )
        keys.append(
            (state_offsets[n - 1] + ngrams.context[arcs]) * vocab_size
            + ngrams.word[arcs]
        )
        weights.append(np.log10(probs[arcs]))
        targets.append(
            np.where(ngrams.word[arcs] == END, start_state, target_states).astype(
                np.int32
            )
        )
    transition_tables = map(
        np.concatenate, (keys, weights, targets, failure_weights, failure_targets)
    )
    return BackoffAutomaton(len(ngram_tables), vocab_size, *transition_tables)
