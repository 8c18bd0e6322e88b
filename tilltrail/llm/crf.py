"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences.

Tokens from all sequences are concatenated. ``features`` has one row per feature template, holding the feature id of
each token.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tilltrail.llm.arrays import iter_lockstep, lengths_to_offsets

_LEARNING_RATE = 0.5
_REGULARIZATION = 0.05
_RMSPROP_DECAY = 0.8


@dataclass(frozen=True)
class Crf:
    """CRF weights for emissions (feature by label), label transitions and start labels."""

    emission: np.ndarray
    transition: np.ndarray
    opening: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on the highest-scoring path through its sequence, using Viterbi decoding."""
        steps = list(iter_lockstep(lengths_to_offsets(lengths)[:-1], lengths))
        emission_scores = self._token_scores(features)
        path_scores: list[np.ndarray] = (
            []
        )  # One array per step, indexed by label and sequence
        for tokens in steps:
            if path_scores:
                incoming_scores = (
                    path_scores[-1][:, None, : len(tokens)]
                    + self.transition[:, :, None]
                ).max(axis=0)
            else:
                incoming_scores = self.opening[:, None]
            path_scores.append(
                np.add(incoming_scores, emission_scores[tokens].T, order="C")
            )

        labels = np.zeros(features.shape[1], np.int64)
        next_labels = np.zeros(0, np.int64)
        for tokens, step_scores in zip(reversed(steps), reversed(path_scores)):
            step_scores[:, : len(next_labels)] += self.transition[:, next_labels]
            labels[tokens] = next_labels = step_scores.argmax(axis=0)
        return labels

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token label probabilities and expected transition counts, using the forward-backward algorithm."""
        steps = list(iter_lockstep(lengths_to_offsets(lengths)[:-1], lengths))
        exp_emit = np.exp(self._token_scores(features), dtype=float)
        exp_trans = np.exp(self.transition, dtype=float)
        forward = np.empty_like(exp_emit)
        backward = np.ones_like(exp_emit)
        forward[steps[0]] = _normalize_rows(exp_emit[steps[0]] * np.exp(self.opening))
        for prev_tokens, tokens in pairwise(steps):
            forward[tokens] = _normalize_rows(
                forward[prev_tokens[: len(tokens)]] @ exp_trans * exp_emit[tokens]
            )
        transition_counts = np.zeros_like(exp_trans)
        for tokens, prev_tokens in pairwise(reversed(steps)):
            prev_tokens = prev_tokens[: len(tokens)]
            weighted_backward = exp_emit[tokens] * backward[tokens]
            unscaled_backward = weighted_backward @ exp_trans.T
            scale = (forward[prev_tokens] * unscaled_backward).sum(
                axis=1, keepdims=True
            )
            transition_counts += (
                (forward[prev_tokens] / scale).T @ weighted_backward * exp_trans
            )
            backward[prev_tokens] = unscaled_backward / scale
        return forward * backward, transition_counts

    def _token_scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emission.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.emission.take(feature_ids, axis=0)
        return scores


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    num_features: int,
    transition_mask: np.ndarray,
    start_mask: np.ndarray,
    epochs: int = 60,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood with RMSProp. Training is deterministic.

    ``transition_mask[a, b]`` allows label ``b`` after ``a``, and ``start_mask[a]`` allows ``a`` to start a sequence.
    """
    size = len(start_mask)
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    non_starts = np.setdiff1d(np.arange(len(labels)), starts)
    observed = np.bincount(
        labels[non_starts - 1] * size + labels[non_starts], minlength=size**2
    ).reshape(size, size)
    model = Crf(
        np.zeros((num_features, size), np.float32),
        *(
            np.where(allowed, 0, -np.inf).astype(np.float32)
            for allowed in (transition_mask, start_mask)
        ),
    )
    params = (model.emission, model.transition, model.opening)
    squared_grad_sums = [np.ones(param.shape) for param in params]
    flat_indices = (features[:, :, None] * size + np.arange(size)).reshape(
        len(features), -1
    )
    for _ in range(epochs if len(labels) else 0):
        residuals, expected = model.marginals(features, lengths)
        residuals[np.arange(len(labels)), labels] -= 1
        emission_grad = sum(
            np.bincount(indices, residuals.ravel(), model.emission.size)
            for indices in flat_indices
        )
        gradients = (
            emission_grad.reshape(-1, size),
            expected - observed,
            residuals[starts].sum(axis=0),
        )
        for param, squared_grad_sum, gradient in zip(
            params, squared_grad_sums, gradients
        ):
            gradient = gradient + _REGULARIZATION * np.nan_to_num(param, neginf=0)
            squared_grad_sum *= _RMSPROP_DECAY
            squared_grad_sum += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum + 1e-3)
    return model


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
