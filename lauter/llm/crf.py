"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lauter.llm.support.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
)


@dataclass(frozen=True)
class TokenSequences:
    """Token sequences delimited by `bounds`. Tokens of the same type share their features.

    Token i has the type `types[i]`, and feature `features[k]` belongs to type `feature_types[k]`.
    """

    bounds: np.ndarray
    types: np.ndarray
    features: np.ndarray
    feature_types: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with log-potentials `weights[label, feature]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        n_labels: int,
        n_features: int,
        epochs: int = 2,
    ) -> "Crf":
        """Maximize the conditional likelihood of the labels with AdaGrad, one batch per step."""
        crf = cls(
            np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
        )
        weight_accum, transition_accum = map(
            np.ones_like, (crf.weights, crf.transitions)
        )
        for sequences, labels in list(batches) * epochs:
            lattice = Lattice(
                crf.emissions(sequences), crf.transitions, sequences.bounds
            )
            observed = np.eye(n_labels)[labels]
            for label, residuals in enumerate((observed - lattice.marginals()).T):
                type_residuals = np.bincount(sequences.types, residuals)
                gradient = np.bincount(
                    sequences.features,
                    type_residuals[sequences.feature_types],
                    n_features,
                )
                _adagrad_update(
                    crf.weights[label], weight_accum[label], gradient, rate=0.05
                )
            prev_idx = lattice.followed
            gradient = (
                observed[prev_idx].T @ observed[prev_idx + 1]
                - lattice.expected_transitions()
            )
            _adagrad_update(crf.transitions, transition_accum, gradient, rate=1.0)
        return crf

    def emissions(self, sequences: TokenSequences) -> np.ndarray:
        """Return the log-potential of each label at each token."""
        features = sequences.features
        types = sequences.feature_types
        type_scores = [
            np.bincount(types, weights.take(features)) for weights in self.weights
        ]
        return np.stack(type_scores, axis=1).take(sequences.types, axis=0)

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the marginal probability of each label at each token, given its full sequence."""
        return Lattice(
            self.emissions(sequences), self.transitions, sequences.bounds
        ).marginals()


class Lattice:
    """The forward-backward algorithm, vectorized over a batch of sequences.

    Tokens are packed by time step, longest sequence first, so the sequences still active at a
    step form a contiguous slice and can be advanced with one matrix product.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
    ):
        lengths = np.diff(bounds)
        self.followed = concat_ranges(bounds[:-1], np.maximum(lengths - 1, 0))
        self._moves = np.exp(transitions)
        self._evidence = np.exp(
            emissions - np.maximum.reduce(emissions.T.copy())[:, None]
        )

        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_bounds = lengths_to_bounds(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        packed_idx = (
            step_bounds[concat_ranges(0, lengths)]
            + length_ranks[bounds_to_row_indices(bounds)]
        )
        forward = np.empty_like(self._evidence)
        forward[packed_idx] = self._evidence
        backward = forward.copy()

        # Both passes include the current token's emission potential and are rescaled at every step.
        ones = np.ones_like(self._moves)
        offsets = step_bounds.tolist()
        step_slices = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                offsets, offsets[1:], offsets[2:], strict=False
            )
        ]
        for prev_step, next_step in step_slices:
            messages = forward[prev_step]
            forward[next_step] *= messages.dot(self._moves) / messages.dot(ones)
        for prev_step, next_step in reversed(step_slices):
            messages = backward[next_step]
            backward[prev_step] *= messages.dot(self._moves.T) / messages.dot(ones)
        self._forward = forward.take(packed_idx, axis=0)
        self._backward = backward.take(packed_idx, axis=0)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        joint = self._forward * (self._backward / np.maximum(self._evidence, 1e-300))
        return joint / joint.dot(np.ones_like(self._moves))

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""
        forward = self._forward[self.followed]
        backward = self._backward[self.followed + 1]
        normalizers = (forward @ self._moves * backward).sum(axis=1, keepdims=True)
        return self._moves * ((forward / normalizers).T @ backward)


def _adagrad_update(
    params: np.ndarray, accum: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    gradient = gradient.astype(params.dtype)
    accum += gradient**2
    params += rate * gradient / np.sqrt(accum)
