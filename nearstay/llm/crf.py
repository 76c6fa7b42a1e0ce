"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) sequence tagging.

Every token has one active feature per template. Each sequence is implicitly padded with an OUTSIDE
token at both ends, and the OUTSIDE -> INSIDE transition is forbidden.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class Crf:
    """A CRF with feature weights for BEGIN and INSIDE (relative to OUTSIDE) and tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        size: int,
        epochs: int = 60,
        l2: float = 0.3,
    ) -> "Crf":
        """Fit short tagged sequences by L2-regularized maximum likelihood with Adam. Feature IDs must be < `size`."""
        params, moment1, moment2 = np.zeros((3, 2 * size + 9))
        offsets = np.unique(offsets)
        transition_ids = 3 * np.insert(tags, offsets[:-1], OUTSIDE) + np.insert(
            tags, offsets[1:], OUTSIDE
        )
        observed_counts = np.bincount(transition_ids, minlength=9)
        for epoch in range(1, epochs + 1):
            marginals, expected_counts = cls._of(params)._marginals(features, offsets)
            errors = (
                np.tile(marginals[:, tag] - (tags == tag), len(features))
                for tag in (BEGIN, INSIDE)
            )
            weight_gradients = [
                np.bincount(features.ravel(), error, size) for error in errors
            ]
            gradient = (
                np.concatenate(
                    [*weight_gradients, expected_counts.ravel() - observed_counts]
                )
                + l2 * params
            )
            moment1 = 0.8 * moment1 + 0.2 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            learning_rate = 0.3 * (1 - epoch / (epochs + 1))
            params -= (
                learning_rate
                * moment1
                / (1 - 0.8**epoch)
                / (np.sqrt(moment2 / (1 - 0.9**epoch)) + 1e-8)
            )
        return cls._of(params)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for sequences of any length using the Viterbi algorithm.

        A token is OUTSIDE on every optimal path if no transition gain can compensate for the emission
        score of another tag. This prunes nearly all tokens, and the remaining spans are decoded as a batch.
        """
        emissions = self._scores(features)
        trans = self.transitions
        gains = (
            trans[:, 1:, None]
            + trans[None, 1:]
            - (trans[:, :1, None] + trans[None, :1])
        )
        candidates = np.flatnonzero(
            np.maximum(*(emissions + gains.max(axis=(0, 2))[:, None])) > 0
        )
        emissions = np.insert(emissions[:, candidates], OUTSIDE, 0, axis=0).T
        span_starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        )
        steps = list(_steps(np.append(span_starts, len(candidates))))
        best_scores = emissions + trans[OUTSIDE]
        backpointers = np.zeros(emissions.shape, np.int8)
        for idx in steps:
            path_scores = best_scores[idx - 1, :, None] + trans
            best_scores[idx], backpointers[idx] = emissions[idx] + path_scores.max(
                axis=1
            ), path_scores.argmax(axis=1)
        best_tags = (best_scores + trans[:, OUTSIDE]).argmax(axis=1)
        for idx in reversed(steps):
            best_tags[idx - 1] = backpointers[idx, best_tags[idx]]
        tags = np.full(features.shape[1], OUTSIDE, np.int8)
        tags[candidates] = best_tags
        return tags

    @classmethod
    def _of(cls, params: np.ndarray) -> "Crf":
        transitions = params[-9:].reshape(3, 3).copy()
        transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
        return cls(params[:-9].reshape(2, -1).astype(np.float32), transitions)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(template, axis=1) for template in features)

    def _marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        potentials = np.exp(
            np.insert(self._scores(features), OUTSIDE, 0, axis=0).T,
            dtype=float,
            order="C",
        )
        exp_trans = np.exp(self.transitions)
        steps = list(_steps(offsets))
        forward = np.tile(np.eye(3)[OUTSIDE], (len(potentials), 1))
        backward = potentials * exp_trans[:, OUTSIDE]
        for idx in steps:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ exp_trans * potentials[idx - 1]
            )
        for idx in reversed(steps):
            backward[idx - 1] = _normalize_rows(
                backward[idx] @ exp_trans.T * potentials[idx - 1]
            )
        joint = forward @ exp_trans * backward
        expected_counts = (
            forward.T @ (backward / joint.sum(axis=1, keepdims=True)) * exp_trans
        )
        marginals = _normalize_rows(joint)
        expected_counts[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
        return marginals, expected_counts


def _steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices at each time step across all sequences, starting from the second token."""
    idx, ends = offsets[:-1] + 1, offsets[1:]
    while (active := idx < ends).any():
        idx, ends = idx[active], ends[active]
        yield idx
        idx = idx + 1


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
