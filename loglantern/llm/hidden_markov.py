"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorized across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_INITIAL_SELF_TRANSITION_PROB = 0.95


def _iter_timestep_indices(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the symbol indices of the active sequences at each timestep; sequences must be sorted longest first."""
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return (starts[:count] + step for step, count in enumerate(active_counts.tolist()))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=-1, keepdims=True)


class Chain(NamedTuple):
    """A hidden Markov model, defined by its initial state, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, num_states: int, symbol_probs: np.ndarray, seed: int) -> "Chain":
        """Initialize a model with high self-transition probabilities and emissions randomly perturbed from `symbol_probs`."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(num_states, len(symbol_probs))
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            _normalize_rows(noise * symbol_probs),
        )

    def size(self) -> int:
        """Return the number of parameters, which equals the length of the `expected_counts` vector."""
        return sum(probs.size for probs in self)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each of the concatenated sequences, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        log_likelihoods = np.zeros(len(order))
        for _, _, _, scale in self._forward(
            symbols, offsets[order], np.diff(offsets)[order]
        ):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected initial state, transition and emission counts as one flat vector (Baum-Welch E-step)."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        steps = list(self._forward(symbols, offsets[order], np.diff(offsets)[order]))
        transition_weights = np.zeros(self.transitions.shape)
        weighted_beta = self.transitions[:, :0]
        for _, state_probs, emission_probs, scale in reversed(steps):
            continuing = slice(weighted_beta.shape[1])
            transition_weights += state_probs[:, continuing] @ weighted_beta.T
            beta = self.transitions @ weighted_beta
            state_probs[:, continuing] *= beta
            weighted_beta = emission_probs / scale
            weighted_beta[:, continuing] *= beta
        observations = np.concatenate([step[0] for step in steps], dtype=np.intp)
        posteriors = np.concatenate([step[1] for step in steps], axis=1)
        emission_counts = [
            np.bincount(observations, weights, self.emissions.shape[1])
            for weights in posteriors
        ]
        return np.concatenate(
            [
                steps[0][1].sum(axis=1),
                (transition_weights * self.transitions).ravel(),
                *emission_counts,
            ]
        )

    def refitted(self, counts: np.ndarray, emission_prior: np.ndarray) -> "Chain":
        """Return a model re-estimated from summed `expected_counts` (M-step), smoothed to avoid zero probabilities."""
        num_states = len(self.start)
        start_counts, transition_counts, emission_counts = np.split(
            counts, [num_states, num_states + num_states * num_states]
        )
        return Chain(
            _normalize_rows(start_counts + 1),
            _normalize_rows(transition_counts.reshape(num_states, -1) + 1 / num_states),
            _normalize_rows(emission_counts.reshape(num_states, -1) + emission_prior),
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each timestep's observations, filtered state probabilities, emission probabilities and scaling factors."""
        predicted_probs = self.start[:, None]
        transposed_transitions = self.transitions.T.copy()
        for indices in _iter_timestep_indices(starts, lengths):
            observations = symbols[indices]
            emission_probs = self.emissions.take(observations, axis=1)
            state_probs = predicted_probs[:, : len(indices)] * emission_probs
            scale = state_probs.sum(axis=0)
            state_probs /= scale
            predicted_probs = transposed_transitions @ state_probs
            yield observations, state_probs, emission_probs, scale
