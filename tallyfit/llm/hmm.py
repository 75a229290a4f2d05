"""Forward-backward recursions for a hidden Markov model, vectorised across symbol sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

INITIAL_SELF_TRANSITION_PROB = 0.9
# Longer sequences would finish unbatched, one step at a time, so they are split into chunks and processed in batches.
MAX_STEPS = 2**15
CHUNK_SYMBOLS = 256
STRETCHES_AT_ONCE = 512


class HiddenMarkovModel(NamedTuple):
    """``start[s]``, ``transition[s, next]`` and ``emission[s, symbol]``, as probabilities or as expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, n_states: int, symbol_probs: np.ndarray, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise with noisy ``symbol_probs`` emissions and sticky transitions so that states specialise quickly."""
        uniform = np.full(n_states, 1 / n_states)
        noise = np.random.default_rng(seed).lognormal(
            size=(n_states, len(symbol_probs))
        )
        transition = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) * uniform
        )
        return cls(uniform, transition, _normalize(noise * symbol_probs))

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(param.size for param in self)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each ``symbols[offsets[i]:offsets[i + 1]]``, marginalised over state paths."""
        lengths = np.diff(offsets)
        order, steps = _batch_by_timestep(
            symbols, offsets[:-1], np.where(lengths > MAX_STEPS, 0, lengths)
        )
        log_probs = np.zeros(len(order))
        for _, _, _, scale in self._forward(steps):
            log_probs[: len(scale)] += np.log10(scale)
        log_probs = log_probs[np.argsort(order)]
        for i in np.flatnonzero(lengths > MAX_STEPS):
            log_probs[i] = self._chained_log10_likelihood(
                symbols[offsets[i] : offsets[i + 1]]
            )
        return log_probs

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Baum-Welch counts of non-empty sequences as a flat array that can be summed across batches."""
        n_states, n_symbols = self.emission.shape
        steps = list(
            self._forward(
                _batch_by_timestep(symbols, offsets[:-1], np.diff(offsets))[1]
            )
        )
        transition_weights = np.zeros((n_states, n_states))
        correction = np.zeros((n_states, 0), self.emission.dtype)
        for _, predicted, belief, _ in reversed(steps):
            active_belief = belief[:, : correction.shape[1]]
            transition_weights += active_belief @ correction.T
            active_belief *= self.transition @ correction
            correction = belief / predicted
        observations, _, beliefs, _ = zip(*steps)
        observations = np.concatenate(observations)
        emission_counts = [
            np.bincount(observations, posterior, n_symbols)
            for posterior in np.concatenate(beliefs, axis=1)
        ]
        return np.concatenate(
            [
                beliefs[0].sum(axis=1),
                (transition_weights * self.transition).ravel(),
                *emission_counts,
            ]
        )

    def reestimated(
        self, counts: np.ndarray, emission_prior: np.ndarray
    ) -> "HiddenMarkovModel":
        """Re-estimate the model from summed ``expected_counts`` (M-step). Pseudo-counts prevent zero probabilities."""
        start, transition, emission = np.split(
            counts, np.cumsum([self.start.size, self.transition.size])
        )
        return HiddenMarkovModel(
            _normalize(start + 1),
            _normalize(transition.reshape(self.transition.shape) + 1),
            _normalize(emission.reshape(self.emission.shape) + emission_prior),
        )

    def _forward(self, steps: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's symbols, predicted and filtered state distributions, and symbol probabilities.

        Each distribution is normalised to sum to 1, which prevents underflow at any sequence length.
        """
        predicted = self.start[:, None]
        for symbols in steps:
            predicted = predicted[:, : len(symbols)]
            belief = self.emission.take(symbols, axis=1)
            belief *= predicted
            scale = belief.sum(axis=0)
            belief /= scale
            yield symbols, predicted, belief, scale
            predicted = self.transition.T @ belief

    def _chained_log10_likelihood(self, sequence: np.ndarray) -> float:
        """Score a long sequence in chunks. The recursion is linear in the state distribution, so each is one matrix."""
        full_chunks, remainder = np.split(
            sequence, [len(sequence) - len(sequence) % CHUNK_SYMBOLS]
        )
        full_chunks = full_chunks.reshape(-1, CHUNK_SYMBOLS)
        log_prob, predicted = 0.0, self.start
        for batch in [
            *np.split(
                full_chunks,
                range(STRETCHES_AT_ONCE, len(full_chunks), STRETCHES_AT_ONCE),
            ),
            remainder[None],
        ]:
            matrices = np.tile(np.eye(len(predicted)), (len(batch), 1, 1))
            for symbols in batch.T:
                matrices *= self.emission.T[symbols, None]
                scale = matrices.sum(axis=(1, 2), keepdims=True)
                matrices = np.tensordot(matrices / scale, self.transition, 1)
                log_prob += np.log10(scale).sum()
            for matrix in matrices:
                state_weights = predicted @ matrix
                log_prob = log_prob + np.log10(state_weights.sum())
                predicted = _normalize(state_weights)
        return log_prob


def _batch_by_timestep(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the sequence indices by descending length, and the symbols of the active sequences at each timestep."""
    order = np.argsort(-lengths, kind="stable")
    starts, n_active = starts[order], np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    )
    return order, (
        symbols[starts[:n] + timestep].astype(np.intp)
        for timestep, n in enumerate(n_active)
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
