"""A hidden Markov model with scaled forward-backward recursions vectorised across sequences.

Long sequences are split into windows that are processed in the same batch. Each window is first reduced to a
transfer matrix from its first state to the state after its last symbol. These matrices propagate the forward
and backward vectors across window boundaries, so the window size does not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pricemend.llm.batches import lengths_to_offsets, concat_ranges
from pricemend.llm.words import segment_sums

# States initialised with a high self-transition probability learn a text's language or topic in very few
# iterations. Half of the states are instead initialised as mostly alternating pairs, so they can learn word order.
_INITIAL_SWITCHING = 0.01
_INITIAL_ALTERNATION = 0.8
_INITIAL_SPREAD = 0.7
# Interpolation weight of the unigram distribution in each state's emissions, which prevents zero probabilities.
_BACKOFF = 0.02

WINDOW = 512


@dataclass(frozen=True)
class TimeMajorBatch:
    """Sequences in time-major layout: step ``t`` is ``symbols[steps[t]:steps[t + 1]]``, longest sequence first.

    ``origins`` holds each symbol's index in the input, and ``order`` holds the sequence indices within a step.
    """

    symbols: np.ndarray
    steps: list[int]
    origins: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, bounds: np.ndarray) -> TimeMajorBatch:
        """Build a time-major batch from the non-empty sequences ``symbols[bounds[i]:bounds[i + 1]]``."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        origins = bounds[order][concat_ranges(0, n_active)] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        return cls(
            symbols[origins].astype(np.intp),
            lengths_to_offsets(n_active).tolist(),
            origins,
            order,
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities for each state ``i``: ``initial[i]``, ``transitions[i, j]`` and ``emissions[symbol, i]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls, unigram_probs: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model whose emissions are random perturbations of ``unigram_probs``."""
        noise = np.random.default_rng(seed).lognormal(
            0, _INITIAL_SPREAD, (len(unigram_probs), n_states)
        )
        emissions = unigram_probs[:, None] * noise
        base = np.eye(n_states)
        paired = np.arange(n_states // 4 * 2)
        base[paired, paired], base[paired, paired ^ 1] = (
            1 - _INITIAL_ALTERNATION,
            _INITIAL_ALTERNATION,
        )
        transitions = (1 - _INITIAL_SWITCHING) * base + _INITIAL_SWITCHING / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def estimate(
        cls, counts: np.ndarray, unigram_probs: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a smoothed maximum-likelihood model from summed ``expected_counts`` (the M-step)."""
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + counts.shape[1]]
        )
        emission_counts = emission_counts + unigram_probs[:, None]
        return cls(
            (initial_counts[0] + 1) / (initial_counts + 1).sum(),
            (transition_counts + 1)
            / (transition_counts + 1).sum(axis=1, keepdims=True),
            (1 - _BACKOFF) * emission_counts / emission_counts.sum(axis=0)
            + _BACKOFF * unigram_probs[:, None],
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the counts: an initial-state row, a transition row per state and an emission row per symbol."""
        n_symbols, n_states = self.emissions.shape
        return 1 + n_states + n_symbols, n_states

    def log10_likelihoods(
        self, symbols: np.ndarray, bounds: np.ndarray, window_size: int = WINDOW
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        batch, _, priors, _ = self._in_windows(symbols, bounds, window_size)
        scales = np.empty(len(symbols))
        scales[batch.origins] = self._forward(batch, priors)
        return segment_sums(np.log10(scales), bounds)

    def expected_counts(
        self, symbols: np.ndarray, bounds: np.ndarray, window_size: int = WINDOW
    ) -> tuple[np.ndarray, float]:
        """Compute Baum-Welch expected counts and total log10 likelihood of the full sequences in single precision."""
        model = HiddenMarkovModel(
            *(param.astype(np.float32) for param in vars(self).values())
        )
        batch, is_first, priors, end_betas = model._in_windows(
            symbols, bounds, window_size
        )
        posteriors = np.empty((len(symbols), len(self.initial)), np.float32)
        scales = model._forward(batch, priors, posteriors)

        # Only full-length windows can have a successor, so all non-final windows end at the last step.
        non_final = np.flatnonzero(end_betas.any(axis=1))
        beta = np.ones_like(end_betas)
        boundary_alpha = posteriors[batch.steps[-2] + non_final]
        boundary_beta = end_betas[non_final]
        boundary_beta /= (boundary_alpha @ model.transitions * boundary_beta).sum(
            axis=1, keepdims=True
        )
        beta[non_final] = boundary_beta @ model.transitions.T
        transition_weights = (boundary_alpha.T @ boundary_beta).astype(np.float64)
        weighted_beta = boundary_beta[:0]

        posteriors_by_state = np.empty(posteriors.shape[::-1], np.float32)
        for end, start in pairwise(reversed(batch.steps)):
            state_probs = posteriors[start:end]
            n_continuing = len(weighted_beta)
            transition_weights += state_probs[:n_continuing].T @ weighted_beta
            np.matmul(weighted_beta, model.transitions.T, out=beta[:n_continuing])
            state_probs *= beta[: end - start]
            posteriors_by_state[:, start:end] = state_probs.T
            weighted_beta = model.emissions.take(batch.symbols[start:end], axis=0)
            weighted_beta /= scales[start:end, None]
            weighted_beta *= beta[: end - start]

        initial_counts = posteriors[: batch.steps[1]][is_first].sum(
            axis=0, dtype=np.float64
        )
        emission_counts = [
            np.bincount(batch.symbols, weights, len(self.emissions))
            for weights in posteriors_by_state
        ]
        counts = np.vstack(
            [
                initial_counts,
                transition_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )
        return counts, float(np.log10(scales).sum(dtype=np.float64))

    def _in_windows(
        self, symbols: np.ndarray, bounds: np.ndarray, window_size: int
    ) -> tuple[TimeMajorBatch, np.ndarray, np.ndarray, np.ndarray]:
        """Split sequences into windows and compute each window's boundary vectors.

        Returns a time-major batch of windows and three arrays in batch order: whether each window starts its
        sequence, the distribution of its first state given all preceding symbols, and its backward vector.
        The backward vector is proportional to the probability of all subsequent symbols given the next state,
        and is 0 for the last window of a sequence.
        """
        n_windows = -(-np.diff(bounds) // window_size)
        window_idx = concat_ranges(0, n_windows)
        offsets = lengths_to_offsets(n_windows)
        window_bounds = np.append(
            np.repeat(bounds[:-1], n_windows) + window_size * window_idx, len(symbols)
        )
        is_split = np.repeat(n_windows > 1, n_windows)
        lengths = np.diff(window_bounds)
        transfer = np.zeros(
            (len(window_idx), *self.transitions.shape), self.transitions.dtype
        )
        if is_split.any():
            transfer[is_split] = self._across(
                TimeMajorBatch.of(
                    symbols[np.repeat(is_split, lengths)],
                    lengths_to_offsets(lengths[is_split]),
                )
            )

        priors = np.tile(self.initial, (len(window_idx), 1))
        end_betas = np.ones_like(priors)
        for i in range(1, n_windows.max()):
            fwd_idx = offsets[:-1][n_windows > i] + i
            bwd_idx = offsets[1:][n_windows > i] - 1 - i
            priors[fwd_idx] = _normalize_rows(
                np.einsum("ni,nij->nj", priors[fwd_idx - 1], transfer[fwd_idx - 1])
            )
            end_betas[bwd_idx] = _normalize_rows(
                np.einsum("nij,nj->ni", transfer[bwd_idx + 1], end_betas[bwd_idx + 1])
            )
        end_betas[offsets[1:] - 1] = 0
        batch = TimeMajorBatch.of(symbols, window_bounds)
        return (
            batch,
            window_idx[batch.order] == 0,
            priors[batch.order],
            end_betas[batch.order],
        )

    def _across(self, batch: TimeMajorBatch) -> np.ndarray:
        """Compute each window's transfer matrix, proportional to P(symbols, next state | first state)."""
        n_states = len(self.initial)
        ones = np.ones_like(self.initial)
        path_probs = np.repeat(np.diag(ones)[:, None], len(batch.order), axis=1)
        transfer = np.empty_like(path_probs)
        for start, end in pairwise([*batch.steps, batch.steps[-1]]):
            transfer[:, batch.order[end - start : path_probs.shape[1]]] = path_probs[
                :, end - start :
            ]
            path_probs = path_probs[:, : end - start]
            emissions = self.emissions.take(batch.symbols[start:end], axis=0)
            emissions /= (path_probs.sum(axis=0) @ ones)[:, None]
            path_probs = np.dot(
                (path_probs * emissions).reshape(-1, n_states), self.transitions
            ).reshape(path_probs.shape)
        return transfer.transpose(1, 0, 2)

    def _forward(
        self,
        batch: TimeMajorBatch,
        priors: np.ndarray,
        alpha_out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return P(symbol | preceding symbols), writing filtered state probabilities to ``alpha_out`` if given."""
        scales = np.empty(len(batch.symbols), self.emissions.dtype)
        ones = np.ones_like(self.initial)
        for start, end in pairwise(batch.steps):
            alpha = self.emissions.take(batch.symbols[start:end], axis=0)
            alpha *= priors[: end - start]
            alpha /= np.dot(alpha, ones, out=scales[start:end])[:, None]
            if alpha_out is not None:
                alpha_out[start:end] = alpha
            priors = np.dot(alpha, self.transitions)
        return scales


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
