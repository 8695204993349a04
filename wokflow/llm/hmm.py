"""The forward-backward algorithm for hidden Markov models, vectorized across sequences (Rabiner, 1989)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wokflow.llm.batches import sizes_to_offsets, positions_within_runs


class Sequences(NamedTuple):
    """Symbol sequences packed in time-major order, longest first. Step `t` spans the next `widths[t]` symbols."""

    symbols: np.ndarray
    widths: np.ndarray

    @classmethod
    def interleave(
        cls, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple["Sequences", np.ndarray]:
        """Pack concatenated, non-empty sequences. Also return each sequence's index in the packed order."""
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        packed = np.empty_like(symbols)
        packed[
            sizes_to_offsets(widths)[positions_within_runs(lengths)]
            + np.repeat(ranks, lengths)
        ] = symbols
        return cls(packed, widths), ranks


class ExpectedCounts(NamedTuple):
    """Expected counts of initial states, state transitions and per-state symbol emissions."""

    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class Hmm(NamedTuple):
    """A hidden Markov model. `emissions[state, symbol]` may be scaled per symbol; likelihoods scale accordingly."""

    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def _forward(
        self, sequences: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's predicted and filtered state distributions and symbol likelihood, one column per sequence."""
        predicted, offset = self.starts[:, None], 0
        for width in sequences.widths.tolist():
            predicted = predicted[:, :width]
            filtered = self.emissions.take(
                sequences.symbols[offset : offset + width], axis=1
            )
            filtered *= predicted
            scale = filtered.sum(axis=0)
            filtered /= scale
            yield predicted, filtered, scale
            predicted = self.transitions.T @ filtered
            offset = offset + width

    def log10_likelihoods(self, sequences: Sequences) -> np.ndarray:
        """Return each sequence's exact log10 likelihood. Rescaling at every step prevents underflow at any length."""
        totals = np.zeros(sequences.widths[0])
        for _, _, scale in self._forward(sequences):
            totals[: len(scale)] += np.log10(scale)
        return totals

    def expected_counts(self, sequences: Sequences) -> ExpectedCounts:
        """Run the Baum-Welch E-step, smoothing the filtered state distributions in a backward pass."""
        predicted, posteriors, _ = zip(*self._forward(sequences))
        pair_weights = np.zeros(self.transitions.shape)
        for step in range(len(posteriors) - 1, 0, -1):
            smoothing_ratio = posteriors[step] / predicted[step]
            prev_posterior = posteriors[step - 1][:, : smoothing_ratio.shape[1]]
            pair_weights += prev_posterior @ smoothing_ratio.T
            prev_posterior *= self.transitions @ smoothing_ratio
        symbols = sequences.symbols.astype(np.intp)
        n_symbols = self.emissions.shape[1]
        emissions = [
            np.bincount(symbols, weights, n_symbols)
            for weights in np.concatenate(posteriors, axis=1)
        ]
        return ExpectedCounts(
            posteriors[0].sum(axis=1),
            pair_weights * self.transitions,
            np.array(emissions),
        )
