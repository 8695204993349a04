"""SetSketch (Ertl, 2021): one byte per register, mergeable like HyperLogLog and locality-sensitive like MinHash.

Each set element generates points with exponential inter-arrival times and assigns them to random registers. A
register stores its minimum arrival time, quantized to an integer power of `BASE`. The sketch of a union is the
register-wise maximum, and the probability that a register matches is at least the two sets' Jaccard similarity.
"""

import math

import numpy as np

from wokflow.llm.batches import GOLDEN_RATIO_64, mix64

# Chosen so that a one-byte register covers the arrival times for set cardinalities from one to a billion.
BASE = 1.125
_RATE = 20.0

_SEARCH_STEPS = 16


def _generate_points(
    elements: np.ndarray, first: int, count: int, n_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return inter-arrival times and registers for `count` points per element from index `first`, one row per point."""
    draws = mix64(
        elements
        + GOLDEN_RATIO_64
        * np.arange(first + 1, first + count + 1, dtype=np.uint64)[:, None]
    )
    uniform = ((draws >> np.uint64(16)).view(np.int64) + 0.5) * 2.0**-48
    return (
        -np.log(uniform),
        ((draws & np.uint64(0xFFFF)).view(np.int64) * n_registers) >> 16,
    )


def build_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set. `elements` holds the concatenated 64-bit hashes of all sets."""
    min_times = np.full((len(sizes), n_registers), np.inf)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    last_times = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        count = 1 + n_drawn // 2
        times, registers = _generate_points(elements, n_drawn, count, n_registers)
        times[0] += last_times
        np.cumsum(times, axis=0, out=times)
        np.minimum.at(
            min_times.ravel(),
            (registers + set_idx * n_registers).ravel(),
            times.ravel(),
        )
        # Prune elements whose latest arrival time is past every register of their set, as they cannot lower any.
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_times = times[-1][active]
        n_drawn = n_drawn + count
    levels = 1 - np.log(min_times / (_RATE * n_registers)) / math.log(BASE)
    return np.clip(levels, 0, 255).astype(np.uint8)


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood function for the Jaccard similarity of pairs of non-empty sets, given their sketches and sizes."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self._above = (first > second).sum(axis=1)
        self._below = (first < second).sum(axis=1)
        self._equal = first.shape[1] - self._above - self._below
        self._share = first_size / (first_size + second_size)
        self._greatest = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            exclusive_share = np.maximum(share - other_share * similarity, 1e-12)
            return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / math.log(BASE)

        p_above = prob_greater(self._share, 1 - self._share)
        p_below = prob_greater(1 - self._share, self._share)
        p_equal = np.maximum(1 - p_above - p_below, 1e-12)
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + self._equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity by bisecting on the slope of the concave log-likelihood."""
        low = np.zeros_like(self._greatest)
        high = self._greatest
        for _ in range(_SEARCH_STEPS):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid + 1e-7) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float, z_score: float) -> np.ndarray:
        """Return whether the estimate is at least `threshold`, or within `z_score` of it in a likelihood-ratio test."""
        estimate = self.estimate()
        lr_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (estimate >= threshold) | (lr_statistic <= z_score**2)
