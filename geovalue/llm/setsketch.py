"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

For each register, every element is hashed to an exponentially distributed value. The register
stores the minimum value, quantized to the exponentially spaced levels BASE ** -k. The probability
that two registers are equal approximates the Jaccard similarity of the sets, and the sketch of a
union is the element-wise maximum of the registers.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from geovalue.llm.arrays import generate_seeds

# Parameters from the paper for two-byte registers.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 65535
_LOG_BASE = math.log(BASE)


def compute_sketches(
    element_hashes: np.ndarray, offsets: np.ndarray, register_count: int
) -> np.ndarray:
    """Return one row of registers per segment of 64-bit hashes. Empty sets get all zeros."""
    non_empty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][non_empty]
    odd_hashes = (element_hashes >> 32).astype(np.uint32) | 1
    multipliers = generate_seeds(register_count).astype(np.uint32) | 1
    min_hashes = np.column_stack(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in multipliers]
    )
    samples = -np.log1p(min_hashes / -(2.0**32)) / RATE
    registers = np.zeros((len(non_empty), register_count), "<u2")
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(samples) / _LOG_BASE), 0, MAX_REGISTER_VALUE
    )
    return registers


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class SketchComparison(NamedTuple):
    """Register comparison counts per sketch pair, and the first set's share of the summed sizes."""

    greater: np.ndarray
    less: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        first: np.ndarray,
        first_size: np.ndarray,
        second: np.ndarray,
        second_size: np.ndarray,
    ) -> SketchComparison:
        masks = first > second, first < second, first == second
        share = first_size / (first_size + second_size)
        return cls(*(mask.sum(axis=1) for mask in masks), share)

    def highest_similarity(self) -> np.ndarray:
        """Return the upper bound on Jaccard similarity, reached when one set contains the other."""
        return np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_register_greater(share: np.ndarray) -> np.ndarray:
            excess = np.maximum(share - (1 - share) * similarity, 0)
            return -np.log1p(-excess * (BASE - 1) / BASE) / _LOG_BASE

        p_greater = prob_register_greater(self.share)
        p_less = prob_register_greater(1 - self.share)
        probabilities = p_greater, p_less, 1 - p_greater - p_less
        return sum(
            n * np.log(np.maximum(p, 1e-12)) for n, p in zip(self[:3], probabilities)
        )

    def similarity(self) -> np.ndarray:
        """Find the maximum-likelihood Jaccard similarity by bisection (the objective is concave)."""
        low = np.zeros(len(self.share))
        high = self.highest_similarity()
        for _ in range(20):
            mid = (low + high) / 2
            increasing = self.log_likelihood(mid * (1 + 1e-7)) > self.log_likelihood(
                mid
            )
            low = np.where(increasing, mid, low)
            high = np.where(increasing, high, mid)
        return (low + high) / 2

    def could_reach(self, threshold: float, log_odds: float) -> np.ndarray:
        """Check whether some similarity >= `threshold` is within `log_odds` of the best estimate."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.maximum(estimate, threshold)
        )
        return (self.highest_similarity() >= threshold - 1e-9) & (log_ratio <= log_odds)
