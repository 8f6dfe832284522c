"""SetSketch (Ertl, 2021): MinHash minima quantized to exponentially spaced levels.

Register ``i`` of a set is ``floor(1 - log_base(m))``, where ``m`` is the minimum of its elements'
``i``-th exponential samples. Each register fits in two bytes and matches between two sets with probability
close to their Jaccard similarity. The sketch of a union is the element-wise maximum of the sketches.
"""

import math
from dataclasses import dataclass

import numpy as np

from forecourt.llm.words import owners, mix64

REGISTER_TYPE = np.dtype("<u2")
MAX_REGISTER_VALUE = 2**16 - 1
SET_BATCH_SIZE = 64
SEARCH_STEPS = 40


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares set sketches.

    ``base`` is the ratio between levels and ``rate`` is the rate of the exponential distribution.
    Their defaults suit sets of any size.
    """

    registers: int = 256
    base: float = 1.001
    rate: float = 20.0

    def sketch(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers per set of 64-bit hashes. Empty sets produce all zeros."""
        sketches = np.zeros((len(offsets) - 1, self.registers), REGISTER_TYPE)
        for start in range(0, len(sketches), SET_BATCH_SIZE):
            bounds = offsets[start : start + SET_BATCH_SIZE + 1]
            minima = self._minima(elements[bounds[0] : bounds[-1]], np.diff(bounds))
            sketches[start : start + SET_BATCH_SIZE] = np.clip(
                1 - np.log(minima) / math.log(self.base), 0, MAX_REGISTER_VALUE
            )
        return sketches

    def _minima(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sample for each register of each set.

        Each element seeds an increasing sequence of points with exponential gaps, each assigned to a random
        register. The first point a register receives is the element's sample for it. The sequence stops once
        it exceeds all minima of its set, which for most elements takes only a few points.
        """
        minima = np.full((len(sizes), self.registers), np.inf)
        set_ids = owners(sizes)
        last_points = np.zeros(len(elements))
        n_drawn = 0
        while len(elements):
            counters = (
                np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64) + 1
            )
            bits = mix64(elements + counters[:, None] * 0x9E3779B97F4A7C15)
            uniform = ((bits >> 16).view(np.int64) + 0.5) / 2**48
            points = last_points - np.cumsum(np.log(uniform), axis=0) / (
                self.rate * self.registers
            )
            register_ids = ((bits & 0xFFFF).view(np.int64) * self.registers) >> 16
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.registers + register_ids).ravel(),
                points.ravel(),
            )
            active = points[-1] < minima.max(axis=1)[set_ids]
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_drawn = n_drawn + len(counters)
        return minima

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def band_width(self, threshold: float, max_false_negative_rate: float) -> int:
        """Return the most registers per LSH band that meets the false negative bound at similarity ``threshold``."""
        for width in range(self.registers, 0, -1):
            if (1 - threshold**width) ** (
                self.registers // width
            ) <= max_false_negative_rate:
                return width
        raise ValueError(
            f"{self.registers} registers are too few for a similarity of {threshold}"
        )

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum-likelihood similarity and a log-likelihood ratio for each pair of sketches.

        The sets must be non-empty. The likelihood combines the set sizes with the counts of higher, lower
        and equal registers. The ratio compares the likelihood at the estimate with its maximum at or above
        ``threshold``. For a pair whose true similarity meets the threshold, the log ratio exceeds ``d`` with
        probability below ``exp(-d)``.
        """
        n_higher = (left > right).sum(axis=1)
        n_lower = (left < right).sum(axis=1)
        u = left_sizes / (left_sizes + right_sizes)
        v = 1 - u

        def prob_greater(fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -np.maximum(fraction, 1e-12) * (1 - 1 / self.base)
            ) / math.log(self.base)

        def log_likelihood(similarity: np.ndarray | float) -> np.ndarray:
            p_higher = prob_greater(u - v * similarity)
            p_lower = prob_greater(v - u * similarity)
            p_equal = np.maximum(1 - p_higher - p_lower, 1e-12)
            return (
                n_higher * np.log(p_higher)
                + n_lower * np.log(p_lower)
                + (self.registers - n_higher - n_lower) * np.log(p_equal)
            )

        # The log-likelihood is concave, so a ternary search finds its maximum.
        low = np.zeros(len(u))
        high = np.minimum(u / v, v / u)
        for _ in range(SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = log_likelihood(mid_low) < log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return high, np.where(
            high >= threshold, 0.0, log_likelihood(high) - log_likelihood(threshold)
        )
