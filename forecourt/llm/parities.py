"""The bitmap filter (Sandes et al., 2020): an exact upper bound on the intersection size of two sets.

Each element toggles one bit in its set's bitmap. Shared elements toggle the same bits in both bitmaps,
so the Hamming distance is a lower bound on the size of the symmetric difference. A probabilistic estimate
must accept every pair it cannot distinguish from the threshold, whereas this bound is nearly tight for
sets that differ by up to a few hundred elements.
"""

import numpy as np

from forecourt.llm.words import owners

SKETCH_WORDS = 32


def compute_parities(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a parity bitmap (a row of 64-bit words) per set of distinct 64-bit hashes; empty sets are all zeros."""
    bitmaps = np.zeros((len(offsets) - 1, SKETCH_WORDS), np.uint64)
    word_indices = owners(np.diff(offsets)) * SKETCH_WORDS + (
        (hashes >> 6) % SKETCH_WORDS
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, np.uint64(1) << (hashes & 63))
    return bitmaps


def intersection_upper_bound(
    bitmaps_a: np.ndarray, bitmaps_b: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum intersection size for each pair of bitmaps, given the sum of the two set sizes."""
    return (
        total_sizes
        - np.bitwise_count(bitmaps_a ^ bitmaps_b).sum(axis=1, dtype=np.int64)
    ) // 2
