"""SimHash fingerprints of word windows, and a search for all fingerprints within a Hamming radius."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forecourt.llm.words import counts_to_offsets, concat_ranges

BLOCKS = 4
BLOCK_VALUES = 2**16


def compute_bit_weights(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each word's signed weight for each of its 64 hash bits: positive if the bit is set, else negative."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.int8)
    return (2 * bits - 1) * weights.astype(np.int8)[:, None]


def cumulative_bit_weights(bit_weights: np.ndarray) -> np.ndarray:
    """Return prefix sums where row ``i`` covers the first ``i`` words. Overflow cancels out when rows are subtracted."""
    # NumPy adds whole rows much faster than it accumulates down columns, so sums are computed in chunks.
    chunk_size = 64
    sums = np.zeros((len(bit_weights) // chunk_size + 1, chunk_size, 64), np.int16)
    sums.reshape(-1, 64)[1 : len(bit_weights) + 1] = bit_weights
    for row in range(1, chunk_size):
        sums[:, row] += sums[:, row - 1]
    sums[1:] += np.cumsum(sums[:-1, -1:], axis=0, dtype=np.int16)
    return sums.reshape(-1, 64)[: len(bit_weights) + 1]


def fingerprints(
    prefix_sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Return the SimHash of each window. A bit is set if its weights sum to a positive value over the window."""
    window_sums = prefix_sums.take(starts + sizes, axis=0)
    window_sums -= prefix_sums.take(starts, axis=0)
    return np.packbits(window_sums > 0).view(np.uint64)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over fingerprints partitioned by group id.

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in one of their four
    blocks. Each entry is indexed under every block value within that distance of its own, so four lookups
    find every entry within the radius.
    """

    entries: np.ndarray
    radius: int
    counts: np.ndarray
    starts: np.ndarray
    filed: np.ndarray

    @classmethod
    def of(
        cls, entries: np.ndarray, group_ids: np.ndarray, radius: int
    ) -> HammingIndex:
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        ).astype(np.int32)
        slots = (
            _slot_indices(entries, group_ids).astype(np.int32)[:, None] ^ flip_masks
        ).ravel()
        counts = np.bincount(
            slots, minlength=(group_ids.max(initial=0) + 1) * BLOCKS * BLOCK_VALUES
        )
        postings = np.tile(np.arange(len(entries), dtype=np.int32), BLOCKS)[
            np.argsort(slots) // len(flip_masks)
        ]
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        return cls(
            entries,
            radius,
            downcast_counts,
            counts_to_offsets(counts).astype(np.int32),
            postings,
        )

    def search(
        self, queries: np.ndarray, group_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of the group's matches within the radius. Pairs may be duplicated."""
        slots = _slot_indices(queries, np.array([group_id]))
        counts = self.counts.take(slots)
        non_empty = np.flatnonzero(counts > 0)
        entry_ids = self.filed.take(
            concat_ranges(self.starts.take(slots[non_empty]), counts[non_empty])
        )
        query_ids = np.repeat(
            np.tile(np.arange(len(queries)), BLOCKS)[non_empty], counts[non_empty]
        )
        matches = np.flatnonzero(
            np.bitwise_count(queries.take(query_ids) ^ self.entries.take(entry_ids))
            <= self.radius
        )
        return query_ids[matches], entry_ids[matches]


def _slot_indices(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the slot indices in block-major order: all first blocks, then all second blocks, and so on."""
    values = hashes.view(np.uint16)
    return np.concatenate(
        [
            (group_ids * BLOCKS + block) * BLOCK_VALUES + values[block::BLOCKS]
            for block in range(BLOCKS)
        ]
    )
