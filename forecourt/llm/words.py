"""Tokenized texts stored as flat arrays, for vectorised processing within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays take about 20x the memory of the input text, so a task processes this much text at a time.
CHUNK_BYTES = 2 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: text ``i`` consists of the ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace; a null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = token_lists.flatten().dictionary_encode()
        tokens = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(token_lists.value_lengths().to_numpy()),
        )
        return tokens.where(
            (pc.binary_length(tokens.vocabulary).to_numpy() > 0)[tokens.ids]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        """Keep only the words where ``mask`` is true."""
        return TokenizedTexts(
            self.vocabulary, self.ids[mask], counts_to_offsets(mask)[self.offsets]
        )

    def respell(self, replacements: pa.Array) -> TokenizedTexts:
        """Replace each vocabulary entry with the zero or more words of the corresponding entry in ``replacements``.

        Normalising the vocabulary is several times cheaper than normalising the texts.
        """
        tokens = TokenizedTexts.split(replacements)
        counts = tokens.counts[self.ids]
        ids = tokens.ids[concat_ranges(tokens.offsets[self.ids], counts)]
        return TokenizedTexts(
            tokens.vocabulary, ids, counts_to_offsets(counts)[self.offsets]
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across processes."""
        return hash_strings(self.vocabulary)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a byte limit.

    Each batch is buffered several times off-heap, which takes hundreds of megabytes per task at Spark's default size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts that start in the same ``CHUNK_BYTES`` block. Empty input yields one empty slice."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by applying ``iter_chunk_slices`` to their ``text`` column."""
    yield from (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )
    # The Python worker outlives the task, and would otherwise hold on to this memory while idle.
    pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def hash_strings(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle and the number of shingles per text.

    A text shorter than ``width`` forms a single shingle, and a text without words has none.
    """
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= 0x9E3779B97F4A7C15
        combined += padded[shift : shift - width]
    starts = offsets[:-1] + np.arange(len(n_words)) * width
    return mix64(combined[concat_ranges(starts, counts)]), counts
