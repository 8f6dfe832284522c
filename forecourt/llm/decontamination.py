"""Benchmark decontamination: find passages that are exact or near duplicates of a benchmark item.

Sliding windows of roughly the item length are fingerprinted with SimHash. Windows within a Hamming radius
of an item's window become candidates, which are verified by weighted Jaccard similarity over shingles. A
shorter, fixed-size window detects excerpts in the same way. Edits can push a near duplicate beyond any radius,
so unless a document contains the item verbatim, every span that shares enough of its shingles is also a
candidate, which guarantees full recall. Matching ignores case and punctuation, and scripts without spaces
are tokenized by character. Items are broadcast in batches of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

import logging
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from forecourt.llm.selection import broadcast_if_small
from forecourt.llm.simhash import (
    HammingIndex,
    fingerprints,
    cumulative_bit_weights,
    compute_bit_weights,
)
from forecourt.llm.words import (
    TokenizedTexts,
    split_batches,
    counts_to_offsets,
    owners,
    configure_arrow_batch_size,
    concat_ranges,
    shingle_hashes,
)
from forecourt.sources.scratch import materialize, scratch_tables

logger = logging.getLogger(__name__)

UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# A word's SimHash weight is its length, capped at this value, so short, common words affect a fingerprint least.
MAX_WORD_WEIGHT = 6
WORD_BATCH_SIZE = 16_384

# A task keeps one block's index in memory at a time and searches this many text chunks before building the next.
CHUNKS_PER_INDEX = 16

OVERLAP_SCHEMA = (
    "doc_id long, text_hash long, item_id long, first_word long, similarity double"
)


@dataclass(frozen=True)
class OverlapSearchConfig:
    """Matching thresholds and batch sizes for the benchmark overlap search.

    Windows whose 64-bit fingerprints are within Hamming distance ``radius`` are checked first. A span of the
    same length as an item matches if the weighted Jaccard similarity of their ``shingle_words``-word shingles is
    at least ``similarity``. Shingles are IDF-weighted, so a template shared by many items contributes little.
    An excerpt also matches: ``excerpt_words`` consecutive words of the item whose mean shingle weight is at
    least ``similarity``, where a shingle unique to the item has weight 1. Set ``excerpt_words`` to None to
    match whole items only. Items with fewer than ``min_words`` words and fewer than ``min_letters`` letters
    could match by chance, so they are skipped, logged, and listed by ``unsearchable_items``.

    The documents are read and tokenized once per ``scan_words`` benchmark words, which bounds the broadcast
    size. Within a scan, ``block_words`` words are indexed at a time. Neither setting affects the result.
    """

    radius: int = 11
    shingle_words: int = 3
    similarity: float = 0.5
    min_words: int = 5
    block_words: int = 40_000
    excerpt_words: int | None = 13
    min_letters: int = 14
    scan_words: int = 2_000_000

    def __post_init__(self) -> None:
        excerpt_too_short = (
            self.excerpt_words is not None and self.excerpt_words < self.shingle_words
        )
        sizes = (self.shingle_words, self.block_words, self.scan_words)
        if (
            excerpt_too_short
            or self.radius < 0
            or min(sizes) < 1
            or self.similarity <= 0
        ):
            raise ValueError(f"Unusable settings: {self}")


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapSearchConfig = OverlapSearchConfig(),
) -> DataFrame:
    """Return each item's best match in each row as ``doc_id, text_hash, item_id, first_word, similarity``.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column; its items are deduplicated. Ties go to the
    earliest match, and ``first_word`` is zero-based. ``text_hash`` distinguishes rows with a duplicate or null
    ID. Null or empty texts and empty DataFrames, on either side, produce no matches. For an excerpt,
    ``first_word`` and ``similarity`` describe the span of the document that the whole item would cover.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts_df = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    with scratch_tables(documents.sparkSession) as save_scratch:
        shingled_df = save_scratch(_shingle_benchmark(benchmark, config))
        n_words, n_unsearchable = shingled_df.selectExpr(
            "sum(if(searchable, n_words, 0))", "count_if(NOT searchable)"
        ).first()
        if n_unsearchable:
            logger.warning(
                "%d benchmark items are too short to search for; unsearchable_items lists them",
                n_unsearchable,
            )
        n_blocks, n_scans = (
            math.ceil((n_words or 1) / size)
            for size in (config.block_words, config.scan_words)
        )
        block_id = pmod(xxhash64("item_id", "text"), lit(max(n_blocks, n_scans)))
        items_df = save_scratch(
            _with_idf_weights(shingled_df.where("searchable")).withColumn(
                "block", block_id
            )
        )
        scan_dfs = [
            _scan_for_overlaps(
                texts_df, items_df.where(col("block") % n_scans == n).toArrow(), config
            )
            for n in range(n_scans)
        ]
    return reduce(DataFrame.union, scan_dfs)


def unsearchable_items(
    benchmark: DataFrame, config: OverlapSearchConfig = OverlapSearchConfig()
) -> DataFrame:
    """Return ``item_id, text`` for the items that ``find_overlaps`` skips as null, empty or too short."""
    return (
        _shingle_benchmark(benchmark, config)
        .where("NOT searchable")
        .select("item_id", "text")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapSearchConfig = OverlapSearchConfig(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, similarity`` for every row, including duplicates.

    ``item_id`` and ``similarity`` describe the most similar item, with ties going to the smallest ID. They are
    null and 0 when nothing matches.
    """
    best_item_id = F.min(struct(-col("similarity"), "item_id"))["item_id"]
    matches = (
        find_overlaps(documents, benchmark, config)
        .distinct()
        .groupBy("doc_id", "text_hash")
    )
    matches = matches.agg(
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    matches = broadcast_if_small(materialize(matches))
    texts_df = documents.select("doc_id", "text")
    flagged_df = texts_df.join(matches, _row_join_condition(texts_df, matches), "left")
    columns = [
        texts_df["doc_id"],
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    ]
    return flagged_df.select(columns).fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapSearchConfig = OverlapSearchConfig(),
) -> DataFrame:
    """Return the rows for which ``find_overlaps`` reports no match."""
    matches = broadcast_if_small(
        materialize(
            find_overlaps(documents, benchmark, config).select("doc_id", "text_hash")
        )
    )
    return documents.join(matches, _row_join_condition(documents, matches), "left_anti")


def compute_window_params(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding-window size and stride for each item length.

    The stride is a power of two, at most a quarter of the item length. The size is the largest multiple of the
    stride for which any occurrence of the item, at any offset, contains a full window. Items of similar length
    therefore share window parameters, and an exact match always has a window at Hamming distance 0.
    """
    strides = 2 ** np.log2(np.maximum(n_words // 4, 1)).astype(np.int64)
    return (n_words - strides + 1) // strides * strides, strides


@dataclass(frozen=True)
class _TokenizedTexts:
    """Normalised tokens, with the hash and SimHash bit weights of each vocabulary entry."""

    words: TokenizedTexts
    hashes: np.ndarray
    votes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        words = TokenizedTexts.split(texts)
        # Most words are purely alphabetic after trimming, so they can skip the much slower regex.
        trimmed = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
        has_multibyte = pc.greater(
            pc.subtract(pc.binary_length(trimmed), pc.utf8_length(trimmed)), 1
        )
        needs_regex = pc.or_(pc.invert(pc.utf8_is_alpha(trimmed)), has_multibyte)
        normalised = pc.replace_substring_regex(
            trimmed.filter(needs_regex), r"[^\pL\pM\pN]+", " "
        )
        normalised = pc.replace_substring_regex(
            normalised, UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        words = words.respell(pc.replace_with_mask(trimmed, needs_regex, normalised))
        hashes = words.vocabulary_hashes()
        return cls(
            words,
            hashes,
            compute_bit_weights(
                hashes, np.minimum(pc.utf8_length(words.vocabulary), MAX_WORD_WEIGHT)
            ),
        )

    def running(self, start: int, end: int) -> np.ndarray:
        return cumulative_bit_weights(
            self.votes.take(self.words.ids[start:end], axis=0)
        )

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> Iterator[list[int]]:
        """Return the ordered shingle hashes of each span of words."""
        word_hashes = self.hashes[self.words.ids[concat_ranges(starts, ends - starts)]]
        hashes, counts = shingle_hashes(
            word_hashes, counts_to_offsets(ends - starts), width
        )
        return (
            hashes[start:end].view(np.int64).tolist()
            for start, end in pairwise(counts_to_offsets(counts))
        )


class _WindowIndex:
    """SimHash index over all windows of a set of items, with a window size and stride per item."""

    def __init__(
        self,
        items: _TokenizedTexts,
        sizes: np.ndarray,
        strides: np.ndarray,
        radius: int,
    ) -> None:
        self.shapes, shape_ids = np.unique(
            np.column_stack([sizes, strides]), axis=0, return_inverse=True
        )
        counts = np.maximum(items.words.counts - sizes + 1, 0)
        self.item = owners(counts)
        self.offset = concat_ranges(np.zeros_like(counts), counts)
        starts = items.words.offsets[self.item] + self.offset
        simhashes = fingerprints(
            items.running(0, len(items.words.ids)), starts, sizes[self.item]
        )
        self.index = HammingIndex.of(simhashes, shape_ids[self.item], radius)

    def near(
        self,
        cumulative_weights: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield matches within the Hamming radius as 3-row arrays: window start, item index, offset in the item.

        For each word, ``positions`` is its index in its text and ``remaining`` is the number of words left in
        that text, including itself.
        """
        starts_by_stride = {
            stride: np.flatnonzero(positions & stride - 1 == 0)
            for stride in set(self.shapes[:, 1])
        }
        for shape_id, (size, stride) in enumerate(self.shapes):
            starts = starts_by_stride[stride][
                remaining[starts_by_stride[stride]] >= size
            ]
            window_idx, entry_idx = self.index.search(
                fingerprints(cumulative_weights, starts, size), shape_id
            )
            if len(entry_idx):
                yield np.stack(
                    [starts[window_idx], self.item[entry_idx], self.offset[entry_idx]]
                )


class _ShingleIndex:
    """Inverted index from shingle hash to items, storing each shingle's fraction of the item's total weight."""

    def __init__(
        self,
        weights: list[dict[int, float]],
        lengths: np.ndarray,
        config: OverlapSearchConfig,
    ) -> None:
        self.spans = lengths - config.shingle_words
        self.similarity = config.similarity
        items = owners(np.fromiter(map(len, weights), np.int64))
        hashes = np.fromiter(chain.from_iterable(weights), np.int64)
        flat_weights = np.fromiter(
            chain.from_iterable(map(dict.values, weights)), float
        )
        unique_hashes, self.counts = np.unique(hashes, return_counts=True)
        self.index, self.starts, order = (
            pd.Index(unique_hashes),
            counts_to_offsets(self.counts),
            np.argsort(hashes),
        )
        self.item = items[order]
        self.share = (flat_weights / np.bincount(items, flat_weights)[items])[order]

    def dense(
        self, rows: np.ndarray, positions: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return the spans that share enough weight to match, as a 3-row array: text index, item index, start.

        The arguments give the text, word position and slot of each shingle found in ``index``. The fraction of
        an item's weight that a span contains is an upper bound on their similarity.
        """
        entry_idx = concat_ranges(self.starts[slots], self.counts[slots])
        hit_idx = owners(self.counts[slots])
        order = np.argsort(self.item[entry_idx], kind="stable")
        entry_idx = entry_idx[order]
        hit_idx = hit_idx[order]
        rows = rows[hit_idx]
        positions = positions[hit_idx]
        items = self.item[entry_idx]
        fractions = self.share[entry_idx]
        is_group_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(items, prepend=-1) != 0
        )
        group_ids = np.cumsum(is_group_start)
        prefix_sums = np.cumsum(fractions)
        first = np.arange(len(entry_idx))
        # The tolerance allows for floating-point error in the prefix sums.
        last = np.maximum(
            np.searchsorted(
                prefix_sums, prefix_sums - fractions + self.similarity - 1e-6
            ),
            first,
        )
        first = first[np.append(group_ids, 0)[last] == group_ids]
        min_starts = positions[last[first]] - self.spans[items[first]]
        min_starts = np.where(
            is_group_start[first],
            min_starts,
            np.maximum(min_starts, positions[first - 1] + 1),
        )
        counts = np.maximum(positions[first] - min_starts + 1, 0)
        return np.stack(
            [
                np.repeat(rows[first], counts),
                np.repeat(items[first], counts),
                concat_ranges(min_starts, counts),
            ]
        )


class _BenchmarkBlock:
    """A block of benchmark items, with the indexes used to find whole-item and excerpt matches."""

    def __init__(self, items: pa.Table, config: OverlapSearchConfig) -> None:
        texts = _TokenizedTexts.of(items["text"].combine_chunks())
        self.search = config
        self.item_ids = items["item_id"].combine_chunks()
        self.lengths = texts.words.counts
        self.weights = [dict(entries) for entries in items["weights"].to_pylist()]
        self.sequences = list(
            texts.shingles(
                texts.words.offsets[:-1], texts.words.offsets[1:], config.shingle_words
            )
        )
        self.shingles = _ShingleIndex(self.weights, self.lengths, config)
        self.windows = [
            _WindowIndex(texts, *compute_window_params(self.lengths), config.radius)
        ]
        if config.excerpt_words:
            self.windows.append(
                _WindowIndex(
                    texts,
                    *compute_window_params(
                        np.full_like(self.lengths, config.excerpt_words)
                    ),
                    0,
                )
            )

    def overlaps(self, keys: pa.RecordBatch, texts: _TokenizedTexts) -> pa.RecordBatch:
        offsets, best_matches = texts.words.offsets, {}
        for rows, items, aligned_starts in chain(
            self._candidates(texts), self._further_candidates(texts, best_matches)
        ):
            starts, ends = np.clip(
                [aligned_starts, aligned_starts + self.lengths[items]],
                offsets[rows],
                offsets[rows + 1],
            )
            passages = texts.shingles(starts, ends, self.search.shingle_words)
            for row, item, start, item_offset, passage in zip(
                rows, items, starts, starts - aligned_starts, passages
            ):
                similarity = _weighted_jaccard(self.weights[item], set(passage))
                if similarity >= self.search.similarity or self._quotes(
                    item, item_offset, passage
                ):
                    best_matches[row, item] = max(
                        best_matches.get((row, item), (0.0, 0)),
                        (similarity, offsets[row] - start),
                    )
        rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        matches = keys.take(rows).append_column("item_id", self.item_ids.take(items))
        matches = matches.append_column(
            "first_word",
            pa.array(
                [-neg_start for _, neg_start in best_matches.values()], pa.int64()
            ),
        )
        return matches.append_column(
            "similarity",
            pa.array([score for score, _ in best_matches.values()], pa.float64()),
        )

    def _candidates(self, texts: _TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield SimHash candidates as 3-row arrays: text index, item index, aligned start of the item."""
        counts = texts.words.counts
        positions = concat_ranges(np.zeros_like(counts), counts)
        remaining = np.repeat(counts, counts) - positions
        max_length = max(self.lengths.max(initial=0), self.search.excerpt_words or 0)
        for batch_start in range(0, len(positions), WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + WORD_BATCH_SIZE)
            cumulative_weights = texts.running(batch_start, batch.stop + max_length)
            if hits := [
                hit
                for index in self.windows
                for hit in index.near(
                    cumulative_weights, positions[batch], remaining[batch]
                )
            ]:
                starts, items, item_offsets = np.hstack(hits)
                rows = (
                    np.searchsorted(texts.words.offsets, batch_start + starts, "right")
                    - 1
                )
                yield from self._portions(
                    np.unique(
                        [rows, items, batch_start + starts - item_offsets], axis=1
                    )
                )

    def _further_candidates(
        self, texts: _TokenizedTexts, best_matches: dict[tuple, tuple]
    ) -> Iterator[np.ndarray]:
        """Yield shingle-index candidates in the same format, skipping pairs with similarity 1 in ``best_matches``."""
        words = texts.words
        hashes, counts = shingle_hashes(
            texts.hashes[words.ids], words.offsets, self.search.shingle_words
        )
        slots = self.shingles.index.get_indexer(hashes.view(np.int64))
        hit_idx = np.flatnonzero(slots >= 0)
        rows = owners(counts)[hit_idx]
        positions = concat_ranges(words.offsets[:-1], counts)[hit_idx]
        slots = slots[hit_idx]
        exact_match_keys = [
            row * len(self.lengths) + item
            for (row, item), (score, _) in best_matches.items()
            if score == 1
        ]
        for batch_start in range(0, len(words.ids), WORD_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(
                    positions,
                    [
                        batch_start,
                        batch_start + WORD_BATCH_SIZE + self.lengths.max(initial=0),
                    ],
                )
            )
            candidates = self.shingles.dense(
                rows[batch], positions[batch], slots[batch]
            )
            yield from self._portions(
                candidates[
                    :,
                    ~np.isin(
                        candidates[0] * len(self.lengths) + candidates[1],
                        exact_match_keys,
                    ),
                ]
            )

    def _portions(self, candidates: np.ndarray) -> list[np.ndarray]:
        """Split candidates into batches for verification, since a template makes every item using it a candidate."""
        batch_ids = np.cumsum(self.lengths[candidates[1]]) // WORD_BATCH_SIZE
        return (
            np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1, axis=1)
            if candidates.size
            else []
        )

    def _quotes(self, item: int, item_offset: int, passage: list[int]) -> bool:
        """Check whether a passage, aligned to the item at word ``item_offset``, has an excerpt of sufficient weight."""
        if not self.search.excerpt_words:
            return False
        n_shingles = self.search.excerpt_words - self.search.shingle_words + 1
        weights = self.weights[item]
        match_weights = (
            weights[expected] * (expected == actual)
            for expected, actual in zip(self.sequences[item][item_offset:], passage)
        )
        runs = (list(run) for is_match, run in groupby(match_weights, bool) if is_match)
        excerpts = (
            run[start : start + n_shingles]
            for run in runs
            for start in range(len(run) - n_shingles + 1)
        )
        return any(
            math.fsum(excerpt) >= self.search.similarity * n_shingles
            for excerpt in excerpts
        )


def _weighted_jaccard(item_weights: dict[int, float], passage: set[int]) -> float:
    """Compute weighted Jaccard similarity. Passage-only shingles have weight 1, like those unique to one item."""
    common = passage & item_weights.keys()
    return math.fsum(item_weights[shingle] for shingle in common) / (
        math.fsum(item_weights.values()) + len(passage - common)
    )


def _scan_for_overlaps(
    texts_df: DataFrame, items: pa.Table, config: OverlapSearchConfig
) -> DataFrame:
    blocks = [
        items.filter(pc.field("block") == block_id)
        for block_id in pc.unique(items["block"])
    ]
    broadcast_blocks = texts_df.sparkSession.sparkContext.broadcast(blocks)
    n_blocks = len(blocks)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_block = lru_cache(1)(
            lambda block_idx: _BenchmarkBlock(broadcast_blocks.value[block_idx], config)
        )
        tokenized_chunks = (
            (chunk.select(["doc_id", "text_hash"]), _TokenizedTexts.of(chunk["text"]))
            for chunk in split_batches(batches)
        )
        for chunk_group in batched(
            tokenized_chunks, CHUNKS_PER_INDEX if n_blocks > 1 else 1
        ):
            yield from (
                load_block(block_idx).overlaps(*chunk)
                for block_idx in range(n_blocks)
                for chunk in chunk_group
            )

    return texts_df.mapInArrow(scan_partition, OVERLAP_SCHEMA)


def _shingle_benchmark(benchmark: DataFrame, config: OverlapSearchConfig) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            texts = _TokenizedTexts.of(chunk["text"])
            hashes, counts = shingle_hashes(
                texts.hashes[texts.words.ids], texts.words.offsets, config.shingle_words
            )
            shingle_lists = pa.ListArray.from_arrays(
                counts_to_offsets(counts), hashes.view(np.int64)
            )
            letter_offsets = counts_to_offsets(
                pc.utf8_length(texts.words.vocabulary).to_numpy()[texts.words.ids]
            )
            count_columns = [
                texts.words.counts,
                np.diff(letter_offsets[texts.words.offsets]),
            ]
            yield pa.record_batch(
                [*chunk.columns, *count_columns, shingle_lists],
                [*chunk.schema.names, *added_fields],
            )

    added_fields = {"n_words": "long", "n_letters": "long", "shingles": "array<long>"}
    items_df = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).distinct()
    items_df = items_df.mapInArrow(
        shingle_partition,
        ", ".join([items_df.schema.toDDL(), *map(" ".join, added_fields.items())]),
    )
    is_searchable = (col("n_words") >= max(config.min_words, 1)) | (
        col("n_letters") >= max(config.min_letters, 1)
    )
    return items_df.withColumns(
        {"searchable": is_searchable, "number": monotonically_increasing_id()}
    )


def _with_idf_weights(items_df: DataFrame) -> DataFrame:
    """Replace ``shingles`` with ``weights``, a map from each shingle to its IDF across items, scaled to at most 1."""
    n_items = max(items_df.count(), 1)
    shingles_df = items_df.select(
        "number", explode(array_distinct("shingles")).alias("shingle")
    )
    idf_df = shingles_df.groupBy("shingle").agg(
        (log1p(n_items / count("*")) / math.log1p(n_items)).alias("weight")
    )
    weights = map_from_entries(collect_list(struct("shingle", "weight"))).alias(
        "weights"
    )
    return items_df.drop("shingles").join(
        shingles_df.join(idf_df, "shingle").groupBy("number").agg(weights), "number"
    )


def _row_join_condition(documents: DataFrame, matches: DataFrame) -> Column:
    return documents["doc_id"].eqNullSafe(matches["doc_id"]) & (
        xxhash64(documents["text"]) == matches["text_hash"]
    )
