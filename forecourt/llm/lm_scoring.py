"""Cross-entropy difference scoring (Moore and Lewis, 2010): how much better a target model predicts a text.

The target and background bigram models share the same vocabulary and smoothing, so the difference between
their losses measures similarity to the target rather than just how predictable a text is.

The number of bigrams grows with the corpus, so they are shuffled only once: each text's distinct bigrams are
packed into compressed batches and sent to bounded-size buckets, where they are both counted and scored. The
losses are shuffled back the same way. To avoid skew, the few bigrams too frequent for one bucket are counted
up front, broadcast, and salted across all buckets. Similarly, a bounded number of the most frequent words is
broadcast, and the rest are joined on their 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from forecourt.llm.parcels import PACKED_SCHEMA, deliver, pack_records, unpack_records
from forecourt.llm.words import (
    TokenizedTexts,
    split_batches,
    hash_strings,
    owners,
    configure_arrow_batch_size,
    mix64,
)
from forecourt.sources.scratch import materialize, materialized

MODELS = ("target", "background")

# "scored" counts tokens in all texts, regardless of model membership, since that is the workload to partition.
COUNT_COLUMNS = (*MODELS, "scored")
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)

# Token 0 represents any out-of-vocabulary word, and token 1 marks the start and end of a text.
UNKNOWN, BOUNDARY = 0, 1
BOUNDARY_TOKEN_HASH = int(hash_strings(pa.array([""])).view(np.int64)[0])
MIN_COUNT = 2

# Bigrams of broadcast words have keys below this value. Those with a joined word hash to between it and twice it.
BIGRAM_HASH_SPACE = 2**61
TOKEN_BITS = 32

# Per-document sums: the number of bigrams and each model's loss.
SUM_COLUMNS = ("n_tokens", *MODELS)

# Losses are summed as fixed-point integers in this unit, so scores do not depend on summation order.
LOSS_UNIT = 2.0**-24
MAX_BUFFERED_RECORDS = 600_000
BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class LanguageModelConfig:
    """Configuration for the target and background language models.

    The vocabulary contains every word that occurs at least twice in the target, with no size limit. Bigram
    estimates are smoothed with the unigram model, weighted as ``prior`` target tokens. The background's weight
    is scaled by its relative size, which makes the models comparable without sampling either one.

    The remaining settings only affect performance. The ``hot_words`` most frequent words are broadcast. Each
    bucket covers ``bucket_size`` tokens. A bigram is broadcast if its count reaches both a quarter of
    ``bucket_size`` and ``hot_share`` of all tokens.
    """

    prior: float = 200.0
    hot_share: float = 2e-7
    hot_words: int = 1_000_000
    bucket_size: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.prior <= 0
            or self.hot_share < 1e-7
            or not 0 <= self.hot_words < 2**28
            or self.bucket_size < 1
        ):
            raise ValueError(f"Unusable settings: {self}")


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
    in_background: Column | bool = True,
) -> DataFrame:
    """Return ``doc_id, n_tokens, target_entropy, background_entropy, score`` per document, in nats per token.

    ``in_target`` and ``in_background`` select each model's training texts. The background defaults to all texts,
    and a null condition is treated as false. ``score`` is the target entropy minus the background entropy, so
    lower means closer to the target. A text's own occurrences of a bigram are excluded from that bigram's
    estimate (leave-one-out), so a text cannot bias its own score.

    Tokens are lowercase words, runs of punctuation and an end-of-text marker; text length is not limited. Null
    texts and texts without words have no tokens and null scores. Duplicate rows are each counted, and rows with
    the same ID, or a null ID, are scored together as one document. A model with no training text gives a uniform
    distribution over tokens. Empty input returns an empty DataFrame. Only ``doc_id``, ``text`` and the columns
    referenced by the conditions are read.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    membership = _membership_flags(in_target, in_background, True)
    texts = documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *membership
    )
    vocabulary = _build_vocabulary(texts, config)
    texts, hot_words, (*sizes, n_scored) = (
        vocabulary.attach(texts),
        vocabulary.hot,
        vocabulary.sizes.tolist(),
    )

    hot_bigrams = _count_frequent_bigrams(
        texts, hot_words, max(config.bucket_size / 4, config.hot_share * n_scored)
    ).toArrow()
    hot_lookup = (
        pd.Index(hot_bigrams["pair"].to_numpy()),
        _stack_counts(hot_bigrams)[: len(MODELS)],
    )
    model_params = spark.sparkContext.broadcast(
        (np.array(sizes), vocabulary.n_tokens, config.prior, *hot_lookup)
    )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(n_scored / config.bucket_size), BUCKETS_PER_TASK * n_tasks
    )

    def emit_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _ModelTables(*hot_words.value, *model_params.value)
        for records in _buffer_records(map(tables.uses, split_batches(batches))):
            yield pack_records(records, tables.destinations(records), n_buckets)

    def score_bigrams(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = _ModelTables(*hot_words.value, *model_params.value)
        for sums in _buffer_records(
            map(tables.losses, unpack_records(packed_batches)), _sum_by_document
        ):
            yield pack_records(sums, sums[0], n_buckets)

    def aggregate_losses(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_id, has_id, *sums in map(
            _sum_by_document, unpack_records(packed_batches)
        ):
            yield pa.record_batch(
                [pa.array(doc_id, mask=has_id == 0), *sums], ["doc_id", *SUM_COLUMNS]
            )

    losses = deliver(texts.mapInArrow(emit_bigrams, PACKED_SCHEMA)).mapInArrow(
        score_bigrams, PACKED_SCHEMA
    )
    totals = deliver(losses).mapInArrow(
        aggregate_losses, ", ".join(f"{name} long" for name in ("doc_id", *SUM_COLUMNS))
    )
    entropies = [
        try_divide(col(model) * LOSS_UNIT, "n_tokens").alias(f"{model}_entropy")
        for model in MODELS
    ]
    return totals.select(
        "doc_id", "n_tokens", *entropies, (entropies[0] - entropies[1]).alias("score")
    )


@dataclass(frozen=True)
class _Vocabulary:
    """A vocabulary of ``n_tokens`` distinct tokens, with total occurrences for each of ``COUNT_COLUMNS`` in ``sizes``.

    ``hot`` holds the hashes of the most frequent words and their token counts. ``rare`` holds
    each remaining ``word`` with its counts, if any remain. ``outsiders`` holds the frequent
    out-of-vocabulary words, which would otherwise skew the join with ``rare``.
    """

    sizes: np.ndarray
    n_tokens: int
    hot: Broadcast
    rare: DataFrame | None = None
    outsiders: Broadcast | None = None

    def attach(self, texts: DataFrame) -> DataFrame:
        """Add a ``rare_words`` column with the entries of ``rare`` that occur in each text."""
        if self.rare is None:
            rare_words_type = f"array<struct<{', '.join(f'{name}: long' for name in ('word', *COUNT_COLUMNS))}>>"
            return texts.withColumn("rare_words", lit(None).cast(rare_words_type))
        hot_words, frequent_oov = self.hot, self.outsiders

        def emit_unresolved_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                words, hashes = _tokenize(chunk["text"])
                is_unresolved = (hot_words.value[0].get_indexer(hashes) < 0) & (
                    frequent_oov.value.get_indexer(hashes) < 0
                )
                words = words.where(is_unresolved[words.ids])
                vocab_size = max(len(hashes), 1)
                text_idx, word_idx = np.divmod(
                    np.unique(owners(words.counts) * vocab_size + words.ids), vocab_size
                )
                yield pa.record_batch(
                    [chunk["text_hash"].take(text_idx), hashes[word_idx]],
                    ["text_hash", "word"],
                )

        keyed = texts.withColumn("text_hash", xxhash64("text"))
        text_words = keyed.select("text_hash", "text").mapInArrow(
            emit_unresolved_words, "text_hash long, word long"
        )
        rare_by_text = text_words.join(self.rare.hint("merge"), "word").groupBy(
            "text_hash"
        )
        # Materialize so that Spark can split skewed join partitions when a text has many duplicates.
        rare_by_text = materialize(
            rare_by_text.agg(
                collect_set(struct("word", *COUNT_COLUMNS)).alias("rare_words")
            )
        )
        return keyed.join(rare_by_text.hint("merge"), "text_hash", "left").drop(
            "text_hash"
        )


@dataclass(frozen=True)
class _ModelTables:
    """The bounded-size, broadcast part of the models.

    Counts have one row per entry in ``MODELS``, except ``unigrams``, which has one per entry in ``COUNT_COLUMNS``.
    """

    hot_words: pd.Index
    unigrams: np.ndarray
    sizes: np.ndarray
    n_tokens: int
    prior: float
    hot_pairs: pd.Index
    hot_counts: np.ndarray

    def uses(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Build one record per text and distinct bigram.

        The fields are the document ID, whether the ID is non-null, the bigram key, and the occurrence count packed
        with one membership bit per model. If any words are joined, the unigram counts of a hashed bigram's two
        tokens follow. A text without words gets a zero-count placeholder so that it still appears in the output.
        """
        bigrams = _Bigrams.of(chunk, self.hot_words, self.unigrams)
        shape = (len(chunk), len(bigrams.tokens), len(bigrams.tokens))
        keys, n = np.unique(
            np.ravel_multi_index((bigrams.text, *bigrams.sides), shape),
            return_counts=True,
        )
        empty_texts = np.flatnonzero(
            np.bincount(bigrams.text, minlength=len(chunk)) == 0
        )
        text_idx, *token_indices = np.unravel_index(
            np.append(keys, empty_texts * shape[1] * shape[2]), shape
        )
        model_bits = (
            2 ** np.arange(len(MODELS)) @ _stack_counts(chunk, "in_{}")[: len(MODELS)]
        )
        bigram_key = bigrams.keys(*token_indices)
        packed_count = (
            np.append(n, np.zeros_like(empty_texts)) << len(MODELS)
            | model_bits[text_idx]
        )
        ids = chunk["doc_id"]
        fields = [
            ids.fill_null(0).to_numpy()[text_idx],
            ids.is_valid().to_numpy(zero_copy_only=False)[text_idx],
            bigram_key,
            packed_count,
        ]
        if self.n_tokens > self.unigrams.shape[1]:
            fields.extend(
                np.vstack(bigrams.unigrams[: len(MODELS), np.stack(token_indices)])
                * (bigram_key >= BIGRAM_HASH_SPACE)
            )
        return np.stack(fields)

    def destinations(self, records: np.ndarray) -> np.ndarray:
        """Return partition keys that co-locate each bigram's records. Records that need no counting are salted."""
        _, _, bigram_key, packed_count, *_ = records
        can_salt = (self.hot_pairs.get_indexer(bigram_key) >= 0) | (
            packed_count >> len(MODELS) == 0
        )
        return np.where(
            can_salt,
            bigram_key + np.arange(len(bigram_key)) * len(bigram_key),
            bigram_key,
        )

    def losses(self, records: np.ndarray) -> np.ndarray:
        """Count and score the bigrams in one bucket, returning each document's ID and partial ``SUM_COLUMNS``."""
        doc_id, has_id, bigram_key, packed_count, *inline_unigrams = records
        n = packed_count >> len(MODELS)
        membership = np.stack(
            [packed_count >> bit & 1 == 1 for bit in range(len(MODELS))]
        )
        codes, unique_keys = pd.factorize(bigram_key)
        counts = np.stack([np.bincount(codes, n * in_model) for in_model in membership])
        hot_idx = self.hot_pairs.get_indexer(unique_keys)
        counts[:, hot_idx >= 0] = self.hot_counts[:, hot_idx[hot_idx >= 0]]

        is_hashed = bigram_key >= BIGRAM_HASH_SPACE
        unigrams = self.unigrams[
            : len(MODELS), np.stack(np.divmod(bigram_key * ~is_hashed, 2**TOKEN_BITS))
        ]
        if inline_unigrams:
            unigrams = np.where(
                is_hashed, np.reshape(inline_unigrams, unigrams.shape), unigrams
            )
        return _sum_by_document(
            np.stack(
                [
                    doc_id,
                    has_id,
                    n,
                    *self._loss(unigrams, n, counts[:, codes], membership),
                ]
            )
        )

    def _loss(
        self,
        unigrams: np.ndarray,
        n: np.ndarray,
        counts: np.ndarray,
        membership: np.ndarray,
    ) -> np.ndarray:
        """Compute each model's loss for ``n`` occurrences of each bigram, in multiples of ``LOSS_UNIT``.

        ``unigrams`` holds the counts of each bigram's two tokens.
        """
        size = self.sizes[:, None]
        scale = np.maximum(size, 1) / max(size[0, 0], 1)
        own_counts = n * membership
        context_counts = unigrams[:, 0]
        word_counts = unigrams[:, 1]
        unigram_prob = (word_counts - own_counts + scale) / (
            size - own_counts + scale * self.n_tokens
        )
        other_counts = np.maximum(counts - own_counts, 0)
        bigram_prob = (other_counts + self.prior * scale * unigram_prob) / (
            context_counts - own_counts + self.prior * scale
        )
        return np.rint(-np.log(bigram_prob) / LOSS_UNIT).astype(np.int64) * n


@dataclass(frozen=True)
class _Bigrams:
    """The bigrams of a chunk, one per token, including end-of-text markers.

    ``text`` holds each bigram's row index. ``sides`` holds its previous and current token as indices into
    ``tokens`` and ``unigrams``. A token is either an ID below ``n_hot`` or a word hash.
    """

    text: np.ndarray
    sides: tuple[np.ndarray, np.ndarray]
    tokens: np.ndarray
    unigrams: np.ndarray
    n_hot: int

    @classmethod
    def of(
        cls, chunk: pa.RecordBatch, hot_words: pd.Index, hot_unigrams: np.ndarray
    ) -> _Bigrams:
        words, hashes = _tokenize(chunk["text"])
        rare_entries = pa.RecordBatch.from_struct_array(chunk["rare_words"].flatten())
        rare_words, first_idx = np.unique(
            rare_entries["word"].to_numpy(), return_index=True
        )
        hot_indexer = hot_words.get_indexer(hashes)
        rare_indexer = pd.Index(rare_words).get_indexer(hashes)
        hot_idx = np.flatnonzero(hot_indexer >= 0)
        rare_idx = np.flatnonzero(rare_indexer >= 0)
        token_ids = np.append([UNKNOWN, BOUNDARY], hot_indexer[hot_idx] + BOUNDARY + 1)
        tokens = np.append(token_ids, hashes[rare_idx]).view(np.uint64)
        unigrams = np.hstack(
            [
                hot_unigrams[:, token_ids],
                _stack_counts(rare_entries)[:, first_idx[rare_indexer[rare_idx]]],
            ]
        )
        token_idx = np.full(len(hashes), UNKNOWN)
        token_idx[np.append(hot_idx, rare_idx)] = np.arange(BOUNDARY + 1, len(tokens))
        sequence = np.insert(
            token_idx[words.ids], words.offsets[1:][words.counts > 0], BOUNDARY
        )
        text_idx = owners(words.counts + (words.counts > 0))
        return cls(
            text_idx,
            (np.roll(sequence, 1), sequence),
            tokens,
            unigrams,
            hot_unigrams.shape[1],
        )

    def keys(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Return a bigram key for each pair of token indices, consistent across chunks.

        Token IDs are bit-packed where possible, since small integers are cheaper to shuffle than hashes.
        """
        previous = self.tokens[previous]
        current = self.tokens[current]
        keys = previous << TOKEN_BITS | current
        has_rare = np.maximum(previous, current) >= self.n_hot
        keys[has_rare] = (
            mix64(mix64(previous[has_rare]) + current[has_rare]) % BIGRAM_HASH_SPACE
            + BIGRAM_HASH_SPACE
        )
        return keys.view(np.int64)


def _membership_flags(*conditions: Column | bool) -> list[Column]:
    return [
        coalesce(lit(condition), lit(False)).alias(f"in_{name}")
        for name, condition in zip(COUNT_COLUMNS, conditions)
    ]


def _stack_counts(
    batch: pa.RecordBatch | pa.Table, column_format: str = "{}"
) -> np.ndarray:
    return np.stack(
        [
            batch[column_format.format(name)].to_numpy(zero_copy_only=False)
            for name in COUNT_COLUMNS
        ]
    )


def _buffer_records(
    batches: Iterable[np.ndarray],
    combiner: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Iterator[np.ndarray]:
    """Buffer records to bound task memory, flushing once ``combiner`` cannot reduce them below half the limit."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(records.shape[1] for records in buffer) >= MAX_BUFFERED_RECORDS:
            buffer = [combiner(np.hstack(buffer))]
            if 2 * buffer[0].shape[1] >= MAX_BUFFERED_RECORDS:
                yield buffer.pop()
    if any(records.size for records in buffer):
        yield combiner(np.hstack(buffer))


def _sum_by_key(records: np.ndarray, n_keys: int = 1) -> np.ndarray:
    """Group records by their first ``n_keys`` fields and sum the remaining fields. The result is sorted by key."""
    records = records.take(np.lexsort(records[n_keys - 1 :: -1]), axis=1)
    is_group_start = np.ones(records.shape[1], bool)
    is_group_start[1:] = (records[:n_keys, 1:] != records[:n_keys, :-1]).any(axis=0)
    group_starts = np.flatnonzero(is_group_start)
    return np.vstack(
        [
            records[:n_keys, group_starts],
            np.add.reduceat(records[n_keys:], group_starts, axis=1),
        ]
    )


def _sum_by_document(records: np.ndarray) -> np.ndarray:
    return _sum_by_key(records, n_keys=2)


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and the hash of each distinct token."""
    words = TokenizedTexts.split(texts)
    words = words.respell(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", r" \0 "
        )
    )
    return words, words.vocabulary_hashes().view(np.int64)


def _build_vocabulary(texts: DataFrame, config: LanguageModelConfig) -> _Vocabulary:
    """Build the vocabulary with per-model counts for every token."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            (words, hashes), membership = _tokenize(chunk["text"]), _stack_counts(
                chunk, "in_{}"
            )
            vocab_size = len(words.vocabulary)
            counts = [
                np.bincount(
                    words.ids[np.repeat(mask, words.counts)], minlength=vocab_size
                )
                for mask in membership
            ]
            yield pa.record_batch([hashes, *counts], ["word", *COUNT_COLUMNS])
            n_texts = (membership & (words.counts > 0)).sum(axis=1, keepdims=True)
            yield pa.record_batch(
                [pa.array([BOUNDARY_TOKEN_HASH]), *n_texts], ["word", *COUNT_COLUMNS]
            )

    sc = texts.sparkSession.sparkContext
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS]
    word_counts = (
        texts.mapInArrow(count_words, f"word long, {COUNTS_SCHEMA}")
        .groupBy("word")
        .agg(*sums)
    )
    is_boundary = col("word") == BOUNDARY_TOKEN_HASH
    is_known = col("target") >= MIN_COUNT
    frequency = col("scored")
    with materialized(word_counts) as words:
        known = words.where(is_known & ~is_boundary)
        unknown = words.where(~is_known & ~is_boundary)
        sizes, *special_counts = (
            np.array(df.agg(*sums).first())
            for df in (words, unknown, words.where(is_boundary))
        )
        n_words = known.count()
        # Words of equal frequency are classified together, so a small histogram is enough to find the hot cutoff.
        histogram = (
            known.groupBy(frequency.alias("uses"))
            .count()
            .toArrow()
            .sort_by([("uses", "descending")])
        )
        tail_frequencies = histogram["uses"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) > config.hot_words
        ]
        is_hot = frequency > int(tail_frequencies.max(initial=0))
        hot = (
            known.where(is_hot)
            .toArrow()
            .sort_by([("target", "descending"), ("word", "ascending")])
        )
        hot_broadcast = sc.broadcast(
            (
                pd.Index(hot["word"].to_numpy()),
                np.column_stack([*special_counts, _stack_counts(hot)]),
            )
        )
        if len(hot) == n_words:
            return _Vocabulary(sizes, n_words + len(special_counts), hot_broadcast)
        frequent_oov = (
            unknown.where(frequency >= config.hot_share * int(sizes[-1]))
            .select("word")
            .toArrow()
        )
        oov_broadcast = sc.broadcast(pd.Index(frequent_oov["word"].to_numpy()))
        return _Vocabulary(
            sizes,
            n_words + len(special_counts),
            hot_broadcast,
            materialize(known.where(~is_hot)),
            oov_broadcast,
        )


def _count_frequent_bigrams(
    texts: DataFrame, hot_words: Broadcast, min_count: float
) -> DataFrame:
    """Return the ``pair`` key and counts of each bigram that occurs at least ``min_count`` times.

    A bigram can only qualify if both of its tokens do, so all others are pruned before counting.
    """

    def extract_candidates(chunk: pa.RecordBatch) -> np.ndarray:
        bigrams = _Bigrams.of(chunk, *hot_words.value)
        is_frequent, (previous, current) = (
            bigrams.unigrams[-1] >= min_count,
            bigrams.sides,
        )
        idx = np.flatnonzero(is_frequent[previous] & is_frequent[current])
        return np.vstack(
            [
                bigrams.keys(previous[idx], current[idx]),
                _stack_counts(chunk, "in_{}")[:, bigrams.text[idx]],
            ]
        )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _buffer_records(
            map(extract_candidates, split_batches(batches)), _sum_by_key
        ):
            yield pa.record_batch(list(counts), ["pair", *COUNT_COLUMNS])

    grouped = texts.mapInArrow(count_bigrams, f"pair long, {COUNTS_SCHEMA}").groupBy(
        "pair"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS)).where(
        col("scored") >= min_count
    )
