"""Toxicity scoring: a string-kernel SVM classifies each sentence, and the margins are aggregated per text.

Labels usually apply to whole documents, although only a few sentences of a toxic document are toxic.
Training therefore uses multiple-instance learning (Andrews et al., 2002): every sentence of a clean
document is labelled clean, and the top-scoring sentences of a toxic document are labelled toxic. These
are selected first from word counts, then by the SVM itself. Labelled single sentences are the simplest case.
"""

from __future__ import annotations

import json
import random
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if

from forecourt.functions.draws import lot
from forecourt.llm.string_kernel import Sentence, SentenceSvm, SubsequenceKernel
from forecourt.llm.words import (
    TokenizedTexts,
    split_batches,
    iter_chunk_slices,
    counts_to_offsets,
    owners,
    configure_arrow_batch_size,
    concat_ranges,
)
from forecourt.sources.scratch import materialized

WordScorer = Callable[[Sequence[str]], np.ndarray]

# Longer sentences and words are split into chunks of these sizes, so that padding can't dilute toxic content.
MAX_SENTENCE_WORDS = 16
MAX_WORD_LENGTH = 32

# Toxicity density is also measured over windows of this many words, so that a long text can't dilute a toxic passage.
PASSAGE_WORDS = 300

SENTENCE_END = "."
WORD_CACHE_SIZE = 400_000

# A word scoring above this fraction of the decision threshold is rescored with each inner character deleted, and
# adjacent words that together start like a toxic word are rescored as one. The score of a reconstructed word is
# multiplied by this weight, and is used only if it still exceeds the decision threshold.
SUSPICION_THRESHOLD = 0.1
RECONSTRUCTED_WORD_WEIGHT = 0.9

# The seed scorer uses words and stems. The exponent lets one strong term outweigh many weak ones.
STEM_LENGTH = 5
SEED_SCORE_EXPONENT = 8

# A toxic document contributes its top-scoring sentence and any others that reach this margin, up to this many in total.
TOP_SENTENCE_COUNT = 8
TOP_SENTENCE_MIN_MARGIN = -0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped per class, both in documents (sampled by hash) and in sentences.

    ``passes`` is the number of rounds of labelling sentences and fitting the SVM.
    """

    documents_per_class: int = 2000
    sentences_per_class: int = 8000
    kernel: SubsequenceKernel = field(default_factory=SubsequenceKernel)
    n_landmarks: int = 384
    cost: float = 1.0
    passes: int = 3
    seed: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM and the logistic calibration weights for a text's maximum margin, toxicity density and intercept."""

    svm: SentenceSvm
    calibration: Sequence[float]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Null labels, null ids and texts without words are ignored. Identical texts are deduplicated and count
        as toxic if any of their labels is. If either class has no examples, the model scores every text as clean.
        """
        sample_df, class_counts = _sample_labelled_documents(documents, labels, config)
        with materialized(sample_df) as materialized_df:
            scored = _score_sample(
                materialized_df,
                _fit_seed_scorer(materialized_df),
                0.0,
                lambda max_margin: max_margin / 2**SEED_SCORE_EXPONENT,
                [],
            )
            if len(pc.unique(scored["toxic"])) < 2:
                return cls(SentenceSvm(config.kernel, [], [], -1.0), [0.0, 0.0, -20.0])
            clean_sentences = _collect_sentences(scored, "middle", toxic=False)
            for _ in range(max(config.passes, 1)):
                clean_sentences |= _collect_sentences(scored, "worst", toxic=False)
                svm = _fit_svm(
                    _collect_sentences(scored, "worst", toxic=True),
                    clean_sentences,
                    config,
                )
                min_margin_fn = partial(min, TOP_SENTENCE_MIN_MARGIN)
                scored = _score_sample(
                    materialized_df,
                    _make_deobfuscating_scorer(svm),
                    svm.bias,
                    min_margin_fn,
                    _get_toxic_landmarks(svm),
                )
        return cls(svm, _calibrate(scored, class_counts))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null texts and texts without words score 0."""
        configure_arrow_batch_size(SparkSession.active())
        svm = self.svm
        calibration = self.calibration
        toxic_words = _get_toxic_landmarks(self.svm)

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _make_cached_scorer(_make_deobfuscating_scorer(svm))
            for texts in batches:
                scored_chunks = (
                    _ScoredSentences.of(texts[rows], scorer, svm.bias, toxic_words)
                    for rows in iter_chunk_slices(texts)
                )
                probabilities = [
                    _sigmoid(chunk.evidence() @ calibration) * (chunk.words.counts > 0)
                    for chunk in scored_chunks
                ]
                yield pa.array(np.concatenate(probabilities).round(12))

        # Spark would re-evaluate a deterministic UDF in every filter that it pushes down.
        return toxicity.asNondeterministic()(text.cast("string"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        payload = json.loads(text)
        svm_fields = {
            **payload["svm"],
            "kernel": SubsequenceKernel(**payload["svm"]["kernel"]),
        }
        return cls(SentenceSvm(**svm_fields), payload["calibration"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, including duplicates and null ids. Empty input gives empty output."""
    return documents.select("doc_id", model.score(col("text")).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``."""
    return documents.where(model.score(col("text")) < threshold)


def tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lower-case alphanumeric words, with ``SENTENCE_END`` after each sentence or line.

    Symbols inside a word are removed, and words spelled out letter by letter are merged.
    """
    words = TokenizedTexts.split(pc.replace_substring(texts, "\n", f" {SENTENCE_END} "))
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    too_long = pc.greater(pc.utf8_length(normalised), MAX_WORD_LENGTH)
    split_words = pc.replace_substring_regex(
        normalised.filter(too_long), f".{{{MAX_WORD_LENGTH}}}", r"\0 "
    )
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(words.vocabulary, -1), pa.array(list(".!?"))
    )
    terminators = pc.if_else(ends_sentence, SENTENCE_END, "").cast(normalised.type)
    bounded = pc.replace_with_mask(normalised, too_long, split_words)
    return _merge_spelled_out_words(
        words.respell(
            pc.binary_join_element_wise(
                bounded, terminators, pa.scalar(" ", normalised.type)
            )
        )
    )


def _merge_spelled_out_words(
    words: TokenizedTexts, min_letters: int = 4
) -> TokenizedTexts:
    is_single_char = pc.and_(
        pc.equal(pc.utf8_length(words.vocabulary), 1),
        pc.not_equal(words.vocabulary, SENTENCE_END),
    )
    is_letter = is_single_char.to_numpy(zero_copy_only=False)[words.ids]
    continues_run = np.append(is_letter, False) & np.append(False, is_letter)
    continues_run[words.offsets] = False
    run_bounds = np.flatnonzero(np.diff(continues_run))
    runs = [
        (start, last + 1)
        for start, last in zip(run_bounds[::2], run_bounds[1::2])
        if last + 1 - start >= min_letters
    ]
    ids = words.ids.copy()
    keep_mask = np.ones(len(words.ids), bool)
    merged_words = []
    for start, end in runs:
        keep_mask[start:end] = False
        for first in range(start, end, MAX_WORD_LENGTH):
            ids[first], keep_mask[first] = (
                len(words.vocabulary) + len(merged_words),
                True,
            )
            merged_words.append(
                "".join(
                    words.vocabulary.take(
                        words.ids[first : min(first + MAX_WORD_LENGTH, end)]
                    ).to_pylist()
                )
            )
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(merged_words, words.vocabulary.type)]
    )
    return TokenizedTexts(vocabulary, ids, words.offsets).where(keep_mask)


@dataclass(frozen=True)
class _ScoredSentences:
    """Per-sentence margins for a batch of texts.

    Sentence ``i`` spans words ``bounds[i]:bounds[i + 1]``, and text ``j`` spans sentences ``firsts[j]:firsts[j + 1]``.
    """

    words: TokenizedTexts
    bounds: np.ndarray
    firsts: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        scorer: WordScorer,
        bias: float,
        toxic_words: Sequence[str] = (),
    ) -> _ScoredSentences:
        """Split texts into sentences and score them. ``toxic_words`` are also detected when split by a space."""
        tokens = tokenize_normalised(texts)
        is_word = tokens.ids != tokens.vocabulary.index(SENTENCE_END).as_py()
        words = tokens.where(is_word)
        breaks = np.union1d(counts_to_offsets(is_word)[:-1][~is_word], words.offsets)
        n_chunks = -(-np.diff(breaks) // MAX_SENTENCE_WORDS)
        starts = np.repeat(breaks[:-1], n_chunks) + MAX_SENTENCE_WORDS * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        bounds = np.append(starts, len(words.ids))
        scores = scorer(words.vocabulary.to_numpy(zero_copy_only=False))[words.ids]
        positions, merged_words = _find_split_toxic_words(words, toxic_words)
        merged_scores = (
            RECONSTRUCTED_WORD_WEIGHT
            * scorer(merged_words.dictionary.to_numpy(zero_copy_only=False))[
                merged_words.indices
            ]
        )
        is_split = (merged_scores > -bias) & (
            np.maximum(scores[positions], scores[positions + 1]) < merged_scores
        )
        scores[positions[is_split] + 1] = 0
        scores[positions[is_split]] = merged_scores[is_split]
        # Count each word once per sentence, so that repeating a harmless word can't add up to a toxic score.
        dedup_keys = owners(np.diff(bounds)) * len(words.vocabulary) + words.ids
        for lag in range(1, MAX_SENTENCE_WORDS):
            scores[lag:][dedup_keys[lag:] == dedup_keys[:-lag]] = 0
        return cls(
            words,
            bounds,
            np.searchsorted(starts, words.offsets),
            np.add.reduceat(scores, starts) + bias,
        )

    def evidence(self) -> np.ndarray:
        """Return each text's calibration features: maximum margin, square root of toxicity density, and intercept.

        Density distinguishes an isolated word in a long text from sustained abuse. It is the higher of the
        densities of the whole text and of its most toxic passage. One toxic sentence is discounted from each
        passage, since a long clean text is likely to contain one somewhere.
        """
        text_ids = owners(np.diff(self.firsts))
        n_texts = len(self.firsts) - 1
        clipped = np.clip(self.margins, -1, 1)
        max_margins = np.full(n_texts, -1.0)
        np.maximum.at(max_margins, text_ids, clipped)
        severity = ((clipped + 1) / 2) ** 2
        starts = self.bounds[:-1]
        ends = np.minimum(
            np.searchsorted(starts, starts + PASSAGE_WORDS), self.firsts[text_ids + 1]
        )
        # Sum each passage independently, so that a score doesn't depend on earlier texts in the batch.
        passage_sums = np.add.reduceat(
            np.append(severity, 0),
            np.column_stack([np.arange(len(ends)), ends]).ravel(),
        )[::2]
        density = np.bincount(text_ids, severity, n_texts) / (
            self.words.counts + MAX_SENTENCE_WORDS
        )
        np.maximum.at(
            density, text_ids, (passage_sums - 1) / (PASSAGE_WORDS + MAX_SENTENCE_WORDS)
        )
        density = np.minimum(100 * density, 1)
        return np.column_stack([max_margins, np.sqrt(density), np.ones(n_texts)])

    def sentence(self, index: int) -> list[str]:
        ids = self.words.ids[self.bounds[index] : self.bounds[index + 1]]
        return list(dict.fromkeys(self.words.vocabulary.take(ids).to_pylist()))


def _find_split_toxic_words(
    words: TokenizedTexts, toxic_words: Sequence[str]
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Find where a word is a prefix of a toxic word and the next word continues it; return the positions and merged pairs."""
    splits = [
        (word[:i], word[i : i + 2]) for word in toxic_words for i in range(1, len(word))
    ]
    prefixes, continuations = (
        pa.array([split[side] for split in splits], words.vocabulary.type)
        for side in (0, 1)
    )

    def find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
        return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)

    prefix_ids = find_indices(words.vocabulary, prefixes)
    continuation_ids = find_indices(
        pc.utf8_slice_codeunits(words.vocabulary, 0, 2), continuations
    )
    positions = np.flatnonzero(
        (prefix_ids >= 0)[words.ids[:-1]] & (continuation_ids >= 0)[words.ids[1:]]
    )
    pair_keys = (
        prefix_ids[words.ids[positions]] * len(splits)
        + continuation_ids[words.ids[positions + 1]]
    )
    is_match = np.isin(
        pair_keys,
        find_indices(prefixes, prefixes) * len(splits)
        + find_indices(continuations, continuations),
    )
    positions = np.setdiff1d(positions[is_match], words.offsets - 1)
    parts = (words.vocabulary.take(words.ids[positions + shift]) for shift in (0, 1))
    return (
        positions,
        pc.binary_join_element_wise(
            *parts, pa.scalar("", words.vocabulary.type)
        ).dictionary_encode(),
    )


def _make_deobfuscating_scorer(svm: SentenceSvm) -> WordScorer:
    """Build an SVM word scorer that boosts words which become toxic when one inner character is deleted."""

    def score_words(words: Sequence[str]) -> np.ndarray:
        scores = svm.word_scores(words)
        candidates = np.flatnonzero(scores > SUSPICION_THRESHOLD * -svm.bias)
        deletions = [
            (i, pos) for i in candidates for pos in range(1, len(words[i]) - 1)
        ]
        variant_scores = RECONSTRUCTED_WORD_WEIGHT * svm.word_scores(
            [words[i][:pos] + words[i][pos + 1 :] for i, pos in deletions]
        )
        is_toxic = variant_scores > -svm.bias
        np.maximum.at(
            scores,
            np.array([i for i, _ in deletions], int)[is_toxic],
            variant_scores[is_toxic],
        )
        return scores

    return score_words


def _get_toxic_landmarks(svm: SentenceSvm) -> list[str]:
    return list(compress(svm.landmarks, svm.word_scores(svm.landmarks) > -svm.bias))


def _make_cached_scorer(scorer: WordScorer) -> WordScorer:
    """Memoise a word scorer, clearing the cache once it exceeds ``WORD_CACHE_SIZE`` entries."""
    cache: dict[str, float] = {}

    def score_words(words: np.ndarray) -> np.ndarray:
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        scores = np.fromiter(map(cache.get, words, repeat(np.nan)), float, len(words))
        is_miss = np.isnan(scores)
        scores[is_miss] = scorer(words[is_miss])
        cache.update(zip(words[is_miss], scores[is_miss].tolist()))
        return scores

    return score_words


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, dict[bool, int]]:
    """Return a ``text, toxic`` sample and the number of labelled documents per class before sampling."""
    labels_df = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    labels_df = labels_df.join(documents.select("doc_id"), "doc_id", "left_semi").where(
        "toxic IS NOT NULL"
    )
    sort_key = lot(["doc_id"], config.seed, "toxicity sample")
    with materialized(labels_df) as materialized_df:
        class_dfs = {
            toxic: materialized_df.where(col("toxic") == toxic)
            for toxic in (True, False)
        }
        class_samples = [
            df.orderBy(sort_key).limit(config.documents_per_class).toArrow()
            for df in class_dfs.values()
        ]
        class_counts = {toxic: df.count() for toxic, df in class_dfs.items()}
    spark = documents.sparkSession
    sampled_labels_df = broadcast(
        spark.createDataFrame(pa.concat_tables(class_samples))
    )
    texts_df = documents.select("doc_id", col("text").cast("string")).join(
        sampled_labels_df, "doc_id"
    )
    repartitioned_df = texts_df.repartition(
        spark.sparkContext.defaultParallelism, "text"
    )
    return (
        repartitioned_df.groupBy("text").agg(F.max("toxic").alias("toxic")),
        class_counts,
    )


def _fit_seed_scorer(sample_df: DataFrame) -> WordScorer:
    """Fit a scorer on lift: how much more often a word, or its stem, occurs in toxic documents than in clean ones."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words, toxic = tokenize_normalised(chunk["text"]), chunk["toxic"].to_numpy(
                zero_copy_only=False
            )
            stems = words.respell(
                pc.utf8_replace_slice(
                    words.vocabulary, STEM_LENGTH, MAX_WORD_LENGTH, "*"
                )
            )
            for terms in (words, stems):
                vocab_size = len(terms.vocabulary)
                text_ids, term_ids = np.divmod(
                    pc.unique(owners(terms.counts) * vocab_size + terms.ids).to_numpy(),
                    max(vocab_size, 1),
                )
                counts = [
                    np.bincount(
                        term_ids[toxic[text_ids] == label], minlength=vocab_size
                    )
                    for label in (True, False)
                ]
                yield pa.record_batch(
                    [terms.vocabulary, *counts], ["clue", "in_toxic", "in_clean"]
                )

    n_toxic, n_texts = sample_df.agg(count_if("toxic"), count("*")).first()
    counts_by_term = sample_df.mapInArrow(
        count_terms, "clue string, in_toxic long, in_clean long"
    ).groupBy("clue")
    lift = F.sum("in_toxic") / (
        1 + F.sum("in_clean") * n_toxic / max(n_texts - n_toxic, 1)
    )
    # Every term in the sampled toxic documents is collected to the driver, so only the sample size bounds the result.
    lifts = dict(
        zip(
            *counts_by_term.agg(lift.alias("lift"))
            .where("lift > 0")
            .toArrow()
            .to_pydict()
            .values()
        )
    )

    def score_words(words: Sequence[str]) -> np.ndarray:
        max_lifts = [
            max(lifts.get(word, 0.0), lifts.get(f"{word[:STEM_LENGTH]}*", 0.0))
            for word in words
        ]
        return np.array(max_lifts) ** SEED_SCORE_EXPONENT

    return score_words


def _score_sample(
    sample_df: DataFrame,
    scorer: WordScorer,
    bias: float,
    min_margin_fn: Callable[[float], float],
    toxic_words: Sequence[str],
) -> pa.Table:
    """Return the label, top-scoring sentences, middle sentence and calibration features of each text that has words.

    ``min_margin_fn`` maps a text's maximum margin to the minimum that its top-scoring sentences must reach.
    """

    def build_row(
        scored: _ScoredSentences,
        toxic: bool,
        start: int,
        end: int,
        features: list[float],
    ) -> dict:
        ranked = (
            start
            + np.argsort(-scored.margins[start:end], kind="stable")[
                : TOP_SENTENCE_COUNT if toxic else 1
            ]
        )
        top_indices = ranked[
            scored.margins[ranked] >= min_margin_fn(scored.margins[ranked[0]])
        ]
        middle = scored.sentence((start + end) // 2)
        return {
            "toxic": toxic,
            "worst": list(map(scored.sentence, top_indices)),
            "middle": [middle],
            "evidence": features,
        }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_scorer = _make_cached_scorer(scorer)
        for chunk in split_batches(batches):
            scored = _ScoredSentences.of(
                chunk["text"], cached_scorer, bias, toxic_words
            )
            records = zip(
                chunk["toxic"].to_pylist(),
                scored.firsts,
                scored.firsts[1:],
                scored.evidence().tolist(),
            )
            if rows := [
                build_row(scored, *record)
                for record in compress(records, scored.words.counts)
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "toxic boolean, worst array<array<string>>, middle array<array<string>>, evidence array<double>"
    return sample_df.mapInArrow(score_batches, schema).toArrow()


def _collect_sentences(scored: pa.Table, column: str, toxic: bool) -> set[Sentence]:
    return set(
        map(
            tuple,
            pc.list_flatten(
                scored[column].filter(pc.equal(scored["toxic"], toxic))
            ).to_pylist(),
        )
    )


def _fit_svm(
    toxic: set[Sentence], clean: set[Sentence], config: TrainingConfig
) -> SentenceSvm:
    """Fit the SVM, augmented with copies of half the toxic sentences that have a character inserted into each longer word."""
    rng = random.Random(config.seed)

    def obfuscate(word: str) -> str:
        pos = rng.randrange(1, len(word))
        inserted = rng.choice(
            [word[pos], rng.choice(string.ascii_lowercase + string.digits)]
        )
        return word[:pos] + inserted + word[pos:]

    max_sentences = config.sentences_per_class
    positives, negatives = (
        rng.sample(sorted(group), min(len(group), max_sentences))
        for group in (toxic, clean)
    )
    positives += [
        [obfuscate(word) if len(word) > 3 else word for word in sentence]
        for sentence in positives[::2]
    ]
    return SentenceSvm.fit(
        positives, negatives, config.kernel, config.n_landmarks, config.cost
    )


def _calibrate(
    scored: pa.Table, class_counts: dict[bool, int], n_iterations: int = 30
) -> list[float]:
    """Fit the logistic calibration with Platt's smoothed targets, reweighting each class to its size before sampling."""
    features = np.array(scored["evidence"].to_pylist())
    toxic = scored["toxic"].to_numpy()
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    sample_weights = np.where(
        toxic, class_counts[True] / n_toxic, class_counts[False] / n_clean
    )
    weights = np.zeros(features.shape[1])
    penalty = 0.01 * np.eye(features.shape[1])
    for _ in range(n_iterations):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        weights += np.linalg.solve(
            hessian + penalty,
            sample_weights * (targets - probabilities) @ features - penalty @ weights,
        )
    return weights.round(9).tolist()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
