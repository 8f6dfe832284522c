"""A sentence-level SVM based on the gap-weighted subsequence kernel (Lodhi et al., 2002).

Two words are similar if they share short, possibly non-contiguous character subsequences, so
``stuupid`` stays close to ``stupid``. The kernel of two sentences is the sum over all their word
pairs. A Nystroem approximation maps it to a few hundred explicit features, which reduces a sentence's
margin to a sum of per-word scores, each computed once per distinct word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pandas as pd

from forecourt.llm.words import counts_to_offsets, owners, concat_ranges

WORD_BATCH_SIZE = 1024
SENTENCE_BATCH_SIZE = 1000
MAX_NEWTON_STEPS = 100

# Each subsequence occurrence is packed into one integer sort key: word index, subsequence hash, then gap.
CODE_BITS = 44
GAP_BITS = 4

Sentence = Sequence[str]


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of two words' subsequence counts, raised to the power ``degree``.

    Subsequences have ``length`` characters, counting the boundary marker at each end of the word. They
    may skip up to ``max_gap`` characters, and each skipped character multiplies the weight by ``decay``.
    """

    length: int = 3
    max_gap: int = 2
    decay: float = 0.7
    degree: int = 3

    def __post_init__(self) -> None:
        if (
            self.length < 2
            or not 0 <= self.max_gap < 2**GAP_BITS
            or not 0 < self.decay <= 1
            or self.degree < 1
        ):
            raise ValueError(f"Unusable settings: {self}")

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.zeros((0, len(landmarks))), *self.blocks(words, landmarks)]
        )

    def blocks(
        self, words: Sequence[str], landmarks: Sequence[str]
    ) -> Iterator[np.ndarray]:
        """Yield the rows of ``matrix`` in batches of at most ``WORD_BATCH_SIZE``."""
        landmark_ids, codes, landmark_weights = self._features(landmarks)
        order = np.argsort(codes, kind="stable")
        landmark_ids = landmark_ids[order]
        landmark_weights = landmark_weights[order]
        unique_codes, code_starts, code_counts = np.unique(
            codes[order], return_index=True, return_counts=True
        )
        index = pd.Index(unique_codes)
        for batch in batched(words, WORD_BATCH_SIZE):
            word_ids, codes, word_weights = self._features(batch)
            positions = index.get_indexer(codes)
            matched = np.flatnonzero(positions >= 0)
            counts = code_counts[positions[matched]]
            entries = concat_ranges(code_starts[positions[matched]], counts)
            cells = (
                np.repeat(word_ids[matched] * len(landmarks), counts)
                + landmark_ids[entries]
            )
            products = (
                np.repeat(word_weights[matched], counts) * landmark_weights[entries]
            )
            cosines = np.bincount(cells, products, len(batch) * len(landmarks)).reshape(
                len(batch), len(landmarks)
            )
            yield math.prod([cosines] * self.degree)

    def _features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse word vectors as word indices, subsequence hashes and weights."""
        delimited = "".join(f"^{word}$" for word in words)
        chars = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        char_word_ids = owners(
            np.fromiter(map(len, words), np.int64, len(words)) + 2
        ).astype(np.uint64)
        occurrences = []
        for shifts in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            n_starts = max(len(chars) - shifts[-1], 0)
            codes = np.zeros(n_starts, np.uint64)
            for shift in (0, *shifts):
                codes += chars[shift : shift + n_starts]
                codes *= 0x9E3779B97F4A7C15
            packed = (
                char_word_ids[:n_starts] << CODE_BITS | codes >> 64 - CODE_BITS
            ) << GAP_BITS | shifts[-1] + 1 - self.length
            occurrences.append(
                packed[char_word_ids[:n_starts] == char_word_ids[shifts[-1] :]]
            )
        packed = np.sort(np.concatenate(occurrences)).view(np.int64)
        group_starts = np.flatnonzero(np.diff(packed >> GAP_BITS, prepend=-1))
        weights = np.add.reduceat(
            (self.decay ** np.arange(2.0**GAP_BITS))[packed & 2**GAP_BITS - 1],
            group_starts,
        )
        word_ids = packed[group_starts] >> CODE_BITS + GAP_BITS
        codes = packed[group_starts] >> GAP_BITS & 2**CODE_BITS - 1
        return (
            word_ids,
            codes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


@dataclass(frozen=True)
class SentenceSvm:
    """A binary sentence classifier. The margin is ``bias`` plus the sum of ``word_scores``; above 0 is the positive class."""

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    weights: Sequence[float]
    bias: float

    @classmethod
    def fit(
        cls,
        positives: Sequence[Sentence],
        negatives: Sequence[Sentence],
        kernel: SubsequenceKernel = SubsequenceKernel(),
        n_landmarks: int = 384,
        cost: float = 1.0,
    ) -> SentenceSvm:
        """Train on non-empty sentences of both classes, with the squared hinge loss weighted by ``cost``."""
        landmarks = _select_landmarks(positives, negatives, kernel, n_landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )

        def embed(sentences: Sequence[Sentence]) -> np.ndarray:
            ids, words = pd.factorize(
                np.array([word for sentence in sentences for word in sentence], object)
            )
            kernel_matrix = kernel.matrix(words, landmarks)
            offsets = counts_to_offsets([len(sentence) for sentence in sentences])
            sums = np.array(
                [
                    kernel_matrix[word_ids].sum(axis=0)
                    for word_ids in np.split(ids, offsets[1:-1])
                ]
            )
            return np.column_stack([sums @ whitening, np.ones(len(sentences))])

        embedded = (
            row
            for batch in batched([*positives, *negatives], SENTENCE_BATCH_SIZE)
            for row in embed(batch)
        )
        features = np.fromiter(
            embedded, (float, whitening.shape[1] + 1), len(positives) + len(negatives)
        )
        *weights, bias = _fit_primal_svm(
            features, np.repeat([1.0, -1.0], [len(positives), len(negatives)]), cost
        )
        return cls(kernel, landmarks, (whitening @ weights).tolist(), float(bias))

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        weights = np.array(self.weights)
        return np.concatenate(
            [
                [],
                *(
                    block @ weights
                    for block in self.kernel.blocks(words, self.landmarks)
                ),
            ]
        )


def _select_landmarks(
    positives: Sequence[Sentence],
    negatives: Sequence[Sentence],
    kernel: SubsequenceKernel,
    n_landmarks: int,
) -> list[str]:
    """Select the words most indicative of the positive class, plus as many hard negatives (frequent, similar words).

    Discriminative words are rare, so uniformly sampled landmarks would nearly all be irrelevant.
    """
    pos_counts, neg_counts = (
        Counter(word for sentence in group for word in set(sentence))
        for group in (positives, negatives)
    )
    class_ratio = len(positives) / len(negatives)
    top_words = sorted(
        pos_counts,
        key=lambda word: (
            -pos_counts[word] / (1 + neg_counts[word] * class_ratio),
            word,
        ),
    )[: n_landmarks // 2]
    candidates = sorted(neg_counts.keys() - top_words)
    similarity = np.concatenate(
        [[], *(block.max(axis=1) for block in kernel.blocks(candidates, top_words))]
    )
    confusion = similarity**2 * np.array([neg_counts[word] for word in candidates])
    return top_words + [
        candidates[i]
        for i in np.argsort(-confusion, kind="stable")[: n_landmarks - len(top_words)]
    ]


def _fit_primal_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Solve the primal by Newton's method (Chapelle, 2007); each step is a ridge regression on the rows inside the margin."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.square(np.maximum(1 - labels * (features @ weights), 0)).sum()
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        in_margin = labels * (features @ weights) < 1
        blocks = (
            features[list(indices)]
            for indices in batched(np.flatnonzero(in_margin), SENTENCE_BATCH_SIZE)
        )
        hessian = sum(
            (rows.T @ rows for rows in blocks), np.eye(len(weights)) / (2 * cost)
        )
        step = np.linalg.solve(hessian, (labels * in_margin) @ features) - weights
        while objective(weights + step) > objective(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError("The support vector machine didn't converge")
