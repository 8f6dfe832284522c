"""Secret detection using fixed patterns and a classifier for random-looking tokens.

Two character-level Markov models, one for secrets and one for ordinary identifiers, are trained on labelled
samples. A token's score (``evidence``) is its log-likelihood ratio under the two, and the threshold is
calibrated on held-out samples. Training and scanning use DataFrame operations, and scanning needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    expr,
    floor,
    get,
    greatest,
    initcap,
    instr,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from forecourt.functions.draws import uniform
from forecourt.llm.arrays import let
from forecourt.llm.spans import find_matches, redact
from forecourt.sources.scratch import materialized

# Each alphabet character has its own state. One extra state covers all other characters and the start of a token.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
OTHER_STATE = "^"
STATES = OTHER_STATE + ALPHABET

# Maps each state to its character class: lowercase, uppercase or digits. Any other state is its own class.
STATE_CLASSES = {state: state for state in STATES}
STATE_CLASSES |= {
    state: chars
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    for state in chars
}

MIN_TOKEN_LENGTH = 16
TOKEN_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}+={{0,2}}"

# Patterns reported regardless of model score: a value assigned to a credential-like name, a cloud access
# key id, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
    r"([A-Za-z0-9+/_.=-]++)",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
MIN_ASSIGNED_VALUE_LENGTH = 6
RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretModel:
    """Markov classifier that distinguishes secrets from ordinary identifiers.

    ``log_ratios[a * len(STATES) + b]`` is the log-likelihood ratio of the transition from state ``a`` to ``b``.
    A token is a secret if it scores at least ``least_evidence`` in total and ``least_per_char`` per character.
    """

    log_ratios: Sequence[float]
    least_evidence: float = 12.0
    least_per_char: float = 0.5

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        backoff: float = 0.3,
        holdout_fraction: float = 0.2,
        seed: int = 1,
    ) -> SecretModel:
        """Train a model and calibrate it on a holdout split. Duplicate samples are assigned to the same split."""
        is_held_out = uniform(["sample"], seed, "calibration") < holdout_fraction
        with materialized(samples.select("sample", "is_secret")) as stored:
            return cls.train(stored.where(~is_held_out), backoff=backoff).calibrated(
                stored.where(is_held_out)
            )

    @classmethod
    def train(
        cls, samples: DataFrame, smoothing: float = 0.5, backoff: float = 0.0
    ) -> SecretModel:
        """Train both Markov models on all rows of ``sample`` (a string) and ``is_secret``.

        Rows with nulls are ignored, and duplicates are counted each time. ``smoothing`` is added to every
        transition count, so with no samples every token scores zero. ``backoff`` is the weight given to
        transitions between ``STATE_CLASSES``; without it, identifiers in unseen languages would look random.
        """
        states = concat(
            lit(OTHER_STATE), regexp_replace("sample", f"[^{ALPHABET}]", OTHER_STATE)
        )
        sequences = samples.select(
            col("is_secret").cast("boolean"), states.alias("states")
        ).where("length(states) > 1")
        transitions = sequences.selectExpr(
            "*", "explode(sequence(1, length(states) - 1)) AS place"
        )
        counts_df = transitions.groupBy(
            "is_secret", expr("substring(states, place, 2)")
        ).count()
        counts = {
            (is_secret, bigram): count
            for is_secret, bigram, count in counts_df.collect()
        }

        def compute_log_probs(is_secret: bool) -> list[float]:
            smoothed = {
                (a, b): counts.get((is_secret, a + b), 0) + smoothing
                for a, b in product(STATES, STATES)
            }
            return list(map(math.log, _transition_probabilities(smoothed, backoff)))

        return cls(
            [
                secret - non_secret
                for secret, non_secret in zip(
                    compute_log_probs(True), compute_log_probs(False)
                )
            ]
        )

    def calibrated(self, holdout: DataFrame, error_rate: float = 0.001) -> SecretModel:
        """Return a copy with ``least_per_char`` calibrated on held-out samples, in steps of 0.01.

        Secrets look alike across corpora and identifiers don't, so this picks the highest threshold with a
        false negative rate of at most ``error_rate``, then raises it if the false positive rate exceeds that.
        Samples too short to be tokens are ignored. The model is unchanged if either class is missing.
        """
        sample = col("sample")
        score_bin = floor(100 * self.evidence(sample) / length(sample)).alias("level")
        binned = holdout.where(length(sample) >= MIN_TOKEN_LENGTH).select(
            col("is_secret").cast("boolean"), score_bin
        )
        bin_counts = sorted(
            binned.dropna().groupBy("is_secret", "level").count().collect()
        )
        positives, negatives = (
            [row[1:] for row in bin_counts if row.is_secret == label]
            for label in (True, False)
        )
        if not (positives and negatives):
            return self
        return replace(
            self,
            least_per_char=max(
                _histogram_quantile(positives, error_rate),
                _histogram_quantile(negatives[::-1], error_rate) + 1,
            )
            / 100,
        )

    def evidence(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats, which is positive if the token looks random."""
        # A single constant-folded string is much faster for Spark to plan than thousands of literals.
        log_ratios = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, index: acc + log_ratios[index],
        )


def generate_training_samples(
    documents: DataFrame, sample_size: int = 500, seed: int = 1
) -> DataFrame:
    """Generate synthetic ``sample, is_secret`` rows for a corpus without hand-labelled data.

    Negative samples are phrases from the corpus formatted in common identifier styles, so that its
    languages don't look random. Positive samples are hashes in common key encodings. The phrases come
    from about ``sample_size`` documents, sampled by hash.
    """
    texts = documents.select("doc_id", "text")
    sampled = texts.where(
        uniform(texts.columns, seed, "samples") * texts.count() < sample_size
    )
    matches = regexp_extract_all(
        lower("text"), lit(r"\b[a-z]{1,30}(?: [a-z]{1,30}){0,3}\b"), 0
    )
    phrases = sampled.select("doc_id", posexplode(matches).alias("place", "phrase"))
    hashed = phrases.select(
        "phrase", sha2(concat_ws(":", lit(seed), *phrases.columns), 256).alias("bits")
    )
    phrase, digest = col("phrase"), col("bits")

    def join_words(text: Column, separator: str) -> Column:
        return F.replace(text, lit(" "), lit(separator))

    def choose_by_hash(*choices: Column) -> Column:
        return elt(pmod(F.hash(digest), lit(len(choices))) + 1, *choices)

    number = pmod(xxhash64(digest), lit(2100)).cast("string")
    identifier = choose_by_hash(
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(upper(phrase), separator) for separator in ("", "_")),
        join_words(initcap(phrase), ""),
        concat(join_words(initcap(phrase), ""), number),
        concat_ws("_", join_words(phrase, "_"), number, reverse(number)),
        concat_ws("-", number, reverse(number), join_words(phrase, "-")),
    )
    base64 = F.base64(unhex(digest))
    url_safe = translate(base64, "+/=", "-_")
    alphanumeric = translate(base64, "+/=", "")
    secret = choose_by_hash(
        digest,
        upper(digest),
        base64,
        url_safe,
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    return hashed.select(
        stack(lit(2), identifier, lit(False), secret, lit(True)).alias(
            "sample", "is_secret"
        )
    )


def detect_secret_spans(text: Column, model: SecretModel) -> Column:
    """Return the ``kind, start, end, evidence`` spans of secrets in a text, sorted by start, then pattern order.

    ``kind`` is a key of ``SECRET_PATTERNS`` or ``random``: a token of 16 or more characters that meets the
    model's thresholds, unless a fixed pattern matches the same span. Null or empty text has no spans.
    """
    patterns = {**SECRET_PATTERNS, RANDOM_KIND: TOKEN_PATTERN}
    prefilters = {
        "assign": text.contains(":") | text.contains("="),
        "access": text.contains("AKIA"),
    }

    def find_candidates(rank: int, kind: str) -> Column:
        def add_rank(match: Column) -> Column:
            fields = {
                "start": match["start"],
                "rank": lit(rank),
                "end": match["end"],
                "value": match["value"],
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        def is_long_enough(match: Column) -> Column:
            return (
                length(regexp_extract(match["value"], patterns[kind], 1))
                >= MIN_ASSIGNED_VALUE_LENGTH
            )

        matches = find_matches(text, patterns[kind], prefilters.get(kind))
        return transform(
            F.filter(matches, is_long_enough) if kind == "assign" else matches, add_rank
        )

    def score_match(match: Column) -> Column:
        return struct(
            lit(list(patterns))[match["rank"]].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            model.evidence(match["value"]).alias("evidence"),
        )

    def filter_secrets(spans: Column) -> Column:
        def is_secret(span: Column, i: Column) -> Column:
            threshold = greatest(
                lit(model.least_evidence),
                (span["end"] - span["start"]) * model.least_per_char,
            )
            preceding = array(
                *(get(spans, i - offset - 1) for offset in range(len(SECRET_PATTERNS)))
            )
            same_start = F.filter(
                preceding, lambda other: other["start"] == span["start"]
            )
            is_duplicate = array_contains(same_start["end"], span["end"])
            return (span["kind"] != RANDOM_KIND) | (
                (span["evidence"] >= threshold) & ~is_duplicate
            )

        return F.filter(spans, is_secret)

    candidates = sort_array(
        concat(*(find_candidates(rank, kind) for rank, kind in enumerate(patterns)))
    )
    return let(transform(candidates, score_match), filter_secrets)


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id, spans`` for every row, including duplicates and rows with a null id."""
    return documents.select(
        "doc_id", detect_secret_spans(col("text"), model).alias("spans")
    )


def redact_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Replace secrets in ``text`` with tags such as ``[HEX]``, preserving all rows and other columns."""
    return documents.withColumn(
        "text", redact(col("text"), detect_secret_spans(col("text"), model))
    )


def _transition_probabilities(
    counts: Mapping[tuple[str, str], float], backoff: float
) -> list[float]:
    """Return the probability of each transition given its source state, in the order of ``counts``."""
    state_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (a, b), count in counts.items():
        state_totals[a] += count
        class_totals[STATE_CLASSES[a]] += count
        class_transitions[STATE_CLASSES[a], STATE_CLASSES[b]] += count / len(
            STATE_CLASSES[b]
        )
    return [
        (1 - backoff) * count / state_totals[a]
        + backoff
        * class_transitions[STATE_CLASSES[a], STATE_CLASSES[b]]
        / class_totals[STATE_CLASSES[a]]
        for (a, b), count in counts.items()
    ]


def _histogram_quantile(histogram: Sequence[tuple[int, int]], fraction: float) -> int:
    """Return the first bin at which the cumulative count exceeds ``fraction`` of the total."""
    bins, counts = zip(*histogram)
    cutoff = fraction * sum(counts)
    return next(
        value
        for value, cumulative in zip(bins, accumulate(counts))
        if cumulative > cutoff
    )


def _transition_indices(token: Column) -> Column:
    """Return ``previous state * len(STATES) + state`` for each character."""
    chars = regexp_extract_all(token, lit("(?s)."), 0)
    states = transform(chars, lambda char: instr(lit(ALPHABET), char))

    def encode_transitions(sequence: Column) -> Column:
        return transform(
            sequence,
            lambda state, i: coalesce(get(sequence, i - 1), lit(0)) * len(STATES)
            + state,
        )

    return let(states, encode_transitions)
