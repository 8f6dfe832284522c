"""All keys and passwords in these tests are fake."""

import builtins
import hashlib
import math
import random
import re
import string
import unittest
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forecourt.llm import queries
from forecourt.llm.secret_scan import (
    SECRET_PATTERNS,
    STATES,
    SecretModel,
    generate_training_samples,
    find_secrets,
    redact_secrets,
)
from tests.helpers import index_by_key, get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, TEXTS_SCHEMA, VOCABULARY, generate_text

SAMPLES_SCHEMA = "sample string, is_secret boolean"


@pytest.fixture(scope="module")
def model(table) -> SecretModel:
    return SecretModel.train(
        generate_training_samples(
            table(TEXTS_SCHEMA, [(n, generate_text(300, n)) for n in range(100)])
        )
    )


def collect_secret_spans(table, model: SecretModel, texts: list[str]) -> list[list]:
    documents = table(TEXTS_SCHEMA, list(enumerate(texts))).repartition(2)
    return [row.spans for row in sorted(find_secrets(documents, model).collect())]


def reference_log_likelihood_ratio(model: SecretModel, token: str) -> float:
    return sum(
        model.log_ratios[a * len(STATES) + b]
        for a, b in pairwise([0, *map(STATES.index, token)])
    )


def test_evidence_is_log_ratio_of_smoothed_transition_probabilities(spark, table):
    samples = [
        ("ab", True),
        ("ab", True),
        ("aé", False),
        (None, True),
        ("", False),
        ("zz", None),
    ]
    trained_model = SecretModel.train(table(SAMPLES_SCHEMA, samples), smoothing=1)
    n = len(STATES)
    start_ratio = (3 / (n + 2)) / (2 / (n + 1))
    transition_ratio = (3 / (n + 2)) / (1 / (n + 1))
    assert spark.range(1).select(trained_model.evidence(lit("ab"))).first()[
        0
    ] == pytest.approx(math.log(start_ratio * transition_ratio))


def test_distinguishes_unseen_random_strings_from_unseen_identifiers(table, model):
    rng = random.Random(1)
    ascii_words = [word for word in VOCABULARY if word.isascii()]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=20 + n % 30))
        for n in range(200)
    ]
    identifiers = [
        rng.choice(["", "_", "-"]).join(
            map(rng.choice([str, str.title]), rng.sample(ascii_words, 4))
        )
        for _ in range(200)
    ]
    spans_per_text = collect_secret_spans(
        table, model, [f'é use("{token}");' for token in keys + identifiers]
    )
    assert (
        sum(
            [span[:3] for span in spans] == [("random", 7, 7 + len(key))]
            for key, spans in zip(keys, spans_per_text)
        )
        >= 190
    )
    assert sum(map(bool, spans_per_text[200:])) <= 4


def test_real_identifiers_are_rarely_flagged_despite_out_of_domain_training_corpus(
    spark, table, small_snapshot
):
    fitted_model = SecretModel.fit(
        generate_training_samples(
            queries.read_table(spark, small_snapshot, "documents")
        )
    )
    identifiers = sorted(
        {
            name
            for namespace in (builtins, unittest.TestCase, DataFrame, F)
            for name in dir(namespace)
            if name[15:]
        }
    )
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24 + n % 30))
        for n in range(300)
    ]
    flagged = list(
        map(bool, collect_secret_spans(table, fitted_model, keys + identifiers))
    )
    assert (
        sum(flagged[:300]) >= 290
        and len(identifiers) > 100
        and sum(flagged[300:]) <= len(identifiers) / 100
    )


def test_calibration_prefers_false_negatives_to_false_positives(table):
    # Only digits contribute to the score, so a sample's per-character score is its fraction of digits.
    digit_model = SecretModel(
        [float(next_state.isdigit()) for _ in STATES for next_state in STATES]
    )

    def calibrate_threshold(
        secret_digits: list[int], non_secret_digits: list[int], error_rate: float = 0.0
    ) -> float:
        digits_by_label = {True: secret_digits, False: non_secret_digits}
        rows = [
            (("7" * n).ljust(16, "x"), label)
            for label, digit_counts in digits_by_label.items()
            for n in digit_counts
        ]
        edge_case_rows = [(None, True), ("", False), ("77", False), ("x" * 16, None)]
        return digit_model.calibrated(
            table(SAMPLES_SCHEMA, rows + edge_case_rows), error_rate
        ).least_per_char

    assert calibrate_threshold([4, 12, 12, 16], [0, 1]) == 0.25
    assert calibrate_threshold([4, 12, 12, 16], [0, 1], error_rate=0.25) == 0.75
    assert calibrate_threshold([4, 12, 12, 16], [0, 8]) == 0.51
    assert calibrate_threshold([4], []) == digit_model.least_per_char


def test_model_detected_spans_match_brute_force(table, model):
    rng = random.Random(3)
    strict_model = replace(model, least_evidence=20.0, least_per_char=0.9)
    characters = [*string.ascii_letters, *string.digits, *"+/_-= é"]
    texts = [
        "".join(rng.choices([*characters, *VOCABULARY[: n % 11]], k=n % 60))
        for n in range(400)
    ]
    candidates = [
        list(re.finditer(r"[A-Za-z0-9+/_-]{16,}={0,2}", text)) for text in texts
    ]
    expected = [
        [
            m.span()
            for m in matches
            if reference_log_likelihood_ratio(model, m[0]) >= max(20, 0.9 * len(m[0]))
        ]
        for matches in candidates
    ]
    assert [
        [s[1:3] for s in spans if s.kind == "random"]
        for spans in collect_secret_spans(table, strict_model, texts)
    ] == expected
    assert 0 < sum(map(len, expected)) < sum(map(len, candidates))


def test_pattern_detected_spans_match_brute_force(table, model):
    rng = random.Random(1)
    fragments = ["ToKen", "api_key", "passwd", "ſecret", '"', "=", "=", ": ", " "]
    fragments += ["AKIA", "ABCDEFGH23", "0123456789ab", "x.y", "😀"]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(1500)]
    expected = [brute_force.find_secrets_by_pattern(text) for text in texts]
    assert [
        [s[:3] for s in spans if s.kind in SECRET_PATTERNS]
        for spans in collect_secret_spans(table, model, texts)
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == SECRET_PATTERNS.keys()


def test_secret_at_end_of_long_text_is_reported_once_and_redacted(table, model):
    digest = hashlib.sha1(b"made up").hexdigest()
    (spans,) = collect_secret_spans(table, model, [f"{LONG_TEXT} {digest}"])
    assert [span[:3] for span in spans] == [
        ("hex", len(LONG_TEXT) + 1, len(LONG_TEXT) + 41)
    ]
    redacted = redact_secrets(
        table(TEXTS_SCHEMA, [(1, f'set token = "{digest}" or {digest.upper()}')]), model
    )
    assert redacted.first().text == 'set [ASSIGN]" or [RANDOM]'


def test_query_matches_brute_force_without_python_udfs_or_shuffle(
    spark, small_snapshot
):
    result = queries.secret_spans(spark, small_snapshot)
    reports_by_id = index_by_key(result, "doc_id")
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
    for row in queries.read_table(spark, small_snapshot, "documents").collect():
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_secrets_by_pattern(row.text)
        )
        assert (
            reports_by_id[row.doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert [reports_by_id[row.doc_id][f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            serialized_spans.count(kind) for kind in SECRET_PATTERNS
        ]


def test_edge_case_rows_support_training_and_pass_through_unchanged(
    odd_documents, no_documents
):
    trained_model = SecretModel.fit(generate_training_samples(odd_documents))
    assert [
        row.spans for row in find_secrets(odd_documents, trained_model).collect()
    ] == [[]] * 9
    assert (
        redact_secrets(odd_documents, trained_model).collect()
        == odd_documents.collect()
    )
    untrained_model = SecretModel.fit(generate_training_samples(no_documents))
    assert (
        not any(untrained_model.log_ratios)
        and find_secrets(no_documents, untrained_model).isEmpty()
    )
