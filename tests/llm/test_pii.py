"""All addresses and numbers in these tests are fictional or published examples that belong to no one."""

import hashlib
import random
from collections import Counter

import pytest

from forecourt.llm import queries
from forecourt.llm.pii import find_pii, redact_pii
from tests.helpers import index_by_key, get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import LONG_TEXT, TEXTS_SCHEMA

CARD_NUMBER = "4111 1111 1111 1111"
STRUCTURED_PII_TYPES = ("email", "ip", "card", "phone")


def collect_pii_spans(table, texts: list[str | None]) -> list[list]:
    documents = table(TEXTS_SCHEMA, list(enumerate(texts))).repartition(2)
    return [row.spans for row in sorted(find_pii(documents).collect())]


def test_structured_pii_spans_match_brute_force(table):
    rng = random.Random(1)
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        "_",
        "+",
        "+1 (555)",
        "1",
        "255",
        "256",
        "0.0.",
        ".",
        "-",
        " ",
        "😀",
    ]
    fragments += [CARD_NUMBER, "0100"]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(1500)]
    texts += ["a@b.c_d@e.f", "999.1.1.1.1", "0000001.2.3.4"]
    expected = [brute_force.find_structured_pii(text) for text in texts]
    assert [
        [span[:3] for span in spans if span.kind in STRUCTURED_PII_TYPES]
        for spans in collect_pii_spans(table, texts)
    ] == expected
    assert (
        min(
            Counter(kind for spans in expected for kind, *_ in spans)[kind]
            for kind in STRUCTURED_PII_TYPES
        )
        > 10
    )


def test_matches_are_validated_by_checksum_and_scored_by_context(table):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "Amex 3782 822463 10005": [("short_card", 0.8)],
        "Amex 3782 822463 10006": [],
        "tracking 378282246310005": [],
        f"{CARD_NUMBER} 2031": [("listed_card", 0.5)],
        "SSN 078-05-1120, not 000-05-1120": [("ssn", 0.8)],
        "Call (555) 555-0100": [("local_phone", 0.6)],
        "just 555-555-0100": [],
        f"call{' ' * 40}555-555-0100": [],
        "born 29/02/2000, not 30/02/2000": [("birth_date", 0.6)],
        "on 2000-02-29": [],
        "from 2001:db8::1 at 12:30:45": [("ipv6", 0.6)],
        "version 1.2.3.4": [("ip", 0.3)],
        "192.0.2.1 is the host": [("ip", 0.9)],
    }
    assert (
        dict(
            zip(
                cases,
                (
                    [(s.kind, s.score) for s in spans]
                    for spans in collect_pii_spans(table, list(cases))
                ),
            )
        )
        == cases
    )


def test_fully_scans_texts_with_long_runs_or_many_matches(table):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    texts += ["é a@b.c " * 20_000, f"{LONG_TEXT} {CARD_NUMBER}"]
    spans_per_text = collect_pii_spans(table, texts)
    assert list(map(len, spans_per_text)) == [0, 0, 0, 1, 20_000, 1]
    assert [spans[-1].end for spans in spans_per_text[3:]] == [
        len(text.rstrip()) for text in texts[3:]
    ]


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            f"\ufeff😀 a@example.com,192.0.2.1 é {CARD_NUMBER}.",
            "\ufeff😀 [EMAIL],[IP] é [CARD].",
        ),
        ("x +15555550100@192.0.2.1.example y", "x [EMAIL] y"),
    ],
)
def test_redaction_merges_overlapping_spans(table, text, redacted):
    assert redact_pii(table(TEXTS_SCHEMA, [(1, text)])).first().text == redacted


def test_query_matches_brute_force_without_python_udfs_or_shuffle(
    spark, small_snapshot
):
    result = queries.personal_data_spans(spark, small_snapshot)
    reports_by_id = index_by_key(result, "doc_id")
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
    for row in queries.read_table(spark, small_snapshot, "documents").collect():
        spans, report = (
            brute_force.find_structured_pii(row.text),
            reports_by_id[row.doc_id],
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            report["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert report["spans"].startswith(serialized_spans)
        assert [report[f"n_{kind}"] for kind in STRUCTURED_PII_TYPES] == [
            serialized_spans.count(f"{kind}:") for kind in STRUCTURED_PII_TYPES
        ]


def test_edge_case_rows_pass_through_unchanged(odd_documents, no_documents):
    assert [row.spans for row in find_pii(odd_documents).collect()] == [[]] * 9
    assert redact_pii(odd_documents).collect() == odd_documents.collect()
    assert redact_pii(no_documents).isEmpty()
