"""PII detection and redaction using regex matching, checksum validation and context-based scoring.

Everything is a column expression, so a scan needs no shuffle and no Python on the executors. The
patterns use possessive quantifiers and match only from the start of a run, which keeps time linear and
stack depth constant on long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    try_to_date,
    when,
)

from forecourt.llm.arrays import to_code_points, slice_code_points, let, total
from forecourt.llm.spans import find_matches, redact

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is not PII, such as an order or version number.
NON_PII_CONTEXT_WORDS = (
    "version",
    "build",
    "serial",
    "order",
    "invoice",
    "tracking",
    "isbn",
    "sku",
    "part",
)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one type of PII.

    A match of ``pattern`` that passes ``is_valid`` gets the base ``score``. A ``context`` word within
    ``CONTEXT_CHARS`` characters raises the score by ``CONTEXT_WEIGHT``, and a word from
    ``NON_PII_CONTEXT_WORDS`` lowers it by the same amount. Spans below the threshold are dropped unless
    ``always`` is set. ``needs`` is a prefilter: a character that every match contains, or None if every
    match contains a digit.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    is_valid: Callable[[Column], Column] | None = None
    always: bool = False
    needs: str | None = None


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in the value pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, position: Column) -> Column:
        number = F.ascii(digit) - ord("0")
        return (
            when(position % 2 == 0, number)
            .when(number < 5, number * 2)
            .otherwise(number * 2 - 9)
        )

    return (
        total(
            transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), weight_digit)
        )
        % 10
        == 0
    )


def passes_mod97(value: Column) -> Column:
    """Return whether an IBAN passes the mod-97 checksum (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: regexp_count(value, lit("[0-9]")).between(
        min_digits, max_digits
    )


def _is_card_number(value: Column) -> Column:
    return _digit_count_validator(16, 19)(value) & passes_luhn(value)


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _is_date(value: Column) -> Column:
    date_formats = ("yyyy-M-d", "d-M-yyyy", "M-d-yyyy")
    return coalesce(
        *(try_to_date(translate(value, "./", "--"), fmt) for fmt in date_formats)
    ).isNotNull()


def _iban_pattern() -> str:
    # European country codes, keyed by IBAN length.
    countries_by_length = {
        15: "NO",
        16: "BE",
        18: "DK|FI|NL",
        19: "SI",
        20: "AT|EE|LT|LU",
        21: "CH|HR|LI|LV",
        22: "BG|DE|GB|IE|RS",
        24: "CZ|ES|RO|SE|SK",
        25: "PT",
        26: "IS|TR",
        27: "FR|GR|IT|MC",
        28: "CY|HU|PL",
        29: "UA",
        31: "MT",
    }
    country_patterns = [
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in countries_by_length.items()
    ]
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join(country_patterns)}|[A-Z0-9]{{15,34}})\b"


CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "payment",
)
PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")
IP_CONTEXT_WORDS = ("ip", "address", "host", "client", "login")

RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        ("email", "mail", "contact", "write"),
        always=True,
        needs="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        IP_CONTEXT_WORDS,
        _has_valid_octets,
        always=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        CARD_CONTEXT_WORDS,
        _is_card_number,
        always=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        PHONE_CONTEXT_WORDS,
        _digit_count_validator(8, 15),
        always=True,
        needs="+",
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        0.8,
        ("iban", "bank", "account", "transfer"),
        passes_mod97,
    ),
    Recogniser(
        "short_card",
        r"[34](?<![0-9][ -]?[34])(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        0.5,
        CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    # Catch card numbers adjacent to another number, which the "card" pattern matches as one long run.
    Recogniser(
        "listed_card",
        r"[0-9](?<![0-9]{2})(?:(?<=[0-9][ -][0-9])[0-9]{3}(?:[ -]?[0-9]{4}){3}(?![0-9])"
        r"|[0-9]{3}(?:[ -]?[0-9]{4}){3}(?=[ -][0-9]))",
        0.5,
        CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        ("ssn", "social security", "taxpayer"),
        _is_valid_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(]|[0-9)][ .-]?)\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}\b",
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "birth_date",
        r"(?=[0-9])\b(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})\b",
        0.3,
        ("born", "birth", "birthday", "dob"),
        _is_date,
    ),
    Recogniser(
        "ipv6",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?:(?::[0-9a-f]{1,4}){7}|(?::[0-9a-f]{1,4}){0,5}:(?::[0-9a-f]{1,4}){1,6})(?![\w:])",
        0.6,
        IP_CONTEXT_WORDS,
        needs=":",
    ),
)


def personal_data(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> Column:
    """Return a text's PII spans (``kind, start, end, score``), ordered by recogniser and then by start.

    Recognisers run independently, so spans of different kinds may overlap. A match that fails
    validation is discarded entirely. A null or empty text has no spans.
    """

    def run_recognisers(has_digit: Column) -> Column:
        return concat(
            *(
                _score_matches(text, has_digit, recogniser, threshold)
                for recogniser in recognisers
            )
        )

    return let(text.rlike("[0-9]"), run_recognisers)


def find_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, spans`` for every row, including duplicates and rows with a null id."""
    return documents.select(
        "doc_id", personal_data(col("text"), recognisers, threshold).alias("spans")
    )


def redact_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace the PII in each row's text with placeholders such as ``[EMAIL]``.

    Other columns and texts without PII are unchanged.
    """
    return documents.withColumn(
        "text", redact(col("text"), personal_data(col("text"), recognisers, threshold))
    )


def _score_matches(
    text: Column, has_digit: Column, recogniser: Recogniser, threshold: float
) -> Column:
    valid_matches = find_matches(
        text,
        recogniser.pattern,
        text.contains(recogniser.needs) if recogniser.needs else has_digit,
    )
    if recogniser.is_valid:
        valid_matches = F.filter(
            valid_matches, lambda match: recogniser.is_valid(match["value"])
        )

    def build_span(code_points: Column, match: Column) -> Column:
        start, end = match["start"], match["end"]
        left_context = slice_code_points(
            code_points, greatest(start - CONTEXT_CHARS, lit(0)), start
        )
        context = concat_ws(
            " ", left_context, slice_code_points(code_points, end, end + CONTEXT_CHARS)
        )
        context_signal = let(
            context,
            lambda ctx: _contains_any_word(ctx, recogniser.context)
            - _contains_any_word(ctx, NON_PII_CONTEXT_WORDS),
        )
        score = F.round(
            greatest(
                lit(0.0),
                least(lit(1.0), context_signal * CONTEXT_WEIGHT + recogniser.score),
            ),
            6,
        )
        kind = lit(recogniser.kind)
        return struct(
            kind.alias("kind"),
            start.alias("start"),
            end.alias("end"),
            score.alias("score"),
        )

    def build_spans(matches: Column) -> Column:
        code_points = when(size(matches) > 0, to_code_points(text))
        return let(
            code_points,
            lambda points: transform(matches, lambda match: build_span(points, match)),
        )

    spans = let(valid_matches, build_spans)
    return (
        spans
        if recogniser.always
        else F.filter(spans, lambda span: span["score"] >= threshold)
    )


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Return 1 if the text contains any of the words (case-insensitive), otherwise 0."""
    alternation = "|".join(rf"\Q{word}\E" for word in words)
    return text.rlike(rf"(?iu)\b(?:{alternation})\b").cast("int") if words else lit(0)
