"""Rule-based quality filtering: compute metrics once per text, then evaluate policies on a bitmask.

The quality report stores each document's metrics and a bitmask of the rules it fails. Policies are masks
over those bits, so evaluating another policy or running a rule ablation never rescans the text.
Everything is a DataFrame operation, and building the report needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.arrays import let, total

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WINDOW_WORDS = 3
MAX_RULES = 63

# Failure condition for each rule, as SQL over the metrics. A rule's position is its index in the bitmask.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "exclamatory": "100 * n_exclamations > 20 * n_words",
    "digit_heavy": "100 * n_digits > 20 * word_chars",
    "short_lines": "n_words < 4 * n_lines",
    "unpunctuated": "200 * n_stops < n_words",
}


@dataclass(frozen=True)
class QualityPolicy:
    """Keep a document if it fails no ``strict`` rule and at most ``tolerance`` of the ``lenient`` ones."""

    version: str
    strict: Sequence[str]
    lenient: Sequence[str] = ()
    tolerance: int = 1


MINIMAL_POLICY = QualityPolicy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *MINIMAL_POLICY.strict,
        "symbol_heavy",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
    ("repeated_lines", "exclamatory", "digit_heavy", "short_lines", "unpunctuated"),
)
SEVERE_POLICY = QualityPolicy("severe-1", tuple(RULES))


@dataclass(frozen=True)
class QualityReport:
    """``rows`` holds ``doc_id``, the metrics and the ``failed`` bitmask, whose metadata lists the rule names."""

    rows: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, rules: Mapping[str, str] = RULES
    ) -> QualityReport:
        """Evaluate every rule on every row and write the report as Parquet to ``path``, which must not exist.

        Duplicate rows and rows with a null id each get an entry. All metrics are 0 for a null or empty
        text, so of the default rules it fails only ``too_short``. A rule that evaluates to null passes.
        """
        if len(rules) > MAX_RULES:
            raise ValueError(f"A ledger holds at most {MAX_RULES} rules")
        failed = lit(0).cast("long")
        for bit, condition in enumerate(rules.values()):
            failed = failed.bitwiseOR(when(expr(condition), 1 << bit).otherwise(0))
        compute_quality_metrics(documents).select(
            "*", failed.alias("failed", metadata={"rules": list(rules)})
        ).write.parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityReport:
        return cls(spark.read.parquet(path))

    @property
    def rules(self) -> list[str]:
        return self.rows.schema["failed"].metadata["rules"]

    def mask(self, rule_names: Iterable[str]) -> int:
        """Return the bitmask for the given rules. Raise ``ValueError`` if a rule is not in the report."""
        rule_names = set(rule_names)
        if unknown := rule_names.difference(self.rules):
            raise ValueError(f"The ledger has no rule named {sorted(unknown)}")
        return sum(
            1 << bit for bit, name in enumerate(self.rules) if name in rule_names
        )

    def apply(self, policy: QualityPolicy = STANDARD_POLICY) -> DataFrame:
        """Return the report's rows with ``failed_rules`` (comma-separated names), ``policy`` and ``kept`` added."""
        policy_columns = {
            "policy": lit(policy.version),
            "kept": self._keeps(policy, col("failed")),
        }
        return self.rows.withColumns(
            {"failed_rules": self._names(col("failed")), **policy_columns}
        )

    def ablations(
        self,
        policies: Sequence[QualityPolicy] = (
            MINIMAL_POLICY,
            STANDARD_POLICY,
            SEVERE_POLICY,
        ),
    ) -> DataFrame:
        """Return ablation statistics for each policy and rule, or no rows if the report is empty.

        ``n_failed`` counts the documents that fail the rule, ``n_kept`` those that pass the policy, and
        ``n_recovered`` those that would also pass if the rule were removed. ``always_with`` lists the
        other rules that fail whenever this one does.
        """
        failed = col("failed")
        bit = col("bit")
        count = col("count")
        failed_without_rule = failed.bitwiseAND(bitwise_not(bit))
        rule_structs = [
            struct(lit(name).alias("rule"), lit(self.mask([name])).alias("bit"))
            for name in self.rules
        ]
        policy_structs = [
            struct(
                lit(policy.version).alias("policy"),
                self._keeps(policy, failed).alias("kept"),
                self._keeps(policy, failed_without_rule).alias("kept_without"),
            )
            for policy in policies
        ]
        bitmask_counts = self.rows.groupBy("failed").count()
        exploded = bitmask_counts.select("*", inline(array(*rule_structs))).select(
            "*", inline(array(*policy_structs))
        )
        fails_rule = failed.bitwiseAND(bit) != 0
        return exploded.groupBy("policy", "rule").agg(
            F.sum(count * fails_rule.cast("int")).alias("n_failed"),
            F.sum(count * col("kept").cast("int")).alias("n_kept"),
            F.sum(count * (col("kept_without") & ~col("kept")).cast("int")).alias(
                "n_recovered"
            ),
            self._names(bit_and(when(fails_rule, failed_without_rule))).alias(
                "always_with"
            ),
        )

    def _keeps(self, policy: QualityPolicy, failed: Column) -> Column:
        n_lenient_failures = bit_count(failed.bitwiseAND(self.mask(policy.lenient)))
        return (failed.bitwiseAND(self.mask(policy.strict)) == 0) & (
            n_lenient_failures <= policy.tolerance
        )

    def _names(self, bitmask: Column) -> Column:
        return concat_ws(
            ",",
            *(
                when(bitmask.bitwiseAND(1 << bit) != 0, name)
                for bit, name in enumerate(self.rules)
            ),
        )


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics that the quality rules refer to.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are
    ignored, and ``n_dup_lines`` counts the lines that duplicate an earlier one. ``n_repeat_words``
    counts the words covered by a trigram that occurs more than once in the text.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    normalized_text = text
    for whitespace_char in "\t\n\v\f\r":
        normalized_text = replace(normalized_text, lit(whitespace_char), lit(" "))
    tokenized = documents.select(
        "doc_id",
        array_remove(split(normalized_text, " "), "").alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
        # Stripping lowercase ASCII letters and whitespace leaves a short string, so character counts are cheap.
        regexp_replace(text, f"[a-z{WHITESPACE_CHARS}]+", "").alias("rest"),
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("rest", f"[^{char_class}]+", ""))

    word_chars = length(array_join("words", ""))
    metrics = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_letters": word_chars - count_chars(r"\P{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_exclamations": count_chars("!"),
        "n_stops": count_chars(".!?"),
    }
    return tokenized.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting finds the duplicates in O(n log n) for any text.

    N-grams are first sorted as longs, with a hash in the high bits and the position in the low bits. The
    few with a repeated hash are then sorted by their text, so hash collisions do not affect the result.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
            )
        )

    encoded_ngrams = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS), encode_ngram
    )
    candidates = _filter_repeated_keys(
        encoded_ngrams, lambda encoded: shiftright(encoded, 32)
    )
    repeated_ngrams = _filter_repeated_keys(
        transform(candidates, decode_ngram), lambda entry: entry["phrase"]
    )
    return when(
        size(words) > WINDOW_WORDS,
        let(sort_array(repeated_ngrams["start"]), count_covered_words),
    ).otherwise(0)


def _filter_repeated_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. The key must be the entries' primary sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                *(key(get(sorted_entries, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)
