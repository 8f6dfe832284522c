"""Column expressions for locating, formatting and redacting regular-expression matches.

A span is a struct with at least ``kind``, ``start`` and ``end``. Offsets are zero-based and measured
in code points, and ``end`` is exclusive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    printf,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from forecourt.llm.arrays import to_code_points, slice_code_points, let, prefix_sums

MATCHES_SCHEMA = "array<struct<value:string,start:int,end:int>>"


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return ``value, start, end`` for the leftmost non-overlapping matches, which must not be empty.

    ``prefilter`` is a cheap predicate that must hold for every text with a match; other texts are skipped.
    Offsets are derived from the lengths of the matches and the gaps between them, so the text is
    scanned at most twice regardless of the number of matches.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return when(size(values) > 0, zip_with(values, ends, _match_struct))

    matches = let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
    return coalesce(
        matches if prefilter is None else when(prefilter, matches),
        array().cast(MATCHES_SCHEMA),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` strings, preserving their order."""
    parts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(parts, ",")


def count_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """

    def replace_spans(code_points: Column, merged_spans: Column) -> Column:
        def previous_end(i: Column) -> Column:
            return coalesce(get(merged_spans, i - 1)["end"], lit(0))

        def build_segment(span: Column, i: Column) -> Column:
            return concat(
                slice_code_points(code_points, previous_end(i), span["start"]),
                printf(lit("[%S]"), span["kind"]),
            )

        suffix = substr(text, previous_end(size(merged_spans)) + 1)
        return concat(array_join(transform(merged_spans, build_segment), ""), suffix)

    def apply_redactions(matches: Column) -> Column:
        redacted = let(
            _merge_overlapping_spans(matches),
            lambda merged: let(
                to_code_points(text), lambda chars: replace_spans(chars, merged)
            ),
        )
        return when(size(matches) > 0, redacted).otherwise(text)

    return let(spans, apply_redactions)


def _match_struct(value: Column, end: Column) -> Column:
    return struct(
        value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans into sorted, disjoint intervals, each with the kind of its first span."""

    def merge_sorted(by_start: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, span i begins a new interval if i ends are at or before its start.
        indices = sequence(lit(0), size(by_start) - 1)
        first_indices = F.filter(
            indices, lambda i: (i == 0) | (get(ends, i - 1) <= by_start[i]["start"])
        )

        def build_interval(first: Column, next_first: Column) -> Column:
            end = ends[coalesce(next_first, size(ends)) - 1]
            return struct(
                *(by_start[first][name].alias(name) for name in ("kind", "start")),
                end.alias("end")
            )

        return let(
            first_indices,
            lambda firsts: transform(
                firsts, lambda first, i: build_interval(first, get(firsts, i + 1))
            ),
        )

    def to_sort_key(span: Column) -> Column:
        # Negate the end so that the longest span sorts first among those with the same start.
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("brevity"),
            span["kind"].alias("kind"),
        )

    sorted_spans = sort_array(transform(spans, to_sort_key))
    return let(
        sorted_spans,
        lambda by_start: let(
            sort_array(spans["end"]), lambda ends: merge_sorted(by_start, ends)
        ),
    )
