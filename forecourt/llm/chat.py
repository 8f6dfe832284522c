"""Render normalized chat turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from forecourt.llm.arrays import to_code_points, slice_code_points, let, prefix_sums
from forecourt.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text, ``end`` and a newline.

    Backslashes and the start and end markers are escaped as ``\\0``, ``\\1`` and ``\\2``. In roles, the separator
    is also escaped as ``\\3``. This prevents content from opening or closing a turn and keeps rendering reversible.
    The loss mask covers the text of turns whose role is in ``loss_roles``.
    """

    start: str = "<turn>"
    end: str = "</turn>"
    separator: str = "\n"
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.start, self.end, self.separator)
        has_nested = any(first in second for first, second in permutations(markers, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(markers, repeat=2)
            for i in range(1, len(a))
        )
        if (
            has_nested
            or has_overlap
            or any(re.search(r"^[0-3]|\\", marker) for marker in markers)
            or self.end[0] == "\n"
        ):
            raise ValueError(
                f"The markers {markers} could be confused with each other or with an escape"
            )

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``formatted`` text and ``loss_spans`` (end-exclusive code point offsets)."""
        suffix = f"{self.end}\n"

        def build_segment(turn: Column) -> Column:
            header = concat(
                lit(self.start),
                self._escape(turn["role"], in_role=True),
                lit(self.separator),
            )
            is_loss_role = turn["role"].isin(list(self.loss_roles))
            return struct(
                header.alias("head"),
                self._escape(turn["text"]).alias("body"),
                is_loss_role.alias("trained"),
            )

        def build_loss_span(segment: Column, segment_end: Column) -> Column:
            end = segment_end - len(suffix)
            return when(
                segment["trained"],
                struct(
                    (end - length(segment["body"])).alias("start"), end.alias("end")
                ),
            )

        def concat_segments(segments: Column) -> Column:
            texts = transform(
                segments,
                lambda segment: concat(segment["head"], segment["body"], lit(suffix)),
            )
            spans = zip_with(
                segments,
                prefix_sums(transform(texts, lambda text: length(text))),
                build_loss_span,
            )
            return struct(
                array_join(texts, "").alias("formatted"),
                array_compact(spans).alias("loss_spans"),
            )

        return let(transform(turns, build_segment), concat_segments)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(segment: Column) -> Column:
            content = substr(segment, lit(len(self.start) + 1))
            role = substring_index(content, self.separator, 1)
            text = substr(content, length(role) + len(self.separator) + 1)
            return struct(
                self._unescape(role).alias("role"), self._unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.end}\E\n"), ""), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a delimiter."""

        def extract_spans(code_points: Column) -> Column:
            return transform(
                loss_spans,
                lambda span: self._unescape(
                    slice_code_points(code_points, span["start"], span["end"])
                ),
            )

        return array_join(let(to_code_points(formatted), extract_spans), "")

    def _codes(self) -> list[tuple[Column, Column]]:
        markers = (ESCAPE, self.start, self.end, self.separator)
        return [
            (lit(marker), lit(f"{ESCAPE}{index}"))
            for index, marker in enumerate(markers)
        ]

    def _escape(self, text: Column, in_role: bool = False) -> Column:
        for marker, escape_sequence in self._codes() if in_role else self._codes()[:-1]:
            text = replace(text, marker, escape_sequence)
        return text

    def _unescape(self, text: Column) -> Column:
        for marker, escape_sequence in reversed(self._codes()):
            text = replace(text, escape_sequence, marker)
        return text


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Format rows of ``conv_id`` and ``record`` (JSON string) as ``conv_id, layout, formatted, loss_spans``.

    Each row produces one training example, including duplicates and null IDs. Empty input produces empty output.
    Null or empty turn text is rendered as an empty string, and long text is never truncated. Records that match
    no layout have nulls in the last three columns. Other input columns are ignored.
    """
    conversations_df = normalize_turns(records_df, layouts)
    return conversations_df.select(
        "conv_id", "layout", inline(array(template.render(col("turns"))))
    )


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one ``conv_id, turns`` row per conversation.

    Turns are sorted by turn number (nulls last), then by role and text. A null role or text becomes an empty
    string, duplicate rows are kept as separate turns, and rows with a null ID form a single conversation.
    Each conversation is one training example, so it must fit in a single row.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = struct(
        col("turn").isNull(), "turn", struct(role, text).alias("said")
    )
    return turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn))["said"].alias("turns")
    )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id, formatted, loss_spans`` for each conversation produced by ``collect_turns``."""
    return collect_turns(turns_df).select(
        "conv_id", inline(array(template.render(col("turns"))))
    )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats, replacing the text and loss mask with counts and checksums for source reconciliation.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text covered by the loss mask.
    """
    formatted = col("formatted")
    passthrough_cols = chats_df.drop("conv_id", "formatted", "loss_spans").columns
    parsed_df = chats_df.select(
        struct("*").dropFields("formatted", "loss_spans").alias("chat"),
        length(formatted).cast("long").alias("formatted_chars"),
        template.read_turns(formatted).alias("turns"),
        template.read_loss_text(formatted, col("loss_spans")).alias("loss"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "chat.conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        *(col("chat")[name].alias(name) for name in passthrough_cols),
    )
