"""Parse conversations from JSON records with heterogeneous schemas.

A record's fingerprint is a hash of its nested field paths. The fingerprint selects a layout, which maps
fields to turns. In a path, ``[]`` matches every element of a list, as in ``messages[].role``.
Records are parsed once, in Python, because Spark's JSON parsers reject strings over 20 million characters.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.words import configure_arrow_batch_size

# A (role, text) pair.
Turn = tuple[str, str]

PARSED_RECORD_TYPE = pa.struct(
    {
        "paths": pa.list_(pa.string()),
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


@dataclass(frozen=True)
class FieldSpec:
    """Maps a field to one turn with a fixed role. The ``extra`` field, if present, is appended after a blank line.

    An ``optional`` turn is omitted if its field is missing or null.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Return the field paths this spec reads, each mapped to whether it is required."""
        return {
            self.path: not self.optional,
            **({self.extra: False} if self.extra else {}),
        }

    def turns(self, record: object) -> Iterator[Turn]:
        text = _get_text(record, self.path)
        extra = self.extra and _get_text(record, self.extra)
        if text is not None or not self.optional:
            yield self.role, "\n\n".join(
                part for part in (text, extra or None) if part is not None
            )


@dataclass(frozen=True)
class MessageListSpec:
    """Maps a list of messages, each with its own role field, to turns.

    ``aliases`` renames roles, leaving unmapped ones unchanged. ``otherwise`` is the fallback path for a
    message with no value at ``text``.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    otherwise: str | None = None

    def paths(self) -> dict[str, bool]:
        return {
            f"{self.path}[].{subpath}": True
            for subpath in (self.role, self.text, self.otherwise)
            if subpath
        }

    def turns(self, record: object) -> Iterator[Turn]:
        for message in _get_list(record, self.path) or []:
            role = _get_text(message, self.role) or ""
            text = _get_text(message, self.text)
            if text is None and self.otherwise:
                text = _get_text(message, self.otherwise)
            yield self.aliases.get(role, role), text or ""


@dataclass(frozen=True)
class ChatLayout:
    """Ordered specs for extracting a record's turns. ``ignored`` lists other layouts' paths that may be present."""

    name: str
    parts: Sequence[FieldSpec | MessageListSpec]
    ignored: Sequence[str] = ()

    def paths(self) -> dict[str, bool]:
        return dict.fromkeys(self.ignored, False) | {
            k: v for spec in self.parts for k, v in spec.paths().items()
        }

    def fingerprints(self) -> Iterator[str]:
        """Yield a fingerprint for every combination of optional paths."""
        optional_paths = [
            path for path, required in self.paths().items() if not required
        ]
        for count in range(len(optional_paths) + 1):
            for omitted_paths in combinations(optional_paths, count):
                yield fingerprint(self.paths().keys() - omitted_paths)


SYSTEM_FIELD = FieldSpec("system", "system", optional=True)

# When a record has a message list, these fields only duplicate part of it.
REDUNDANT_FIELDS = ("prompt", "question", "answer", "response")

LAYOUTS = (
    ChatLayout(
        "messages",
        [SYSTEM_FIELD, MessageListSpec("messages", "role", "content")],
        REDUNDANT_FIELDS,
    ),
    ChatLayout(
        "content_blocks",
        [SYSTEM_FIELD, MessageListSpec("messages", "role", "content[].text")],
        REDUNDANT_FIELDS,
    ),
    ChatLayout(
        "mixed_content",
        [
            SYSTEM_FIELD,
            MessageListSpec("messages", "role", "content[].text", otherwise="content"),
        ],
        REDUNDANT_FIELDS,
    ),
    ChatLayout(
        "speakers",
        [
            SYSTEM_FIELD,
            MessageListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    ChatLayout(
        "thread", [MessageListSpec("thread.posts", "author.role", "body.parts[]")]
    ),
    ChatLayout(
        "instruction",
        [
            SYSTEM_FIELD,
            FieldSpec("user", "instruction", extra="input"),
            FieldSpec("assistant", "output"),
        ],
    ),
    ChatLayout(
        "completion",
        [
            SYSTEM_FIELD,
            FieldSpec("user", "prompt"),
            FieldSpec("assistant", "completion"),
        ],
    ),
    ChatLayout(
        "response",
        [SYSTEM_FIELD, FieldSpec("user", "prompt"), FieldSpec("assistant", "response")],
    ),
    ChatLayout(
        "question",
        [
            SYSTEM_FIELD,
            FieldSpec("user", "question", extra="context"),
            FieldSpec("assistant", "answer"),
        ],
    ),
)


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse rows of ``conv_id`` and ``record`` (JSON string) into ``conv_id, paths, fingerprint, layout, turns``.

    Fields that no layout uses are treated as metadata and excluded from the fingerprint. A null role or text
    becomes an empty string. Null, malformed or unmatched records get a null layout and null turns; use
    ``summarize_layouts`` to inspect their schemas. Rows are processed independently, without a shuffle.
    """
    registry = {}
    for layout in layouts:
        for key in layout.fingerprints():
            if registry.setdefault(key, layout) is not layout:
                raise ValueError(
                    f"The layouts {registry[key].name} and {layout.name} can't be told apart"
                )
    known_paths = {path for layout in layouts for path in layout.paths()}

    def normalize_record(text: str | None) -> dict[str, object]:
        record, paths = _parse_record(text)
        result = {
            "paths": paths,
            "fingerprint": fingerprint(known_paths.intersection(paths)),
        }
        if layout := registry.get(result["fingerprint"]):
            result |= {
                "layout": layout.name,
                "turns": [turn for spec in layout.parts for turn in spec.turns(record)],
            }
        return result

    @arrow_udf(from_arrow_type(PARSED_RECORD_TYPE))
    def read_records(texts: pa.Array) -> pa.Array:
        return pa.array(map(normalize_record, texts.to_pylist()), PARSED_RECORD_TYPE)

    configure_arrow_batch_size(records_df.sparkSession)
    return records_df.select("conv_id", read_records("record").alias("reading")).select(
        "conv_id", "reading.*"
    )


def summarize_layouts(conversations_df: DataFrame) -> DataFrame:
    """Return ``layout, paths, n_records, first_conv_id`` for each record schema in ``normalize_turns`` output."""
    aggregations = F.count("*").alias("n_records"), F.min("conv_id").alias(
        "first_conv_id"
    )
    return conversations_df.groupBy("layout", "paths").agg(*aggregations)


def _parse_record(text: str | None) -> tuple[object, list[str]]:
    """Return the parsed record and its sorted leaf paths, or ``(None, [])`` if the JSON cannot be parsed."""

    def iter_leaf_paths(node: object, path: str) -> Iterator[str]:
        if isinstance(node, dict):
            for name, child in node.items():
                yield from iter_leaf_paths(child, f"{path}.{name}")
        elif isinstance(node, list):
            for child in node:
                yield from iter_leaf_paths(child, f"{path}[]")
        else:
            yield path.removeprefix(".").encode(errors="replace").decode()

    try:
        record = json.loads(text or "{}")
        return record, sorted(set(iter_leaf_paths(record, "")))
    except (ValueError, RecursionError):
        return None, []


def _get_at_path(node: object, path: str) -> object:
    for name in filter(None, path.split(".")):
        node = node.get(name) if isinstance(node, dict) else None
    return node


def _get_list(node: object, path: str) -> list | None:
    return value if isinstance(value := _get_at_path(node, path), list) else None


def _get_text(node: object, path: str) -> str | None:
    """Return the text at a path, serializing non-string values as JSON and concatenating ``[]`` matches."""
    outer_path, list_marker, inner_path = path.partition("[]")
    value = (
        _get_list(node, outer_path) if list_marker else _get_at_path(node, outer_path)
    )
    if value is None:
        return None
    if list_marker:
        return "".join(_get_text(element, inner_path) or "" for element in value)
    return (
        value.encode(errors="replace").decode()
        if isinstance(value, str)
        else json.dumps(value)
    )
