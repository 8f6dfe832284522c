"""Tests for chat normalisation and formatting. All conversations are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from forecourt.llm.chat import ChatTemplate, audit_chats, format_chats, format_turns
from forecourt.llm.chat_layouts import (
    LAYOUTS,
    FieldSpec,
    ChatLayout,
    normalize_turns,
    summarize_layouts,
)

RECORDS_SCHEMA = "conv_id long, record string"


def messages(*turns: tuple[str | None, str | None]) -> str:
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def test_all_layouts_normalize_to_same_turns(table):
    content_blocks = [
        {"type": "text", "text": "Hi\n\n"},
        {"type": "text", "text": "you"},
    ]
    parts_by_role = {"user": ["Hi\n", "\nyou"], "assistant": ["Yes"]}
    posts = [
        {"author": {"role": role}, "body": {"parts": parts}}
        for role, parts in parts_by_role.items()
    ]
    plain_messages = [
        {"role": "user", "content": "Hi\n\nyou"},
        {"content": "Yes", "role": "assistant"},
    ]
    records = [
        {"messages": plain_messages, "prompt": "Hi"},
        {
            "messages": [
                {"role": "user", "content": content_blocks},
                {"role": "assistant", "content": [{"text": "Yes"}]},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi\n\nyou"},
                {"from": "gpt", "value": "Yes"},
            ],
            "id": {"n": 1},
        },
        {"thread": {"posts": posts}},
        {
            "messages": [
                {"role": "user", "content": content_blocks},
                plain_messages[1],
            ],
            "answer": "Yes",
        },
        {"prompt": "Hi\n\nyou", "response": "Yes"},
        {"instruction": "Hi", "input": "you", "output": "Yes"},
        {"instruction": "Hi\n\nyou", "input": "", "output": "Yes", "system": None},
        {"completion": "Yes", "prompt": "Hi\n\nyou"},
        {"question": "Hi", "context": "you", "answer": "Yes", "system": "Be brief"},
    ]
    *rows, system_prompt_row = sorted(
        normalize_turns(
            table(RECORDS_SCHEMA, list(enumerate(map(json.dumps, records))))
        ).collect()
    )
    assert all(
        row.turns == [("user", "Hi\n\nyou"), ("assistant", "Yes")] for row in rows
    )
    assert system_prompt_row.turns == [("system", "Be brief"), *rows[0].turns]
    assert {row.layout for row in [*rows, system_prompt_row]} == {
        layout.name for layout in LAYOUTS
    }


def test_unknown_schemas_are_counted_and_parsed_with_custom_layout(table):
    records_df = table(
        RECORDS_SCHEMA,
        [(1, '{"q": {"text": "Hi"}, "a": 4}'), (2, '{"a": 5, "q": {"text": "Ho"}}')],
    )
    assert summarize_layouts(normalize_turns(records_df)).collect() == [
        (None, ["a", "q.text"], 2, 1)
    ]
    quiz_layout = ChatLayout(
        "quiz", [FieldSpec("user", "q.text"), FieldSpec("assistant", "a")]
    )
    first, second = normalize_turns(records_df, [*LAYOUTS, quiz_layout]).collect()
    assert (
        first.turns == [("user", "Hi"), ("assistant", "4")]
        and first.fingerprint == second.fingerprint
    )
    with pytest.raises(ValueError, match="told apart"):
        normalize_turns(
            records_df, [quiz_layout, ChatLayout("twin", quiz_layout.parts[::-1])]
        )


def test_loss_mask_covers_exactly_the_escaped_assistant_text(table):
    record = messages(("user", "😀 <turn>"), ("assistant", "a\\1"), ("assistant", ""))
    (row,) = format_chats(table(RECORDS_SCHEMA, [(1, record)])).collect()
    assert (
        row.formatted
        == "<turn>user\n😀 \\1</turn>\n<turn>assistant\na\\01</turn>\n<turn>assistant\n</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a\\01", ""]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>", ": ")]
)
def test_adversarial_turns_round_trip(table, template):
    rng = random.Random(1)
    fragments = [
        template.start,
        template.end,
        template.separator,
        template.end[:3],
        template.end[3:],
    ]
    fragments += "\\0123\n é\ufeff😀\0"

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(1 + n % 7)
        ]
        for n in range(200)
    ]
    chats += [
        [("assistant", "x" * 500_000)],
        [("assistant", str(n)) for n in range(5000)],
    ]
    formatted_df = format_chats(
        table(RECORDS_SCHEMA, [(n, messages(*chat)) for n, chat in enumerate(chats)]),
        template,
    )
    text_col = col("formatted")
    mask_col = col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        template.read_turns(text_col),
        template.read_loss_text(text_col, mask_col),
    )
    for chat, (_, formatted_text, turns, loss_text) in zip(
        chats, sorted(parsed_df.collect()), strict=True
    ):
        assert turns == chat and loss_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert (
            formatted_text.count(template.start)
            == formatted_text.count(template.end)
            == len(chat)
        )


def test_format_turns_audit_matches_python_reference(spark, table, tiny_snapshot):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    snapshot_df = spark.read.parquet(f"{tiny_snapshot}/conversations.parquet")
    edge_case_rows = [
        (None, 0, None, None),
        (None, None, "assistant", "b"),
        *[(None, 0, "assistant", "</turn>")] * 2,
    ]
    turns_df = snapshot_df.union(table(snapshot_df.schema.toNullable(), edge_case_rows))
    chats = defaultdict(list)
    for conv_id, turn, role, text in turns_df.collect():
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    for audit_row in audit_chats(
        format_turns(turns_df.withColumn("turns", lit(0)))
    ).collect():
        turns = [turn[2:] for turn in sorted(chats.pop(audit_row.conv_id))]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert audit_row[1:5] == (
            len(turns),
            compute_sha256(full_text),
            len(loss_text),
            compute_sha256(loss_text),
        )
    assert not chats and format_turns(turns_df.limit(0)).isEmpty()


def test_turn_of_25_million_characters_round_trips(spark):
    prefix, suffix = messages(("assistant", "@")).split("@")
    record_col = concat(
        lit(prefix), repeat(col("id").cast("string"), 25_000_000), lit(suffix)
    )
    records_df = spark.range(1, numPartitions=1).select(
        col("id").alias("conv_id"), record_col.alias("record")
    )
    assert audit_chats(format_chats(records_df)).select(
        "n_turns", "loss_chars"
    ).collect() == [(1, 25_000_000)]


@pytest.mark.parametrize(
    "markers",
    [("<t>", "<t>x"), ("##", "</t>"), ("<t>", "\\e"), ("", "</t>"), ("1<", "</t>")],
)
def test_template_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_format_chats_returns_one_row_per_edge_case_record(table):
    valid_rows = [
        (None, messages((None, None))),
        *[(1, messages(("assistant", None)))] * 2,
    ]
    invalid_records = [
        None,
        "",
        "{",
        "[" * 5000,
        "7",
        '{"messages": []}',
        '{"prompt": "a", "output": "b"}',
    ]
    records_df = table(
        RECORDS_SCHEMA, valid_rows + [(2, record) for record in invalid_records]
    )
    conflicting_cols = dict.fromkeys(["layout", "paths", "turns", "formatted"], lit(0))
    rows = format_chats(records_df.withColumns(conflicting_cols)).collect()
    assert [row.formatted for row in rows[:3]] == [
        "<turn>\n</turn>\n",
        *["<turn>assistant\n</turn>\n"] * 2,
    ]
    assert (
        rows[3:] == [(2, None, None, None)] * len(invalid_records)
        and format_chats(table(RECORDS_SCHEMA, [])).isEmpty()
    )
