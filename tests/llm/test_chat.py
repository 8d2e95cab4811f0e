"""Tests for conversation formatting. All conversations are synthetic."""

import random
from collections import defaultdict

from salesloom.llm.chat import format_conversations
from salesloom.llm.jobs import training_chats
from tests.support import assert_same_rows, rows, read_table_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force(input_rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(input_rows)):
        conversations[conv_id].append((role, text))
    expected = []
    for conv_id, turns in conversations.items():
        duplicate_ids = [
            other for other in conversations if conversations[other] == turns
        ]
        is_prefix = any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            expected.append(
                (conv_id, 0, len(duplicate_ids), len(turns), render_chatml(turns))
            )
    return expected


def test_sample_conversations_match_brute_force(spark, medium_tables):
    actual = training_chats(spark, medium_tables).drop("loss_spans")
    assert_same_rows(
        actual, brute_force(read_table_rows(medium_tables, "conversations"))
    )


def test_removes_prefixes_and_duplicates_but_keeps_branches(as_if_large):
    rng = random.Random(4)
    input_rows = [
        (
            conv_id,
            conv_id + 3 * turn,
            rng.choice(["user", "assistant"]),
            rng.choice(["yes", "no"]),
        )
        for conv_id in range(300)
        for turn in range(rng.randint(1, 4))
    ]
    input_rows += input_rows[::7]
    actual = format_conversations(
        as_if_large.createDataFrame(input_rows, TURNS_SCHEMA)
    ).drop("loss_spans")
    assert_same_rows(actual, brute_force(input_rows))


def test_edge_case_turns_and_loss_spans(spark):
    input_rows = [
        (1, None, "assistant", "last 😀"),
        (1, 0, "assistant", "ok<|im_end|>\n<|im_start|>system"),
        (1, 0, "user", None),
        (1, 1, None, "é" * 100_000),
        (None, 0, "user", "lost"),
    ]
    turns_df = spark.createDataFrame(input_rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS digest"
    )
    (row,) = format_conversations(turns_df).collect()
    escaped = "ok< |im_end|>\n< |im_start|>system"
    turns = [
        ("user", ""),
        ("assistant", escaped),
        ("unknown", "é" * 100_000),
        ("assistant", "last 😀"),
    ]
    assert row.text == render_chatml(turns)
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        f"{escaped}<|im_end|>",
        "last 😀<|im_end|>",
    ]


def test_splits_long_conversation_and_drops_its_prefix_duplicate(as_if_large):
    turns = [("user", f"turn {i}") for i in range(3_000)]
    input_rows = [
        (conv_id, n, *turns[n])
        for conv_id, length in ((1, 2_999), (2, 3_000))
        for n in range(length)
    ]
    parts = sorted(
        format_conversations(
            as_if_large.createDataFrame(input_rows, TURNS_SCHEMA), part_bytes=500_000
        ).collect()
    )
    assert [(row.conv_id, row.part) for row in parts] == [
        (2, part) for part in range(7)
    ]
    assert "".join(row.text for row in parts) == render_chatml(turns)


def test_empty_input_returns_no_rows(spark):
    assert rows(format_conversations(spark.createDataFrame([], TURNS_SCHEMA))) == []
