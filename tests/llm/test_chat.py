"""Test chat formatting with known examples and lossless round trips. All conversations are synthetic."""

import random
import re

from pyspark.sql import functions as F

from moodreel.llm.chat import format_conversations, extract_loss_text, parse_turns
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_dicts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_formatted_rows(spark, turns, **options):
    source = with_conflicting_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA),
        "turns",
        "part",
        "messages",
        "formatted",
    )
    df = format_conversations(source, **options)
    text = F.col("formatted")
    df = df.withColumns(
        {
            "turns": parse_turns(text),
            "loss": extract_loss_text(text, F.col("loss_spans")),
        }
    )
    assert (
        not re.search("Python|Arrow|Pandas", get_physical_plan(df))
        and get_physical_plan(df).count("Exchange") == 1
    )
    sorted_rows = collect_dicts(df, "conv_id", "part")
    return [
        row | {"turns": [tuple(turn.values()) for turn in row["turns"]]}
        for row in sorted_rows
    ]


def get_loss_span_texts(row):
    return [row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_turns_are_sorted_merged_and_masked(spark):
    turns = [
        (1, 10, "assistant", "Bye"),
        (1, 0, "user", "Hi 😀"),
        (1, 9, "assistant", "é</s>"),
        (1, 1, "user", "?"),
    ]
    [row] = collect_formatted_rows(spark, turns)
    assert row["formatted"] == (
        r"<|turn|>user<|text|>Hi 😀<|more|>?<|end|><|turn|>assistant<|text|>é<\/s><|more|>Bye<|end|>"
    )
    assert (row["n_messages"], get_loss_span_texts(row), row["loss"]) == (
        2,
        [r"é<\/s>", "Bye"],
        "é</s>Bye",
    )
    assert get_loss_span_texts(
        collect_formatted_rows(spark, turns, trained_role="user", train_on_end=True)[0]
    ) == ["Hi 😀", "?", "<|end|>"]


def test_round_trip_preserves_special_tokens_in_texts_and_roles(spark):
    special_tokens = [
        "<|turn|>",
        "<|text|>",
        "<|more|>",
        "<|end|>",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
    ]
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(
            rng.choices(
                [*special_tokens, "end|>", "s>", *"<<[||\\\\\\/\n$1 é😀﻿"],
                k=rng.randint(0, 9),
            )
        )

    turn_counts = rng.choices(range(1, 10), k=300)
    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(n_turns)
        ]
        for n_turns in turn_counts
    ]
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rows = collect_formatted_rows(spark, rng.sample(turns, len(turns)))
    assert [row["turns"] for row in rows] == chats
    assistant_texts = [
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    ]
    assert [row["loss"] for row in rows] == assistant_texts
    assert not any(
        re.search(r"</?s>|\[/?INST]|<<SYS>>", row["formatted"]) for row in rows
    )


def test_handles_edge_case_rows(spark):
    turns = [
        (1, None, "user", "late"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    null_id_row, valid_id_row = collect_formatted_rows(
        spark, [*turns, (None, 0, "assistant", ""), (None, 1, "assistant", None)]
    )
    assert valid_id_row["turns"] == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "late"),
    ]
    assert (null_id_row["turns"], null_id_row["loss_spans"], null_id_row["loss"]) == (
        [("assistant", "")] * 2,
        [],
        "",
    )
    assert collect_formatted_rows(spark, []) == []


def test_long_conversation_round_trips_with_and_without_splitting(spark):
    chat = [
        ("assistant" if turn % 3 else "user", f"é{turn}") for turn in range(30_000)
    ] + [("assistant", "ü" * 10**6)]
    turns = [(1, turn, *message) for turn, message in enumerate(chat)]
    [unsplit], parts = collect_formatted_rows(spark, turns), collect_formatted_rows(
        spark, turns, turns_per_part=1000
    )
    assert (
        unsplit["turns"] == chat == [turn for part in parts for turn in part["turns"]]
    )
    assert len(parts) == 31 and unsplit["loss"] == "".join(
        text for role, text in chat if role == "assistant"
    )
