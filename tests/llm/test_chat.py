# All chat turns in this file are synthetic test data.

import random
import time
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from grantloom.llm.chat import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
    compute_round_trip_digests,
)
from tests.llm.corpus import get_executed_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def run_chat_round_trip(spark, rows, **options):
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS turns", "3 AS place", "4 AS count"
    )
    formatted = format_conversations(turns, **options)
    text = F.col("text")
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(text),
            "trained": extract_loss_texts(text, F.col("loss_spans")),
        }
    )
    return parsed.orderBy("conv_id", "part").collect()


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 3, "assistant", "Yo 😀"),
        (1, 0, "user", "Hi <|"),
        (1, 10, "assistant", "Bye"),
        (1, 11, "user", ""),
    ]
    (row,) = run_chat_round_trip(spark, rows)
    assert row.text == (
        "<|im_start|>user\nHi <\\|<|im_end|>\n"
        "<|im_start|>assistant\nYo 😀<|im_sep|>Bye<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yo 😀", "Bye"]


def test_round_trip_preserves_adversarial_turns(spark):
    rng = random.Random(0)
    fragments = [
        *"<|>\\\né\ufeff😀",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<|newline|>",
        "<\\|",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    result = run_chat_round_trip(spark, rng.sample(rows, len(rows)))
    assert [list(map(tuple, row.turns)) for row in result] == chats
    assert [row.trained for row in result] == [
        [text for role, text in chat if role == "assistant"] for chat in chats
    ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "many words " * 200_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 2, None, None),
        (None, 3, "assistant", None),
        (None, 4, "assistant", long_text),
    ]
    (row,) = run_chat_round_trip(spark, rows)
    assert [turn.role for turn in row.turns] == ["user"] * 3 + [""] + ["assistant"] * 3
    assert [turn.text for turn in row.turns] == [
        "a",
        "a",
        "b",
        "",
        "",
        long_text,
        "last",
    ]
    assert row.trained == ["", long_text, "last"]


def test_splits_long_conversation_at_max_turns(spark, without_broadcasts):
    long_chat = [
        (None, n // 10, "user" if n < 10 else "assistant", f"turn {n:02}")
        for n in range(25)
    ]
    result = run_chat_round_trip(
        spark,
        [*long_chat, *((conv_id, 0, "user", "short") for conv_id in [1] * 4 + [2] * 5)],
        max_turns=4,
    )
    expected_parts = [(None, part, 4) for part in range(6)] + [
        (None, 6, 1),
        (1, 0, 4),
        (2, 0, 4),
        (2, 1, 1),
    ]
    assert [(row.conv_id, row.part, len(row.turns)) for row in result] == expected_parts
    assert [tuple(turn) for row in result[:7] for turn in row.turns] == [
        row[2:] for row in long_chat
    ]


def test_loss_roles_are_configurable(spark):
    (row,) = run_chat_round_trip(
        spark, [(1, 0, "user", "a"), (1, 1, "tool", "b")], loss_roles=("tool", "user")
    )
    assert row.trained == ["a", "b"]


def test_empty_input_returns_no_rows(spark):
    assert run_chat_round_trip(spark, []) == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample):
    plan = get_executed_plan(
        format_conversations(spark.read.parquet(f"{sample}/conversations.parquet"))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_round_trip_scales_to_sixty_thousand_turns(spark):
    messages = [
        ("user" if number % 3 == 0 else "assistant", f"{number} é😀 " * 20)
        for number in range(60_000)
    ]
    turns = spark.range(len(messages)).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "IF(id % 3 = 0, 'user', 'assistant') AS role",
        "repeat(id || ' é😀 ', 20) AS text",
    )
    start = time.monotonic()
    (row,) = compute_round_trip_digests(format_conversations(turns)).collect()
    assert time.monotonic() - start < 60

    merged_turns = [
        (role, "<|im_sep|>".join(text for _, text in group))
        for role, group in groupby(messages, key=lambda turn: turn[0])
    ]
    formatted = "".join(
        f"<|im_start|>{role}\n{texts}<|im_end|>\n" for role, texts in merged_turns
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    assert row == (
        7,
        len(messages),
        digests[0],
        len(loss_text),
        digests[1],
        len(formatted),
    )
