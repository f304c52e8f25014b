"""Tests for conversation formatting against a reference leaf-to-root traversal. All messages are synthetic."""

import random
import re

from pyspark.sql import functions as F

from rollbook.llm.chat_template import extract_loss_text, parse_conversation
from rollbook.llm.reply_trees import format_reply_trees, turns_to_messages
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import uses_python_workers
from tests.support.plans import get_physical_plan

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_messages_df(spark, rows):
    return create_literal_df(spark, MESSAGE_SCHEMA, rows).selectExpr(
        "*", "1 AS tree", "2 AS gain", "3 AS turns"
    )


def parse_conversations(conversations_df):
    formatted = F.col("formatted")
    return conversations_df.withColumns(
        {
            "turns": parse_conversation(formatted),
            "learned": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )


def best_paths(rows, max_branches):
    paths = {}
    for conv_id in {row[0] for row in rows}:
        messages_by_id, candidates = {
            row[1]: row for row in rows if row[0] == conv_id
        }, []
        for leaf_id in messages_by_id.keys() - {
            row[2] for row in messages_by_id.values()
        }:
            path = [messages_by_id[leaf_id]]
            while path[0][2] in messages_by_id:
                path.insert(0, messages_by_id[path[0][2]])
            candidates.append(
                (
                    -sum(row[5] or 0 for row in path) / len(path),
                    -len(path),
                    leaf_id,
                    path,
                )
            )
        for branch, (*_, path) in enumerate(sorted(candidates)[:max_branches], start=1):
            paths[conv_id, branch] = [(row[3] or "", row[4] or "") for row in path]
    return paths


def test_best_branches_round_trip_through_formatting(spark, any_group_size):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "turn>",
        "/",
        "\n",
        "### Assistant: ",
        "😀",
        "﻿",
        "ok",
    ]

    def make_message(conv_id, message_id, parent_id):
        text = rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 9)))] * 9]
        )
        role = rng.choice(["user", "assistant", "assistant", "a<text>\n", None])
        return conv_id, message_id, parent_id, role, text, rng.choice([None, 0, 1, 2])

    rows = [
        make_message(
            conv_id,
            message_id,
            rng.choice([None, 99, *range(message_id), *range(message_id)]),
        )
        for conv_id in [None, *range(30)]
        for message_id in range(12)
    ]
    rows += [
        make_message(30, message_id, message_id - 1) for message_id in range(37)
    ] + [
        make_message(31, message_id, 0 if message_id else None)
        for message_id in range(300)
    ]
    rows.append((32, 1, None, "assistant", "long " * 100_000, 1))
    conversations_df = parse_conversations(
        format_reply_trees(make_messages_df(spark, rows), branches=2)
    )
    actual = conversations_df.collect()
    assert {
        (row.conv_id, row.branch): list(map(tuple, row.turns)) for row in actual
    } == best_paths(rows, 2)
    assert not uses_python_workers(conversations_df)
    for row in actual:
        assert row.learned == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert re.findall("</?turn>|<text>", row.formatted) == [
            "<turn>",
            "<text>",
            "</turn>",
        ] * len(row.turns)


def test_handles_duplicate_ids_null_ids_and_cycles(spark):
    rows = [
        *[(1, 1, None, "user", "Hi", 0)] * 3,
        (1, 2, 1, "assistant", "Hello", 1),
        (1, 2, 1, "assistant", "Yes?", 1),
        (1, None, 2, "user", "lost", 9),
        *(
            (1, message_id, parent_id, "user", "round", 9)
            for message_id, parent_id in [(5, 6), (6, 7), (7, 5), (8, 5)]
        ),
        (2, 1, 1, "user", "to myself", 0),
    ]
    (row,) = format_reply_trees(make_messages_df(spark, rows), branches=5).collect()
    assert (
        row.formatted
        == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hello</turn>\n"
    )
    assert (row.leaf_id, row.score, list(map(tuple, row.loss_spans))) == (
        2,
        0.5,
        [(47, 52)],
    )


def test_turns_to_messages_preserves_all_rows_in_turn_order(spark, any_group_size):
    rows = [(1, turn, "user", str(turn)) for turn in range(-5, 20)]
    rows += [
        (1, 30, "assistant", None),
        (1, 30, "user", "a"),
        (1, 30, "user", "a"),
        (1, 30, "user", "b"),
        (1, None, None, "z"),
    ]
    turns_df = create_literal_df(spark, TURN_SCHEMA, reversed(rows))
    actual = (
        turns_to_messages(turns_df)
        .select("message_id", "parent_id", "role", "text")
        .collect()
    )
    expected = [
        (i, i - 1 if i else None, role or "", text or "")
        for i, (_, _, role, text) in enumerate(rows)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_consecutive_turns_are_converted_without_a_shuffle(spark, tmp_path):
    rows = [
        (conv_id, start + i, "user", "Hi")
        for conv_id, start in [(1, 0), (2, 1), (None, 7)]
        for i in range(3)
    ]
    create_literal_df(spark, TURN_SCHEMA, rows).write.parquet(str(tmp_path / "log"))
    turns_df = spark.read.parquet(str(tmp_path / "log"))
    messages_df = turns_to_messages(turns_df)
    assert set(messages_df.inputFiles()) == set(
        turns_df.inputFiles()
    ) and "Exchange" not in get_physical_plan(messages_df)


def test_formats_all_turns_with_consecutive_or_irregular_numbering(spark):
    turns_by_conv = {
        1: [0, 1, 2],
        2: [1, 2],
        3: [0, 0, 2],
        4: [0, 2],
        5: [0, 1, None],
        6: [None],
        7: [-1, 0],
        None: [3, 3],
    }
    rows = [
        (conv_id, turn, "user", str(i))
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    actual = parse_conversations(
        format_reply_trees(
            turns_to_messages(create_literal_df(spark, TURN_SCHEMA, reversed(rows)))
        )
    ).collect()
    assert len(actual) == len(turns_by_conv)
    assert {row.conv_id: [int(turn.text) for turn in row.turns] for row in actual} == {
        conv_id: list(range(len(turns))) for conv_id, turns in turns_by_conv.items()
    }


def test_supports_non_integer_turns(spark):
    rows = [(1, 1.5, "user", "b"), (1, 0.5, "user", "a")]
    messages_df = turns_to_messages(
        create_literal_df(
            spark, "conv_id bigint, turn double, role string, text string", rows
        )
    )
    assert {row.text: row.parent_id for row in messages_df.collect()} == {
        "a": None,
        "b": 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert format_reply_trees(make_messages_df(spark, [])).collect() == []
    assert turns_to_messages(create_literal_df(spark, TURN_SCHEMA)).collect() == []
