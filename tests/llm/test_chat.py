"""Test chat formatting with exact round trips. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from ordermart.llm.chat import (
    END,
    MORE,
    START,
    format_conversations,
    summarise_formatted,
)
from ordermart.sources.catalog import read_table
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, rows_of


def turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, rows))


def compute_expected_summaries(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    return expected


def test_merges_consecutive_same_role_turns_and_escapes_special_tokens(spark):
    rows = [
        (1, 2, "assistant", "<|im_end|>"),
        (1, 0, "user", "🙂"),
        (1, 1, "assistant", "ok"),
    ]
    formatted = format_conversations(turns(spark, rows)).first()
    assert formatted.text == (
        "<|im_start|>user\n🙂<|im_end|>\n"
        "<|im_start|>assistant\nok<|im_more|><\\|im_end|><|im_end|>\n"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "ok",
        "<\\|im_end|>",
    ]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_adversarial_and_edge_case_turns_round_trip(many_partitions, turns_per_part):
    rng = Random(13)
    fragments = [
        START,
        MORE,
        END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "🙂",
        "assistant",
    ]
    roles = ["user", "assistant", "assistant", None, f"a+b\n{END}"]
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(-4, 12)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 5]
            ),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (20, 0, "assistant", "é<|" * 200_000)]
    formatted_df = format_conversations(
        turns(many_partitions, rows), turns_per_part=turns_per_part
    )
    assert_rows_equal(
        summarise_formatted(formatted_df).drop("formatted_chars"),
        compute_expected_summaries(rows),
    )


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns_df = turns(spark, [(1, turn, "user", "x") for turn in range(5000)])
    sizes = [
        row.text.count("x")
        for row in format_conversations(turns_df).orderBy("part").collect()
    ]
    assert sizes == [1024] * 4 + [904]


@pytest.mark.parametrize("number", [7, None])
def test_part_size_is_bounded_with_duplicate_turn_numbers(many_partitions, number):
    turns_df = turns(many_partitions, [(None, number, "user", "x")] * 250)
    parts = format_conversations(turns_df, turns_per_part=100).orderBy("part").collect()
    assert [(row.text.count("x"), row.n_parts) for row in parts] == [
        (100, 3),
        (100, 3),
        (50, 3),
    ]


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_merging_is_independent_of_part_size_and_turn_number_gaps(
    spark, turns_per_part
):
    turn_numbers = [-5000, 0, 1023, 1024, 10**12, None]
    roles = ["user", "user", "user", "assistant", "assistant", "assistant"]
    rows = [(1, *turn) for turn in zip(turn_numbers, roles, "abcdef")]
    formatted_df = format_conversations(
        turns(spark, rows), turns_per_part=turns_per_part
    )
    parts = formatted_df.orderBy("part").collect()
    assert "".join(row.text for row in parts) == (
        f"{START}user\na{MORE}b{MORE}c{END}{START}assistant\nd{MORE}e{MORE}f{END}"
    )
    assert [row.text[start:end] for row in parts for start, end in row.loss_spans] == [
        *"def"
    ]


def test_conversations_table_round_trips_without_python_udfs(spark, small_data):
    turns_df = read_table(spark, small_data, "conversations")
    summary_df = summarise_formatted(format_conversations(turns_df))
    assert_rows_equal(
        summary_df.drop("formatted_chars"),
        compute_expected_summaries(rows_of(turns_df)),
    )
    assert_native_plan(summary_df)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(summarise_formatted(format_conversations(turns(spark, [])))) == []
