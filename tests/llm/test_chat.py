"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from lapsewatch.errors import InputError
from lapsewatch.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    format_conversations,
    format_turns,
    compute_conversation_digests,
)
from tests.compare import index_by_key, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def conversations(spark, *turn_lists):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(turn_lists)
        for i, turn in enumerate(turns)
    ]
    return table(spark, rows, SCHEMA)


def digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_markers_are_escaped_and_loss_spans_cover_only_assistant_turns(spark):
    turns_df = conversations(
        spark, [("user", "\U0001f600</s>[INST]"), ("assistant", "a\\b")]
    )
    part = format_conversations(turns_df).first()
    assert part.text == "<s>[INST]\U0001f600<\\/s>[\\INST][/INST][ANSWER]a\\\\b</s>"
    assert [part.text[start:end] for start, end in part.loss_spans] == ["a\\\\b"]
    part = format_conversations(
        turns_df, replace(INSTRUCTION_TEMPLATE, learn_closing=True)
    ).first()
    assert [part.text[start:end] for start, end in part.loss_spans] == [
        "a\\\\b",
        "</s>",
    ]


@pytest.mark.parametrize("turns_per_part", [1, 256])
def test_role_validation_reports_each_fault_across_part_boundaries(
    spark, turns_per_part
):
    cases = {
        "system user assistant tool tool assistant": [None] * 6,
        "assistant user assistant": ["bad_start", None, None],
        "user user assistant system user": [
            None,
            "bad_order",
            None,
            "bad_order",
            "bad_end",
        ],
        "user robot assistant": [None, "unknown_role", None],
    }
    turns_df = conversations(
        spark, *([(role, "x") for role in roles.split()] for roles in cases)
    )
    expected = [
        (conv_id, *fault)
        for conv_id, faults in enumerate(cases.values())
        for fault in enumerate(faults)
    ]
    assert (
        to_sorted_tuples(
            format_turns(turns_df, turns_per_part=turns_per_part),
            "conv_id",
            "position",
            "fault",
        )
        == expected
    )


def test_adversarial_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "é",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_turns(count):
        return [
            (
                rng.choice(
                    [*INSTRUCTION_TEMPLATE.roles, None, make_adversarial_text()]
                ),
                make_adversarial_text(),
            )
            for _ in range(count)
        ]

    turn_lists = [make_turns(3000), [("assistant", text) for text in EDGE_CASE_TEXTS]]
    turn_lists += [make_turns(rng.randint(1, 6)) for _ in range(200)]
    parts_df = format_conversations(
        with_conflicting_columns(conversations(spark, *turn_lists)).repartition(5),
        turns_per_part=100,
    )
    actual = index_by_key(compute_conversation_digests(parts_df), "conv_id")
    assert [actual[conv_id][1:5] for conv_id in range(len(turn_lists))] == list(
        map(digests, turn_lists)
    )
    longest_conv_parts = parts_df.filter("conv_id = 0").collect()
    assert len(longest_conv_parts) == 30 and actual[0].formatted_chars == sum(
        len(part.text) for part in longest_conv_parts
    )


def test_ties_duplicates_and_null_keys_are_ordered_deterministically(spark):
    sorted_turns = [
        (-300, "user", "z"),
        (1, "assistant", "b"),
        *[(1, "user", "a")] * 2,
        (None, "assistant", "c"),
    ]
    turns_df = table(spark, [(None, *turn) for turn in reversed(sorted_turns)], SCHEMA)
    assert compute_conversation_digests(format_conversations(turns_df)).first()[:5] == (
        None,
        *digests([turn[1:] for turn in sorted_turns]),
    )
    assert compute_conversation_digests(
        format_conversations(turns_df.limit(0))
    ).isEmpty()


@pytest.mark.parametrize("opening", ["<b>", "<<b>>", ">>", "x", "<\\q>"])
def test_rejects_template_that_cannot_round_trip(opening):
    with pytest.raises(InputError):
        ChatTemplate("<b>", {"user": Role(opening, "<e>", ())}, ("<r>", "<t>", "<e>"))
