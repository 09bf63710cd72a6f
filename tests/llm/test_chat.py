"""Tests for locating turn spans in the output of arbitrary chat templates. All chat turns are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askloom.llm.chat import format_conversations
from askloom.llm.chat_templates import (
    escape,
    instruction_template,
    parse_instructions,
    render_with_spans,
    unescape,
)
from tests.support import create_df

TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[/SYS]",
    "[/ROLE]",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    " ",
    "",
    "😀",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS),
    min_size=1,
    max_size=5,
)


@given(TURNS)
@settings(deadline=None, database=None, max_examples=500)
def test_round_trip_preserves_control_strings_in_text(turns):
    output, spans, rewrites_history = render_with_spans(instruction_template, turns)
    assert parse_instructions(output) == turns and not rewrites_history
    assert [
        (span.role, unescape(output[span.text_start : span.text_end])) for span in spans
    ] == turns
    assert "".join(output[span.start : span.end] for span in spans) == output
    assert not any(
        re.search(r"</?s>|\[/?(INST|SYS|ROLE)\]", escape(text)) for _, text in turns
    )


def hides_old_reasoning(turns):
    last_index = len(turns) - 1
    return "".join(
        f"<{role}>{text if n == last_index else text.split('|')[-1]};"
        for n, (role, text) in enumerate(turns)
    )


def test_history_rewriting_template_is_flagged_and_masked(spark):
    turns = [("user", "a"), ("assistant", "hm|b"), ("user", "c"), ("assistant", "so|d")]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "user", "a"),
        (2, 1, "assistant", "b"),
    ]
    first, second = sorted(
        format_conversations(
            create_df(spark, "conversations", rows), hides_old_reasoning
        ).collect()
    )
    assert (first.rewrites_history, second.rewrites_history) == (True, False)
    assert [first.formatted[start:end] for start, end in first.loss_mask] == [
        "b",
        "so|d",
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    turns_df = create_df(
        spark,
        "conversations",
        [*rows, (None, -1, None, None), (None, 2, "assistant", "x" * 300_000)],
    )
    (row,) = format_conversations(
        turns_df.selectExpr("*", "1 AS part", "'x' AS entry", "0 AS formatted")
    ).collect()
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "x" * 300_000),
        ("user", "last"),
    ]
    assert row.conv_id is None and parse_instructions(row.formatted) == expected


def test_parts_concatenate_to_full_conversation(spark):
    turn_counts = {None: 9, 1: 8, 2: 16, 3: 203}
    turns = [(["user", "assistant"][n % 2], f"😀 {n}") for n in range(203)]
    rows = [
        (conv_id, n * 100, *turns[n])
        for conv_id, n_turns in turn_counts.items()
        for n in range(n_turns)
    ]
    formatted = (
        format_conversations(create_df(spark, "conversations", rows), turns_per_part=8)
        .sort("part")
        .collect()
    )
    for conv_id, n_turns in turn_counts.items():
        parts = [part for part in formatted if part.conv_id == conv_id]
        assert "".join(part.formatted for part in parts) == instruction_template(
            turns[:n_turns]
        )
        assert all(
            len(part.turns) <= 8 and part.is_whole == (n_turns <= 8) for part in parts
        )
        masked = [
            part.formatted[start:end] for part in parts for start, end in part.loss_mask
        ]
        assert masked == [text for role, text in turns[:n_turns] if role == "assistant"]


def numbers_turns(turns):
    return "".join(f"{n}. <{role}>{text};" for n, (role, text) in enumerate(turns))


def repeats_the_system_turn(turns):
    return "".join(f"({turns[0][1]})<{role}>{text};" for role, text in turns)


@pytest.mark.parametrize(
    "template", [numbers_turns, repeats_the_system_turn, hides_old_reasoning]
)
def test_long_conversation_is_not_split_for_non_local_templates(spark, template):
    turns = [("system", "rules")] + [
        (["user", "assistant"][n % 2], f"hm|{n}") for n in range(1, 150)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    parts = (
        format_conversations(create_df(spark, "conversations", rows), template)
        .sort("part")
        .collect()
    )
    assert "".join(part.formatted for part in parts) == template(turns)
    responses = [text for role, text in turns if role == "assistant"]
    strips_reasoning = template is hides_old_reasoning
    expected = [
        text.removeprefix("hm|") if strips_reasoning else text
        for text in responses[:-1]
    ] + responses[-1:]
    assert [
        part.formatted[start:end] for part in parts for start, end in part.loss_mask
    ] == expected
    assert [(part.is_whole, part.rewrites_history) for part in parts] == [
        (True, strips_reasoning)
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, "conversations", [])).collect() == []
