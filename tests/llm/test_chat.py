"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from runledger.llm import chat
from tests.llm.support import make_df


def make_turns_df(spark, rows):
    return make_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def format_and_check_examples(spark, rows, template=chat.INSTRUCT):
    """Return formatted examples by ``conv_id``, asserting that they match per-turn formatting."""
    examples = chat.format_conversations(make_turns_df(spark, rows), template)
    parsed = examples.withColumn(
        "turns", chat.parse_turns(F.col("text"), template)
    ).collect()
    turns = (
        chat.format_turns(make_turns_df(spark, rows), template)
        .sort("position")
        .collect()
    )
    for example in parsed:
        conv_turns = [turn for turn in turns if turn.conv_id == example.conv_id]
        assert [turn.position for turn in conv_turns] == [*range(len(conv_turns))]
        assert [
            segment for turn in conv_turns for segment in turn.segments
        ] == example.segments
        assert (
            next((t.position for t in conv_turns if not t.allowed), None)
            == example.first_fault
        )
    return {example.conv_id: example for example in parsed}


def test_markers_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "4 </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "2+2?"),
    ]
    example = format_and_check_examples(spark, rows)[1]
    assert (
        example.text
        == "<<SYS>>\nBe brief.<</SYS>>\n[INST] 2+2?[/INST]\n<s>4 <\\/s></s>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "4 <\\/s>"
    ]

    example = format_and_check_examples(
        spark, rows, replace(chat.CHATML, loss_on_closing=True)
    )[1]
    assert [s.text for s in example.segments if s.loss] == ["4 </s>", "<|im_end|>\n"]


def test_validates_role_order_across_slices(spark):
    roles_by_code = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
    }
    expected = {
        "sua": (True, None, True),
        "uatta": (True, None, True),
        "uau": (True, None, False),
        "a": (False, 0, True),
        "uua": (False, 1, True),
        "uasua": (False, 2, True),
        "uax": (False, 2, False),
    }
    for spacing in (1, 700, 5000):
        rows = [
            (conv_id, (position - 1) * spacing, roles_by_code[code], "hello")
            for conv_id, role_sequence in enumerate(expected)
            for position, code in enumerate(role_sequence)
        ]
        actual = [
            row for _, row in sorted(format_and_check_examples(spark, rows).items())
        ]
        assert [(row.valid, row.first_fault, row.complete) for row in actual] == [
            *expected.values()
        ]


@pytest.mark.parametrize("template", [chat.INSTRUCT, chat.CHATML])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    controls = template.control_strings
    fragments = [
        *controls,
        *(c[:2] for c in controls),
        *(c[1:] for c in controls),
        *"\\\\\n$<[ é🙂",
    ]
    roles = ["user", "assistant", "system", "user\n", *controls]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for conv_id in range(60)
        for turn in range(6)
    ]
    examples = format_and_check_examples(spark, rows, template)
    assert [tuple(turn) for n in range(60) for turn in examples[n].turns] == [
        r[2:] for r in rows
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "[INST]\\" * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "user", long_text),
        (None, 9000, "assistant", ""),
    ]
    examples = format_and_check_examples(spark, rows)
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", "last"),
    ]
    assert examples[1].turns == expected_turns
    assert examples[1].first_fault == 1
    assert examples[None].turns == [("user", long_text), ("assistant", "")]
    assert examples[None].valid


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert format_and_check_examples(spark, []) == {}
    for operator in (chat.format_turns, chat.format_conversations):
        result = operator(make_turns_df(spark, [(1, 0, "user", "")]))
        assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_rejects_marker_without_control_string_prefix():
    with pytest.raises(ValueError, match="must begin with a control string"):
        replace(chat.CHATML, roles={"user": chat.RoleFormat("User: ", "<|im_end|>")})
