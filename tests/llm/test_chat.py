"""Tests for chat templates. All conversation turns are synthetic."""

import random
from dataclasses import replace

import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns
from veedor.llm import chat
from veedor.llm.chat import INSTRUCT_TEMPLATE, Role
from veedor.sources.literals import create_local_dataframe

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "critic",
    "-": None,
}


def make_turns_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df, ["segments", "body", "valid", "block"])


def test_segment_loss_mask_follows_template(spark):
    assistant_role = Role("[ANSWER]", "</s>", loss=True, closing_loss=True)
    template = replace(
        INSTRUCT_TEMPLATE,
        roles={**INSTRUCT_TEMPLATE.roles, "assistant": assistant_role},
    )
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "Yes"), (1, 0, "user", "A & <s>?")]
    )
    (row,) = chat.format_chats(turns_df, template).collect()
    assert row.text == "<s>[INST]A &0; &1;?[/INST][ANSWER]Yes</s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["Yes", "</s>"]


def test_turn_order_validation_reports_first_invalid_turn(spark):
    cases = {
        "suaua": (True, None),
        "uata": (True, None),
        "uau": (False, None),
        "a": (False, 0),
        "uuas": (False, 1),
        "uasua": (False, 2),
        "ux": (False, 1),
        "u-a": (False, 1),
        "ua" * 1500: (True, None),
        "ua" * 1024 + "a": (False, 2048),
    }
    rows = [
        (n, i, ROLES[role_code], "")
        for n, case in enumerate(cases)
        for i, role_code in enumerate(case)
    ]
    rows += [(-1, 0, "user", ""), (-1, 1, "assistant", ""), (-1, 1, "assistant", "")]
    rows += [(-2, 0, "user", ""), (-2, None, "assistant", "")]
    rows += [(None, -5000, "user", ""), (None, 10**12, "assistant", "")]
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())]
    expected += [(-1, False, 1), (-2, False, None), (None, True, None)]
    assert_rows(chat.validate_turn_order(make_turns_df(spark, rows[::-1])), expected)


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(8)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "&",
        "&1;",
        "&0;",
        "0;",
        "<",
        "/s>",
        "[",
        "INST]",
        "\n",
        "😀",
        "\\",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (
                rng.choice([*ROLES.values(), generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(6)
        ]
        for conv_id in (None, *range(100))
    }
    chats[100] = [("user", None), ("assistant", "</s>" * 100_000)]
    rows = [(n, i, *turn) for n, turns in chats.items() for i, turn in enumerate(turns)]
    chats[101] = [
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "b"),
        ("assistant", "late"),
    ]
    rows += [(101, i, *turn) for i, turn in zip((0, 0, 0, None), chats[101])]
    formatted_df = chat.format_chats(make_turns_df(spark, rng.sample(rows, len(rows))))
    parsed_df = formatted_df.selectExpr(
        "conv_id", chat.parse_turns("text"), chat.extract_loss_text("segments")
    )
    assert {
        row[0]: (list(map(tuple, row[1])), row[2]) for row in parsed_df.collect()
    } == {
        conv_id: (
            [(role or "", text or "") for role, text in turns],
            "".join(text for role, text in turns if role == "assistant"),
        )
        for conv_id, turns in chats.items()
    }


def test_empty_input_returns_no_conversations(spark):
    assert_rows(chat.format_chats(make_turns_df(spark, [])), [])


@pytest.mark.parametrize(
    "change",
    [
        {"beginning": "&s"},
        {"beginning": "]["},
        {"name_end": "[INST]"},
        {"accepting": ("done",)},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)
