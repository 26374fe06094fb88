"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from floorpulse.llm.chat import (
    START_STATE,
    ChatTemplate,
    Role,
    format_chats,
    audit_formatted_chats,
    turn_sort_keys,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def collect_formatted_turns(spark, rows, template=ChatTemplate()):
    conflicting_columns = {
        name: lit("clash") for name in ("place", "count", "fault", "segments")
    }
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(conflicting_columns)
    return format_chats(turns_df, template).orderBy(turn_sort_keys()).collect()


def flatten_segments(turns):
    return [segment for turn in turns for segment in turn.segments]


def test_loss_applies_only_to_assistant_text(spark):
    segments = flatten_segments(
        collect_formatted_turns(
            spark, [(1, 9, "assistant", "Hello."), (1, 2, "user", "Hi")]
        )
    )
    assert [(row.text, row.loss) for row in segments] == [
        ("### User: ", False),
        ("Hi", False),
        ("</turn>\n", False),
        ("### Assistant: ", False),
        ("Hello.", True),
        ("</turn>\n", False),
    ]


def test_state_machine_flags_out_of_order_turns(spark):
    cases = {
        "suaua": "+++++",
        "a": "-",
        "uua": "+-+",
        "uasu": "++-+",
        "uaau": "++-+",
        "uta": "+--",
    }
    rows = [
        (conv_id, 3000 * turn, ROLES[role_code], "x")
        for conv_id, role_codes in enumerate(cases)
        for turn, role_code in enumerate(role_codes)
    ]
    flags = defaultdict(str)
    for row in collect_formatted_turns(spark, rows):
        flags[row.conv_id] += "+" if row.in_order else "-"
    assert list(flags.values()) == list(cases.values())


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        "#",
        "###",
        "\\",
        "</turn>",
        "\n",
        "<",
        "/turn>",
        " ",
        ":",
        "### Assistant: ",
        "$0",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(3000)
    ]
    segments = flatten_segments(
        collect_formatted_turns(
            spark, [(1, index, *turn) for index, turn in enumerate(turns)]
        )
    )
    assert len(segments) == 9000
    assert not any(
        control in row.text for row in segments[1::3] for control in template.controls
    )
    assert list(template.read_turns(["".join(row.text for row in segments)])) == turns


def test_nulls_ties_and_duplicates_round_trip(spark):
    rows = [
        (None, None, "assistant", "last \\"),
        (None, 1, "assistant", "é"),
        (None, 1, "assistant", "é"),
        (None, 1, None, "tie"),
        (None, -5, "user", None),
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    [audit] = audit_formatted_chats(format_chats(turns_df)).collect()
    expected_transcript = (
        "user\n\n\ntie\nassistant\né\nassistant\né\nassistant\nlast \\\n"
    )
    assert (audit.n_turns, audit.loss_chars, audit.is_valid) == (5, 8, False)
    assert (
        audit.turns_sha256 == hashlib.sha256(expected_transcript.encode()).hexdigest()
    )
    assert audit.loss_sha256 == hashlib.sha256("éélast \\".encode()).hexdigest()
    assert audit_formatted_chats(format_chats(turns_df.limit(0))).isEmpty()


def test_custom_template_is_applied_and_validated(spark):
    template = ChatTemplate(
        roles={"bot": Role("<|bot|>", (START_STATE, "spoken"), "spoken", loss=True)},
        other_role=("<|as ", "<|says|>"),
        end_of_turn="<|end|>",
        controls=("<|",),
        loss_on_end=True,
    )
    turns = collect_formatted_turns(
        spark, [(1, 0, "bot", "<|end|>"), (1, 0, "bot", "b")], template
    )
    segments = flatten_segments(turns)
    assert (
        "".join(row.text for row in segments if row.loss) == r"<\|end|><|end|>b<|end|>"
    )
    assert all(turn.in_order for turn in turns)
    with pytest.raises(ValueError, match="no control string"):
        ChatTemplate(end_of_turn="\n")
