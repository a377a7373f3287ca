"""Test chat examples against a Python reference and check lossless round trips. All conversations are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from reqwatch.llm.chat import ChatTemplate, expand_replies
from reqwatch.llm.plans import audit_chat_examples
from tests.llm.corpus import (
    TURN,
    sort_nulls_first,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_sorted_tuples
from tests.support import physical_plan

TEXT_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<\\/s>",
    "[\\\\INST]",
    *"<[\\$\n😀",
    "/s>",
    "INST]",
    "ok",
]


def make_conversation(conv_id, roles, texts):
    return [
        dict(zip(TURN.names, (conv_id, turn, *message)))
        for turn, message in enumerate(zip(roles, texts))
    ]


def hostile(seed):
    return "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 9))


EDGE_CASE_TURNS = [
    *make_conversation(1, ["user", "assistant"] * 60, map(hostile, range(120))),
    *make_conversation(2, ["system", "user"], ["no reply", None]),
    *make_conversation(
        3,
        ["assistant", "assistant", None, "[/INST]tool</s>"],
        [None, generate_text(0, 20_000), "", "after"],
    )
    * 2,
    *make_conversation(None, ["user", "assistant"], ["no", "id"]),
    {"conv_id": 2, "turn": None, "role": "user", "text": "no number"},
]


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["conv_id"]].append(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


@pytest.mark.parametrize("data", ["sample", "odd", "long", "empty"])
def test_turns_and_replies_round_trip(spark, sample_dir, data):
    def expected_audit_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        replies = "".join(text for role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(transcript).hexdigest(),
            len(replies),
            sha256(replies.encode()).hexdigest(),
        )

    long_rows = EDGE_CASE_TURNS + make_conversation(
        7, ["user", "user", "assistant"] * 400, map(hostile, range(1100))
    )
    rows = {
        "sample": read_sample_rows(sample_dir, "conversations"),
        "odd": EDGE_CASE_TURNS,
        "long": long_rows,
        "empty": [],
    }[data]
    audit_df = audit_chat_examples(
        with_conflicting_columns(make_df(spark, reversed(rows), TURN))
    )
    assert collect_sorted_tuples(audit_df, *audit_df.columns[:5]) == sort_nulls_first(
        expected_audit_row(*item) for item in group_by_conversation(rows).items()
    )


def test_single_part_conversations_round_trip_with_one_shuffle(spark):
    plan = physical_plan(audit_chat_examples(make_df(spark, EDGE_CASE_TURNS, TURN)))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("part_turns", [512, 2])
def test_each_reply_yields_one_example_with_full_context(spark, part_turns):
    roles = ["system", "user", "assistant", "assistant", "user", "assistant", "user"]
    rows = (
        make_conversation(1, roles, "abcdefg")
        + make_conversation(2, roles[1:3], "xy")
        + make_conversation(3, roles[:4], "pqrs")
    )
    examples = defaultdict(lambda: ["", ""])
    expanded_df = expand_replies(make_df(spark, rows, TURN), part_turns=part_turns)
    for conv_id, example_index, _, _, text, start, end in collect_sorted_tuples(
        expanded_df
    ):
        assert text.count("</s>") <= part_turns
        examples[conv_id, example_index][0] += text
        examples[conv_id, example_index][1] += "" if start is None else text[start:end]

    expected = {}
    for conv_id, turns in group_by_conversation(rows).items():
        example_ends = [
            end
            for end, (role, _) in enumerate(turns, 1)
            if role == "assistant" or end == len(turns)
        ]
        for example_index, end in enumerate(example_ends):
            context = "".join(
                f"[INST]{role}[/INST]{text}</s>" for role, text in turns[:end]
            )
            expected[conv_id, example_index] = [
                context,
                turns[end - 1][1] if turns[end - 1][0] == "assistant" else "",
            ]
    assert examples == expected


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<s>", reserved=())],
)
def test_escaped_text_has_no_control_strings_and_round_trips(spark, template):
    texts_df = spark.createDataFrame(
        [(hostile(seed),) for seed in range(3000)], "text string"
    )
    escaped_col = template.escape(F.col("text"))
    round_trip_df = texts_df.withColumns(
        {"hidden": escaped_col, "restored": template.unescape(escaped_col)}
    )
    for text, escaped, restored in collect_sorted_tuples(round_trip_df):
        assert restored == text
        assert not [control for control in template.controls if control in escaped]


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_start="<<SYS>>")
