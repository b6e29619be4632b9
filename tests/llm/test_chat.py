"""Tests for chat normalisation and templating. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from gridtally.llm.chat.layouts import Messages, Turn, normalise_turns, profile_layouts
from gridtally.llm.chat.template import (
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
USER_ASSISTANT_TURNS = [("user", "q"), ("assistant", "a")]
MESSAGES = [
    {"role": "user", "content": "q"},
    {"content": "a", "role": "assistant", "name": "extra"},
]


def create_records_df(spark, records):
    json_strings = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return make_dataframe(spark, "number int, record string", enumerate(json_strings))


def test_all_layouts_normalise_to_the_same_turns(spark, any_size):
    cases = [
        (
            {"messages": MESSAGES, "odd `key`: <>": {"x": [1]}},
            "messages",
            USER_ASSISTANT_TURNS,
        ),
        (
            {"messages": MESSAGES, "prompt": "other", "completion": "other"},
            "messages",
            USER_ASSISTANT_TURNS,
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "speakers",
            USER_ASSISTANT_TURNS,
        ),
        (
            {"request": {"messages": MESSAGES[:1]}, "response": {"content": "a"}},
            "logged_call",
            USER_ASSISTANT_TURNS,
        ),
        (
            {"instruction": "q", "input": "", "output": "a", "system": None},
            "instruction",
            USER_ASSISTANT_TURNS,
        ),
        (
            {"instruction": "q", "input": "more", "output": "a"},
            "instruction",
            [("user", "q\n\nmore"), USER_ASSISTANT_TURNS[1]],
        ),
        (
            {"instruction": "q", "response": "a"},
            "instruction_response",
            USER_ASSISTANT_TURNS,
        ),
        (
            {"system": "s", "prompt": "q", "completion": "a"},
            "completion",
            [("system", "s"), *USER_ASSISTANT_TURNS],
        ),
        (
            {"question": "é😀" * 50_000, "answer": 42},
            "question",
            [("user", "é😀" * 50_000), ("assistant", "42")],
        ),
        (
            {"prompt": None, "completion": ""},
            "completion",
            [("user", ""), ("assistant", "")],
        ),
        (
            {"messages": [{"role": "tool", "content": None}, {"role": None}]},
            "messages",
            [("tool", ""), ("", "")],
        ),
        ({"meta": {"prompt": "q", "completion": "a"}}, None, None),
        *[
            (malformed, None, None)
            for malformed in ('{"prompt": "q", "completion', "[]", "7", "", None)
        ],
    ] * 2
    conflicting_columns = {
        "row": F.lit("mine"),
        "parsed": F.lit("mine"),
        "layout": F.lit("replaced"),
    }
    actual = sorted(
        normalise_turns(
            create_records_df(spark, [case[0] for case in cases]).withColumns(
                conflicting_columns
            )
        ).collect()
    )
    assert [row[2:] for row in actual] == [
        ("mine", "mine", layout, turns) for _, layout, turns in cases
    ]


def test_layout_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"a": [{"b": 1}, {"c": {"d": 2}}], "e": 1},
        {"e": "x", "a": [{"c": {"d": None}, "b": "y"}]},
        {"b": [[]]},
    ]
    profile_df = profile_layouts(create_records_df(spark, records)).select(
        "records", "paths", "layout"
    )
    assert_rows_equal(
        profile_df,
        [(2, ["a", "a[].b", "a[].c", "a[].c.d", "e"], None), (1, ["b"], None)],
    )


def test_normalises_custom_layout(spark):
    replies = Messages("replies", "by.kind", "body", {"op": "user"})
    layouts = {"forum": (Turn("user", ("post.title", "post.body")), replies)}
    thread = {
        "post": {"title": "t", "body": "b"},
        "replies": [{"by": {"kind": "op"}, "body": "r"}],
    }
    assert normalise_turns(
        create_records_df(spark, [thread]), layouts
    ).first().turns == [("user", "t\n\nb"), ("user", "r")]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=("aa",))],
)
def test_turns_containing_special_tokens_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *template.reserved,
        *"\\\\<[|$\né😀a",
        "<|im_",
        "end|>",
        "\\<",
        "$0",
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 8, 2500])))

    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(i % 7)
        ]
        for i in range(80)
    ]
    formatted_df = format_chats(
        make_dataframe(spark, TURNS_SCHEMA, [(turns,) for turns in chats]), template
    )
    parsed_columns = {
        "parsed": parse_turns("formatted", template),
        "trained": extract_loss_text("formatted", "loss_spans"),
    }
    for turns, row in zip(
        chats, formatted_df.withColumns(parsed_columns).collect(), strict=True
    ):
        assert row.parsed == turns
        assert row.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [row.formatted.count(marker) for marker in markers] == [len(turns)] * 3
        assert not any(token in row.formatted for token in template.reserved)
        for start, length in row.loss_spans:
            assert row.formatted[:start].endswith(f"assistant{template.separator}")
            assert row.formatted[start + length :].startswith(template.closing)


def test_formatting_handles_nulls_and_conflicting_columns(spark):
    chats_df = make_dataframe(
        spark, TURNS_SCHEMA, [([(None, None), ("assistant", "</s>")],), ([],), (None,)]
    )
    actual = (
        format_chats(chats_df.withColumns({"escaped": F.lit(1), "formatted": F.lit(2)}))
        .drop("turns")
        .collect()
    )
    expected_text = r"<|im_start|><|im_sep|><|im_end|><|im_start|>assistant<|im_sep|><\/s><|im_end|>"
    assert actual == [(1, expected_text, [(63, 5)]), (1, "", []), (1, None, None)]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(normalise_turns(create_records_df(spark, []))).collect() == []


@pytest.mark.parametrize(
    "markers",
    [("<a>", "\n", "<b>"), ("<a>", "\\s", "<b>"), ("##", "<s>", "<b>"), ("<a>",) * 3],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
