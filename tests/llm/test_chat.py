"""Test that each reply's example parses back to its conversation prefix. Turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan, collect_sorted_rows
from touchline.llm.chat import ChatTemplate, loss_text, build_prefix_examples
from touchline.operators.frames import create_small_dataframe

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONVERSATION = [
    (1, 0, "user", "Hi 😀"),
    (1, 1, "assistant", "Yes</s>"),
    (1, 2, "user", "Bye"),
]
CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("<|im_",))


def collect_parsed_examples(examples_df, template=ChatTemplate()) -> list[tuple]:
    parsed_df = examples_df.select(
        "conv_id", "example_no", template.parse(col("text")), loss_text(template)
    )
    return [
        (conv_id, [*map(tuple, turns)], target)
        for conv_id, _, turns, target in collect_sorted_rows(parsed_df)
    ]


def test_builds_example_text_and_loss_span(spark):
    examples_df = build_prefix_examples(
        create_small_dataframe(spark, CONVERSATION, TURN_SCHEMA)
    )
    text = "<|user|>\nHi 😀</s>\n<|assistant|>\nYes<\\/s></s>\n"
    assert collect_sorted_rows(examples_df) == [
        (1, 0, True, text, text.index("Yes"), len(text) - len("</s>\n"))
    ]
    assert "Python" not in get_physical_plan(examples_df)


def test_optionally_includes_closing_marker_and_unanswered_turns(spark):
    turns_df = create_small_dataframe(
        spark, [*CONVERSATION, (2, 0, "user", "Anyone?")], TURN_SCHEMA
    )
    examples_df = build_prefix_examples(
        turns_df, train_on_closing=True, keep_unanswered=True
    )
    actual = [
        (conv_id, len(turns), target)
        for conv_id, turns, target in collect_parsed_examples(examples_df)
    ]
    assert actual == [(1, 2, "Yes</s></s>\n"), (1, 3, ""), (2, 1, "")]


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_long_adversarial_conversation_expands_to_all_prefixes(spark, template):
    rng = random.Random(1)
    fragments = [
        *"\\<|>\n$a",
        "</s>\n",
        "</s",
        "[INST]",
        "<|assistant|>\n",
        "<|im_end|>",
        "\\E",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(300)
    ]
    rows = rng.sample([(7, i, *turn) for i, turn in enumerate(turns)], len(turns))
    examples_df = build_prefix_examples(
        create_small_dataframe(spark, rows, TURN_SCHEMA), template
    )
    replies = [(i, text) for i, (role, text) in enumerate(turns) if role == "assistant"]
    assert collect_parsed_examples(examples_df, template) == [
        (7, turns[: i + 1], text) for i, text in replies
    ]


def test_escaping_is_reversible_and_leaves_no_control_strings(spark):
    template = ChatTemplate()
    texts = [*EDGE_CASE_TEXTS[1:], "<|>", "\\</s>\\", "".join(template.control_strings)]
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in collect_sorted_rows(
        make_documents_df(spark, texts).select(
            "text", escaped_col, template.unescape(escaped_col)
        )
    ):
        assert unescaped == text and not any(
            control in escaped for control in template.control_strings
        )


def test_handles_nulls_ties_and_duplicate_turns(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), *[(None, 2, "assistant", None)] * 2]
    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, TURN_SCHEMA), "end", "piece", "example_no"
    )
    turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
    ]
    expected = [
        (None, turns[:4], ""),
        (None, turns, ""),
        (None, [*turns, rows[0][2:]], "last"),
    ]
    assert collect_parsed_examples(build_prefix_examples(turns_df)) == expected


def test_rejects_marker_that_can_collide_with_text():
    with pytest.raises(ValueError, match="imitate"):
        ChatTemplate(closing="\n\n")


def test_empty_input_returns_no_examples(spark):
    assert (
        build_prefix_examples(create_small_dataframe(spark, [], TURN_SCHEMA)).collect()
        == []
    )
