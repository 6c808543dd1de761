"""Tests for chat formatting, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from bellwright.llm.chat import ChatTemplate, format_conversations
from bellwright.llm.queries import conversation_digests
from tests.llm.corpora import table

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "<|say|>", "<|more|>", "<|end|>"),
]


def generate_edge_case_turns() -> tuple[list[tuple], dict[int, list[tuple]]]:
    """Return rows with embedded delimiters, nulls, ties and duplicates, and expected turns by id."""
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "turn>",
        "</turn>",
        "<break>",
        "<text>",
        "|end|>",
        "\n",
        "😀",
        "$1",
        " ok",
    ]
    rows = [
        (
            rng.choice([0, 0, rng.randrange(40), None]),
            rng.choice([None, *range(30)]),
            rng.choice(["user", "assistant", "assistant", "<text>", None]),
            "".join(rng.choices(fragments, k=rng.randrange(9))) or None,
        )
        for _ in range(600)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long " * 200_000)]
    turns = defaultdict(list)
    for conv_id, _, role, text in sorted(
        (conv_id, 99 if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ):
        turns[conv_id].append((role, text))
    return rows, turns


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "a\\b </turn>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "1 < 2?"),
    ]
    (row,) = format_conversations(table(spark, rows, SCHEMA)).collect()
    assert row.text == (
        "<turn>user<text>Hi<break>1 < 2?</turn>\n<turn>assistant<text>a\\b <\\/turn></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a\\b <\\/turn>"]


@pytest.mark.parametrize("template", TEMPLATES)
def test_turns_and_loss_spans_round_trip(spark, either_plan, template):
    rows, expected = generate_edge_case_turns()
    parts = format_conversations(
        table(spark, rows, SCHEMA), template, turns_per_part=16
    )
    parsed_columns = template.turns_of(parts.text), template.texts_under(
        parts.text, parts.loss_spans
    )
    turns = defaultdict(list)
    for conv_id, part, parsed_turns, loss_texts in sorted(
        parts.select("conv_id", "part", *parsed_columns).collect()
    ):
        assert len(turns[conv_id]) == 16 * part and len(parsed_turns) <= 16
        assert loss_texts == [
            text for role, text in parsed_turns if role == "assistant"
        ]
        turns[conv_id] += parsed_turns
    assert turns == expected


def test_digests_cover_all_parts(spark):
    rows, expected = generate_edge_case_turns()
    digests = conversation_digests(
        table(spark, rows, SCHEMA), turns_per_part=16
    ).collect()
    assert len(digests) == len(expected)
    for row in digests:
        turns = expected[row.conv_id]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss_text))
        assert row.turns_sha256 == hashlib.sha256(full_text.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_block_continues_across_part_boundaries(spark, either_plan):
    roles = ["user"] * 5 + ["assistant"] * 13 + ["user"] * 3 + [None] * 9
    turns = table(
        spark, [(1, n, role, f"t{n}") for n, role in enumerate(roles)], SCHEMA
    )
    (unsplit,) = format_conversations(turns).collect()
    (digest,) = conversation_digests(turns, turns_per_part=3).collect()
    assert digest.formatted_chars == len(unsplit.text)
    parts = sorted(
        format_conversations(turns, turns_per_part=3, self_contained=False).collect()
    )
    assert len(parts) == 10 and "".join(part.text for part in parts) == unsplit.text
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [f"t{n}" for n in range(5, 18)]


def test_rejects_unescapable_delimiters():
    with pytest.raises(ValueError, match="marks"):
        ChatTemplate(opening="### ")


def test_handles_empty_input(spark):
    assert format_conversations(table(spark, [], SCHEMA)).count() == 0
