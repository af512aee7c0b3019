"""Tests for chat example expansion and lossless round trips. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.support import create_df, read_rows
from tillhouse.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_examples,
    expand_examples,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    """Yield each conversation's id, turn count, digest, and assistant text length and digest."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is None, turn or 0, role or "", text or "")
            )
    for conv_id, turns in sorted(conversations.items()):
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def assert_round_trip(spark, rows, template=DEFAULT_TEMPLATE, **options):
    examples_df = expand_examples(
        create_df(spark, rows, TURNS_SCHEMA), template, **options
    )
    audit_rows = audit_examples(examples_df, template).collect()
    assert sorted(row[:5] for row in audit_rows) == list(compute_expected_digests(rows))


def test_creates_one_example_per_reply_with_full_history(spark):
    messages = zip(["user", "assistant"] * 3, ["hi", "😀 </s>", "and?", "no", "oh"])
    turns_df = create_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first, second = sorted(expand_examples(turns_df, keep_unanswered=False).collect())
    assert first.text == "[INST]user[/INST]hi</s>[INST]assistant[/INST]😀 <\\/s></s>"
    assert (
        second.text
        == first.text + "[INST]user[/INST]and?</s>[INST]assistant[/INST]no</s>"
    )
    loss_texts = [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ]
    assert loss_texts == ["😀 <\\/s>", "no"]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<|a|>", "<|b|>", "<|end|>")]
)
def test_control_strings_and_fragments_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(c[1:] for c in template.controls),
        *"<[\\\\\n$1é",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    roles = [
        rng.choice(["assistant", "user", generate_adversarial_text()])
        for _ in range(900)
    ]
    rows = [
        (n // 5, n, role, generate_adversarial_text()) for n, role in enumerate(roles)
    ]
    assert_round_trip(spark, rows, template)


def test_edge_cases_and_long_conversation_round_trip(spark, no_broadcast):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", None),
            (1, None, "assistant", "last"),
        ]
        * 2,
        (2, 0, None, "no role"),
        (3, 0, "assistant", "</s>"),
        (3, 0, "assistant", "<A"),
        (4, 0, "assistant", "long " * 200_000),
        (None, 0, "assistant", "stray"),
        *[(5, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(301)],
    ]
    assert_round_trip(spark, rows, turns_per_task=16)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_round_trip(spark, rows)


def test_empty_input_returns_no_examples(spark):
    assert_round_trip(spark, [])


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(role_start="<<SYS>>")
