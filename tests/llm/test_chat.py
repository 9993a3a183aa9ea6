"""Round-trip tests for prefix-target expansion. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.chat import ChatTemplate, audit_examples, expand_conversations
from cohortscope.runtime import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = (
    "<",
    "\\",
    "s>",
    "/s>",
    "sep>",
    "[",
    "INST]",
    "/INST]",
    "</s>",
    "$1",
    "\n",
    "é🙂",
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "a</s>"),
        ("user", "more"),
        ("assistant", "b"),
    ]
    turns_df = create_small_dataframe(
        spark,
        [(7, i, *m) for i, m in enumerate([*messages, ("user", "bye")])],
        TURNS_SCHEMA,
    )
    examples = sorted(
        expand_conversations(turns_df).collect(), key=lambda row: row.n_turns
    )
    first = "<s>user<sep>hi</s><s>assistant<sep>a<\\/s></s>"
    second = first + "<s>user<sep>more</s><s>assistant<sep>b</s>"
    assert [row.text for row in examples] == [
        first,
        second,
        second + "<s>user<sep>bye</s>",
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "a<\\/s>",
        "b",
        "",
    ]
    assert [(row.has_target, row.is_whole) for row in examples] == [
        (1, 0),
        (1, 0),
        (0, 1),
    ]
    assert expand_conversations(turns_df, keep_unanswered=False).count() == 2
    assert audit_examples(expand_conversations(turns_df.limit(0))).count() == 0


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng, template = random.Random(0), ChatTemplate()
    texts = ["".join(rng.choices(FRAGMENTS, k=8)) for _ in range(2000)] + [
        "a < b [1] \\"
    ]
    escaped = template.escape(F.col("text"))
    rows = (
        documents(spark, texts)
        .select("text", escaped, template.unescape(escaped))
        .collect()
    )
    for text, escaped_text, unescaped_text in rows:
        assert unescaped_text == text
        assert not any(control in escaped_text for control in template.controls)
    assert rows[-1][1] == texts[-1]


def test_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ("user", "assistant", "assistant", None, "<sep>\n")
    rows = [
        (
            conv_id,
            rng.choice([None, *range(n)]),
            rng.choice(roles),
            "".join(rng.sample(FRAGMENTS, 3)),
        )
        for conv_id, n in [
            (None, 3),
            (0, 1),
            (1, 300),
            *((conv_id, 6) for conv_id in range(2, 20)),
        ]
        for _ in range(n)
    ]
    rows += rows[:9] + [
        (99, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, TURNS_SCHEMA),
        "n_turns",
        "end",
        "written",
        "cuts",
    )
    audit_rows = audit_examples(expand_conversations(turns_df)).collect()
    assert len(audit_rows) == len({row[0] for row in rows})
    for row in audit_rows:
        conv_turns = (
            (t is None, t, r or "", text or "")
            for c, t, r, text in rows
            if c == row.conv_id
        )
        messages = [turn[2:] for turn in sorted(conv_turns)]
        replies = "".join(text for role, text in messages if role == "assistant")
        assert row.n_turns == len(messages)
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        )
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha256(replies))


@pytest.mark.parametrize("marker", ["", "#", "<<", "<a\\>", "<s>>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
