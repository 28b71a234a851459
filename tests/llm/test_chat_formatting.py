"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import chat_formatting as chat
from footfall.sources.literals import create_literal_df
from tests.llm.made_up import to_multiset


def turns(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hé"),
        ("assistant", "🙂"),
        ("user", "?"),
        ("assistant", "ok"),
        ("user", "!"),
    ]
    turns_df = turns(
        spark, [(1, index, *turn) for index, turn in enumerate(messages)][::-1]
    )
    first, second = chat.expand_replies(turns_df).orderBy("n_turns").collect()
    assert first.text == "<turn>user<text>hé</turn><turn>assistant<text>🙂</turn>"
    assert (
        second.text
        == f"{first.text}<turn>user<text>?</turn><turn>assistant<text>ok</turn>"
    )
    assert [e.text[e.loss_start :][: e.loss_length] for e in (first, second)] == [
        "🙂",
        "ok",
    ]
    with_unanswered = chat.expand_replies(turns_df, keep_unanswered=True)
    actual = set(
        to_multiset(with_unanswered.select("n_turns", "loss_length", "is_whole"))
    )
    assert actual == {(2, 1, False), (4, 2, False), (5, 0, True)}


@pytest.mark.parametrize("turns_per_task", [512, 9])
def test_texts_containing_template_markers_round_trip(spark, turns_per_task):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rng = random.Random(0)
    fragments = [
        *chat.MARKERS,
        "\\",
        "<",
        "<\\",
        "turn>",
        "/turn>",
        "\n",
        "$1",
        "é",
        "### Assistant: ",
    ]
    rows, expected = [], {}
    for conv_id in range(60):
        roles = rng.choices(
            ["user", "assistant", *fragments[:4]], [3, 3, 1, 1, 1, 1], k=conv_id + 1
        )
        messages = [
            (role, "".join(rng.choices(fragments, k=rng.randrange(6))))
            for role in roles
        ]
        rows += [(conv_id, 10 * index, *turn) for index, turn in enumerate(messages)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[
            conv_id,
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        ] = 1
    rng.shuffle(rows)
    turns_df = turns(spark, rows)
    examples = chat.expand_replies(
        turns_df, keep_unanswered=True, turns_per_task=turns_per_task
    )
    assert (
        examples._jdf.queryExecution().executedPlan().toString().count(" Exchange ")
        == 1
    )
    audit = chat.audit_examples(examples)
    assert "Python" not in audit._jdf.queryExecution().executedPlan().toString()
    assert to_multiset(audit.drop("formatted_chars")) == expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    messages = [
        (0, None, None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "user", "b" * 10**6),
    ]
    messages.append((None, "assistant", None))
    turns_df = turns(spark, [(None, *turn) for turn in messages[::-1]]).withColumn(
        "body", F.lit("mine")
    )
    examples = chat.expand_replies(turns_df, turns_per_task=2)
    assert set(to_multiset(examples.select("conv_id", "n_turns"))) == {
        (None, 2),
        (None, 3),
        (None, 5),
    }
    (parsed_turns,) = (
        examples.filter("is_whole").select(chat.parse_turns(F.col("text"))).first()
    )
    assert list(map(tuple, parsed_turns)) == [
        (role or "", text or "") for _, role, text in messages
    ]


def test_empty_input_yields_no_examples(spark):
    assert chat.audit_examples(chat.expand_replies(turns(spark, []))).collect() == []
