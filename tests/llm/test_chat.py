"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tailgauge.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_span_texts,
)
from tailgauge.llm.queries import chat_digests
from tests.llm.corpus import get_physical_plan, uses_python_udf, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_conversations(spark, rows, template=ChatTemplate()):
    samples = format_conversations(table(spark, rows, TURNS_SCHEMA), template)
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = samples.select(
        "conv_id",
        parse_turns(text, template),
        extract_loss_span_texts(text, spans, template),
    )
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_texts)
        for conv_id, turns, loss_texts in parsed.collect()
    }


def test_formats_conversation_with_loss_spans(spark):
    turns = [("system", "Be brief."), ("user", "Hé"), ("user", "[INST]")]
    turns += [("assistant", "a"), ("assistant", "bc"), ("tool", "1")]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    sample = format_conversations(table(spark, rows[::-1], TURNS_SCHEMA)).first()
    assert sample.formatted == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hé[MORE][\INST][/INST][REPLY]a[MORE]bc</s>[ROLE]tool[TEXT]1[/ROLE]"
    )
    assert [
        sample.formatted.encode()[span.start : span.end] for span in sample.loss_spans
    ] == [b"a", b"bc"]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(begin="<|start|>", roles={"user": ("<|user|>", "<|end.|>")}),
    ],
)
def test_round_trip_preserves_adversarial_texts_and_roles(spark, template):
    rng = random.Random(1)
    controls = template.control_strings()
    fragments = [
        *(
            piece
            for control in controls
            for piece in (control, control[1:], control[:-1])
        ),
        *"[<>]\\\\$\n😀 ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "system", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(length)
        ]
        for conv_id, length in enumerate([1, 2, 31, 32, 33, 200, *[6] * 100])
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert round_trip_conversations(spark, rows, template) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "nobody"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (None, 0, "assistant", None),
    ]
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("", "nobody"),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    assert round_trip_conversations(spark, rows) == {
        1: (turns, ["twice", "twice"]),
        None: ([("assistant", "")], [""]),
    }


def test_handles_very_long_conversations_and_texts(spark):
    turns = [
        ("assistant" if index % 3 else "user", f"turn {index} é")
        for index in range(20_000)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)] + [
        (2, 0, "assistant", "</s>\\" * 300_000)
    ]
    result = round_trip_conversations(spark, rows)
    assert result[1][0] == turns
    assert result[2][1] == ["</s>\\" * 300_000]


def test_splits_conversation_by_turns_per_sample(spark):
    df = table(
        spark, [(1, index, "user", str(index)) for index in range(3)], TURNS_SCHEMA
    )
    parts = (
        format_conversations(df, turns_per_sample=2)
        .select("part", "formatted")
        .collect()
    )
    assert dict(parts) == {0: "<s>[INST]0[MORE]1[/INST]", 1: "<s>[INST]2[/INST]"}


def test_digests_use_one_shuffle_and_ignore_extra_columns(spark):
    rows = [(1, 0, "user", "Hi", 0, 0), (1, 1, "assistant", "😀</s>", 1, 1)]
    report = chat_digests(
        table(spark, rows, f"{TURNS_SCHEMA}, part int, formatted int")
    )
    assert get_physical_plan(report).count("Exchange") == 1 and not uses_python_udf(
        report
    )
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest()
        for text in ("user\nHi\nassistant\n😀</s>\n", "😀</s>")
    )
    assert report.collect() == [
        (
            1,
            2,
            turns_digest,
            5,
            loss_digest,
            len(r"<s>[INST]Hi[/INST][REPLY]😀<\/s></s>"),
        )
    ]


def test_handles_empty_input(spark):
    assert round_trip_conversations(spark, []) == {}


@pytest.mark.parametrize("begin", ["[INST]", "User:", "<a<b>"])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin=begin)
