"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tillbook.llm.chat import (
    PART_FIELDS,
    format_conversations,
    parse_turns,
    extract_trained_text,
    with_text_parts,
)


def make_text_turns(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_text_parts(with_conflicting_columns(turns))


def make_typed_turns(spark, rows):
    part_schema = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
    schema = f"conv_id long, turn long, role string, parts array<struct<{part_schema}>>"
    return spark.createDataFrame(rows, schema)


def parse_conversations(conversations):
    formatted = F.col("formatted")
    parsed_df = conversations.select(
        "conv_id",
        parse_turns(formatted),
        extract_trained_text(formatted, F.col("loss_spans")),
    )
    return {
        conv_id: (turns, trained_text)
        for conv_id, turns, trained_text in parsed_df.collect()
    }


def test_arbitrary_text_and_roles_round_trip(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|image|>",
        "<|newline|>",
        *"<|\\\n$1 😀",
        "assistant",
    ]
    rng = random.Random(9)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", "user", random_text()]), random_text())
            for _ in range(4)
        ]
        for conv_id in range(150)
    }
    chats[-1] = [("assistant", "long <|" * 100_000)]
    chats[-2] = [("assistant", f"😀 turn {i} of very many") for i in range(30_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert parse_conversations(format_conversations(make_text_turns(spark, rows))) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in chats.items()
    }


def test_attachments_become_ordered_placeholders_with_expanded_tokens(spark):
    question = [
        {"type": "text", "text": "compare these"},
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf"},
        {"type": "video", "uri": "d.mp4"},
    ]
    answer = [
        {"text": "see <"},
        {"text": "|im_end|>"},
        {"type": "image", "uri": "e.png"},
        None,
    ]
    turns = make_typed_turns(
        spark, [(1, 0, "user", question), (1, 1, "assistant", answer)]
    )
    conversations = format_conversations(turns)
    row = conversations.first()
    assert [
        (a.uri, row.formatted[a.start : a.end], a.n_tokens) for a in row.attachments
    ] == [
        ("a.png", "<|image|>", 3 * 256),
        ("b.wav", "<|audio|>", 50),
        ("c.pdf", "<|document|>", 1024),
        ("d.mp4", "<|attachment|>", 1),
        ("e.png", "<|image|>", 256),
    ]
    assert row.n_tokens == 768 + 50 + 1024 + 1 + 256 + 5 + 2 * 5
    assert row.formatted.count("<|im_end|>") == 2
    assert parse_conversations(conversations)[1][1] == "see <|im_end|>"


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), *[(None, 2, "assistant", "twice")] * 2]
    expected = [("", ""), ("user", "a"), ("user", "b")]
    expected += [("assistant", "twice"), ("assistant", "twice"), ("user", "last")]
    assert parse_conversations(format_conversations(make_text_turns(spark, rows))) == {
        None: (expected, "twicetwice")
    }
    null_parts_df = format_conversations(
        make_typed_turns(spark, [(1, 0, "user", None)])
    )
    assert null_parts_df.first().formatted == "<|im_start|>user\n<|im_end|>\n"
    assert format_conversations(make_text_turns(spark, [])).collect() == []


def test_splits_long_conversation_into_segments(spark):
    turns = make_text_turns(spark, [(1, i, "user", str(i)) for i in range(25)])
    segments = (
        format_conversations(turns, turns_per_segment=10).orderBy("segment").collect()
    )
    assert len(segments) == 3
    full_text = format_conversations(turns).first().formatted
    assert "".join(row.formatted for row in segments) == full_text
