"""Chat formatting: exact round trips of made-up turns, attachments in order."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.llm import chat

TURNS = f"conv_id long, turn int, role string, parts {chat.PARTS}, text string"


def text(value):
    return ("text", value, None, None, None, None, None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="<|\\>aé$\n", max_size=12), min_size=30, max_size=30))
def test_any_text_is_read_back(spark, texts):
    rows = [(k // 3, k % 3, ("user", "assistant", t)[k % 3], [text(t)], None) for k, t in enumerate(texts)]
    formatted = chat.format_chats(spark.createDataFrame(rows, TURNS))
    for row in formatted.select("conv_id", chat.turns_in(chat.chat_text("segments")).alias("turns"), chat.learned_text("segments").alias("learned")).collect():
        own = texts[3 * row.conv_id : 3 * row.conv_id + 3]
        assert [tuple(t) for t in row.turns] == list(zip(["user", "assistant", own[2]], own))
        assert row.learned == own[1] + (own[2] if own[2] == "assistant" else "")


def test_attachments_keep_their_order_and_are_not_learned(spark):
    parts = [
        text("see "),
        ("image", None, "a.png", 57, 28, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None),
        text(" and <|image|>"),
        ("document", None, "c.pdf", None, None, None, 2),
        ("video", None, "d.mp4", None, None, None, None),
        ("image", None, None, None, None, None, None),
    ]
    row = chat.format_chats(spark.createDataFrame([(1, 0, "assistant", parts, "")], TURNS)).first()
    assert "".join(s.text for s in row.segments) == (
        "<|turn|>assistant<|text|>see <|image|><|audio|> and <\\|image|><|document|><|attachment|><|image|><|end|>"
    )
    assert [s.text for s in row.segments if s.learned] == ["see ", " and <\\|image|>"]
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 1024), ("attachment", "d.mp4", 1), ("image", None, 1)
    ]
    assert row.attachment_tokens == 1067


def test_checksums_of_odd_chats(spark):
    """Made up: missing roles, texts and numbers, a repeated turn, a very long text."""
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "first"), (1, 1, "assistant", "b"), (2, 0, "assistant", "x |" * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.chat_checksums(chat.format_chats(turns.withColumn("parts", chat.text_part(F.col("text"))))).collect()}
    lines = "\nfirst\nuser\n\nassistant\nb\nassistant\nb\n"
    assert (found[1].n_turns, found[1].turns_sha256) == (4, hashlib.sha256(lines.encode()).hexdigest())
    assert (found[1].loss_chars, found[1].loss_sha256) == (2, hashlib.sha256(b"bb").hexdigest())
    assert found[2].loss_chars == 150_000
    assert chat.format_chats(turns.limit(0).withColumn("parts", chat.text_part(F.col("text")))).count() == 0
