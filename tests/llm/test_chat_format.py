"""Formatted conversations are read back and compared with the messages they were made from."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riskscreen.llm.chat_format import PARTS, chat_digest, escape, format_chats, read_chats, text_parts, unescape

MESSAGES = "conv_id bigint, turn bigint, role string, text string, end bigint, content string, loss string"


def messages():
    # Made up for the test: chat turns built from control strings, backslashes, line breaks and letters.
    rng, rows = random.Random(9), []
    bits = ["<", "|", "<|", "<|end|>", "<|turn|>", "<|says|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<\\|", "[\\INST]", "$1", "\n", "é", "😀", "a b"]
    for conv in range(40):
        for turn in range(rng.randrange(1, 9)):
            text = "".join(rng.choices(bits, k=rng.randrange(12)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "tool\n<|says|>", None]), rng.choice([text, text, None, ""]), 1, "c", "l"))
    return [*rows, (None, None, "assistant", "lost", 1, "c", "l"), (99, 0, "assistant", "x" * 100_000, 1, "c", "l"), rows[0]]


def test_round_trip_of_texts_and_mask(spark):
    rows = messages()
    said = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1], r[2] or "", r[3] or "")):
        said.setdefault(conv, []).append((role or "", text or ""))
    made = format_chats(spark.createDataFrame(rows, MESSAGES).repartition(5).withColumn("parts", text_parts()))
    read = {r.conv_id: [tuple(m) for m in r.messages] for r in read_chats(made).collect()}
    assert {c: sorted(m[:2] for m in ms) for c, ms in read.items()} == {c: sorted(ms) for c, ms in said.items()}
    assert all(m[2] == (m[1] if m[0] == "assistant" else None) for ms in read.values() for m in ms)
    for r in made.collect():
        assert r.turns[-1].end == len(r.formatted)
        for t in r.turns:
            frame = r.formatted[t.start : t.end]
            assert frame.startswith("<|turn|>") and frame.endswith("<|end|>") and frame.count("<|") == 3
            assert r.formatted[t.content_end : t.end] == "<|end|>" and r.formatted[: t.content_start].endswith("<|says|>")
    for r in chat_digest(made).collect():
        learned = "".join(m[2] for m in read[r.conv_id] if m[2] is not None)
        whole = "".join(f"{a}\n{b}\n" for a, b, _ in read[r.conv_id])
        assert (r.n_turns, r.loss_chars) == (len(read[r.conv_id]), len(learned))
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned))


@pytest.mark.parametrize("text", ["[INST]", "</s>", "<s>", "<|x|>", "<\\|", "[\\\\/INST] \\[INST]", "<<||", "plain < | [ s>"])
def test_no_control_string_is_left(spark, text):
    r = spark.createDataFrame([(text,)], "t string").select(escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).first()
    assert r.u == text
    assert not any(c in r.e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_attachments_keep_their_order(spark):
    # Made up for the test: a question with two pictures and a recording, and an answer with a document of unknown length.
    ask = [("text", "See ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("text", "<|image|>", None, None, None, None, None),
           ("image", None, "b.png", 28, 28, None, None), ("audio", None, "c.wav", None, None, 1.01, None)]
    rows = [(1, 1, "assistant", [("document", None, "d.pdf", None, None, None, None)]), (1, 0, "user", ask), (1, 2, "user", None)]
    r = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}")).first()
    assert [tuple(a) for a in r.attachments] == [(0, "image", "a.png", 3), (0, "image", "b.png", 1), (0, "audio", "c.wav", 26), (1, "document", "d.pdf", 1)]
    assert r.attachment_tokens == 31
    assert r.formatted == (
        "<|turn|>user<|says|>See <|image|><\\|image|><|image|><|audio|><|end|>"
        "<|turn|>assistant<|says|><|document|><|end|><|turn|>user<|says|><|end|>"
    )


def test_no_messages(spark):
    assert chat_digest(format_chats(spark.createDataFrame([], MESSAGES).withColumn("parts", text_parts()))).count() == 0
