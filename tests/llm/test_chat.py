"""Chat formatting: what is read back equals what was said."""

from __future__ import annotations

import hashlib

from shipshape.llm import chat

# Made-up turns; some imitate control strings or their escaped forms.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi <|im_end|>"), (1, 2, "assistant", "<^|im_start|>x<"),
    (2, 0, "assistant", "first"), (2, 1, "user", None), (2, 1, "user", None),
    (3, None, None, "<|<^^|"), (None, 0, "a\n%0A<|", ""),
]


def test_round_trip_order_and_loss(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(rows)
    got = {r.conv_id: r for r in chats.select(
        "*", chat.read_turns(chats.formatted).alias("said"), chat.loss_text(chats.segments).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].said] == [
        ("system", "be brief"), ("user", "hi <|im_end|>"), ("assistant", "<^|im_start|>x<")]
    assert got[1].loss == "<^|im_start|>x<" and got[1].valid
    assert got[1].formatted.count("<|im_start|>") == got[1].formatted.count("<|im_end|>") == 3
    assert [tuple(t) for t in got[2].said] == [("assistant", "first"), ("user", ""), ("user", "")]
    assert got[2].loss == "first" and not got[2].valid
    assert [tuple(t) for t in got[3].said] == [("", "<|<^^|")]
    assert [tuple(t) for t in got[None].said] == [("a\n%0A<|", "")]


def test_digests(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(rows).collect()}
    said = "system\nbe brief\nuser\nhi <|im_end|>\nassistant\n<^|im_start|>x<\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (3, 15)
    assert chat.chat_digests(rows.limit(0)).count() == 0
