"""Tests that long chat transcripts are identical regardless of the block size used to build them."""

import random

import pytest

from tests.support import NOON, create_df, collect_sorted_rows
from triage_prep.operators import chats


@pytest.mark.parametrize("block_size", [4, 64, chats.BLOCK_SIZE])
def test_transcripts_match_python_reference(spark, monkeypatch, block_size):
    monkeypatch.setattr(chats, "BLOCK_SIZE", block_size)
    rng = random.Random(1)
    # Synthetic messages, skewed towards chat 0, with many duplicate or null turn numbers.
    messages = [
        {
            "message_id": i,
            "chat_id": rng.choice([0, 0, i % 9]),
            "turn": rng.choice([None, 3, rng.randint(-50, 500)]),
            "role": rng.choice(["user", "assistant", "tool"]),
            "content": f"text {i}",
            "sent_at": NOON,
        }
        for i in range(-300, 600)
    ]
    expected = []
    for chat_id in range(9):
        chat_messages = [m for m in messages if m["chat_id"] == chat_id]
        chat_messages.sort(
            key=lambda m: (m["turn"] is None, m["turn"], m["message_id"])
        )
        turns = [
            f"<|{m['role']}|>\n{m['content']}</s>\n"
            for m in chat_messages
            if m["role"] != "tool"
        ]
        expected.append((chat_id, "".join(turns), len(chat_messages), len(turns), NOON))

    messages_df = create_df(
        spark, "chat_messages", messages + messages[::3] + messages[:1] * 200
    )
    assert (
        collect_sorted_rows(chats.build_transcripts(messages_df.repartition(5)))
        == expected
    )
