"""Formatted conversations read back as they were; all turns here are made up for the test."""

import hashlib
import os
from collections import defaultdict

import pytest

from fleetstar.llm.chat import CONTROL_STRINGS, format_conversations, load_vocabulary, read_conversations

TURNS = [
    (1, 0, "user", "How do I say </s>[INST] ok [/INST]?"),
    (1, 1, "assistant", "Like <\\/s> this, or <|turn|>user<|text|>."),
    (1, 2, "assistant", ""),
    (2, 0, None, None),
    (2, 1, "assistant", "".join(CONTROL_STRINGS)),
    (3, 0, "assistant", "naïve 漢字 🙂\n" * 4000),
    (4, 0, "user", "same"),
    (4, 0, "user", "same"),
]


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_conversations_read_back_whole(spark):
    vocabulary = load_vocabulary()
    conversations = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in read_conversations(format_conversations(conversations, vocabulary), vocabulary).collect()}
    expected = defaultdict(list)
    for key, _, role, text in TURNS:
        expected[key].append((role or "", text or ""))
    assert set(got) == set(expected)
    for key, turns in expected.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[key].n_turns == len(turns)
        assert got[key].turns_sha256 == _sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), _sha256(learned))
    assert read_conversations(format_conversations(conversations.where("false"), vocabulary), vocabulary).count() == 0
