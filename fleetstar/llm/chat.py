"""Formats conversations for training, token by token, with a loss mask.

Every turn is `<|turn|>role<|text|>text<|end|>`. Roles and texts are encoded on their own
and the ids of the three marks, which lie behind the vocabulary, are put between them; no
text can produce such an id. Strings that a chat template somewhere treats as control
strings are also escaped in texts, reversibly, so they stay harmless in the formatted text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetstar.llm.text import ship_by_value

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = (TURN, TEXT, END)
# Control strings of common chat templates, escaped wherever a text holds them.
CONTROL_STRINGS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>")
LEARNED_ROLE = "assistant"

_CONTROL = re.compile("|".join(rf"({re.escape(s[0])})(\\*)({re.escape(s[1:])})" for s in sorted(CONTROL_STRINGS, key=len, reverse=True)))


def _parts(match: re.Match) -> tuple[str, str, str]:
    first, slashes, rest = (group for group in match.groups() if group is not None)
    return first, slashes, rest


def escape(text: str) -> str:
    """Puts a backslash behind the first character of every control string, one more if there are some."""
    return _CONTROL.sub(lambda m: "{}\\{}{}".format(*_parts(m)), text)


def unescape(text: str) -> str:
    """Undoes `escape`."""
    return _CONTROL.sub(lambda m: "{}{}{}".format(_parts(m)[0], _parts(m)[1][1:], _parts(m)[2]), text)


def load_vocabulary(path: str | None = None) -> str:
    """A tokenizer file of the `tokenizers` library; by default the byte-level one in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def _tokenizer(vocabulary: str) -> tuple[Tokenizer, int]:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size()


def format_conversations(conversations: DataFrame, vocabulary: str, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per turn: conv_id, turn, ids, start, loss_start and loss_end.

    `start` is where the turn's ids begin in its conversation. Ids from loss_start up to
    loss_end, counted from the start of the turn, are under the loss mask: the text of the
    learned role, without its marks; for other roles both are equal. Turns are ordered by
    `turn`, then by role and text. Null roles and texts are empty.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("struct<ids:array<int>,loss_start:int,loss_end:int>")
    def assemble(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer, first_mark = _tokenizer(shared.value)
        marks = [[first_mark + i] for i in range(len(MARKS))]
        for roles, texts in batches:
            heads = tokenizer.encode_batch([escape(r) for r in roles], add_special_tokens=False)
            bodies = tokenizer.encode_batch([escape(t) for t in texts], add_special_tokens=False)
            rows = []
            for role, head, body in zip(roles, heads, bodies, strict=True):
                segments = [marks[0], head.ids, marks[1], body.ids, marks[2]]
                ends = np.cumsum([len(s) for s in segments])
                rows.append((np.concatenate(segments).astype(np.int32), ends[2], ends[3] if role == learned_role else ends[2]))
            yield pd.DataFrame(rows, columns=["ids", "loss_start", "loss_end"])

    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("_made", assemble("role", "text"))
    # Equal rows differ in nothing, so any order among them gives the same output.
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.size("_made.ids")).over(earlier), F.lit(0)).cast("long")
    return turns.select("conv_id", "turn", "_made.ids", start.alias("start"), "_made.loss_start", "_made.loss_end")


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Reads conversations back from formatted turns, one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (role and text of every turn, each followed by
    a line feed), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars (length with marks and escapes). A conversation streams through one
    task turn by turn, as a digest has to; its turns are never held together.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, first_mark = _tokenizer(shared.value)
        current: tuple | None = None
        for batch in batches:
            done = []
            for key, ids, lo, hi in zip(batch["conv_id"], batch["ids"], batch["loss_start"], batch["loss_end"], strict=True):
                key = None if pd.isna(key) else int(key)
                if current is None or current[0] != key:
                    if current is not None:
                        done.append(_finished(*current))
                    current = (key, hashlib.sha256(), hashlib.sha256(), [0, 0, 0])
                middle = int(np.flatnonzero(ids == first_mark + 1)[0])
                head, body, learned = tokenizer.decode_batch([ids[1:middle], ids[middle + 1 : -1], ids[lo:hi]], skip_special_tokens=False)
                current[1].update(f"{unescape(head)}\n{unescape(body)}\n".encode())
                current[2].update(unescape(learned).encode())
                sizes = current[3]
                sizes[0] += 1
                sizes[1] += len(unescape(learned))
                sizes[2] += len(head) + len(body) + sum(map(len, MARKS))
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if current is not None:
            yield pd.DataFrame([_finished(*current)], columns=columns).astype({"conv_id": "Int64"})

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _finished(key, turns, loss, sizes) -> tuple:
    return key, sizes[0], turns.hexdigest(), sizes[1], loss.hexdigest(), sizes[2]


ship_by_value(__name__)
