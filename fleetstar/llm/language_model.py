"""Scores texts with a probabilistic suffix tree over words.

The tree predicts the next word from the longest context that it holds: none, the word
before, or the two words before. A context is held if its next words, smoothed by those of the
next shorter context, explain the training text well enough better than the shorter one does.
Without a context, a word's probability is its share of all words, one added to every count.

A held context changes the logarithm of that probability by a step, and steps add up. What
decides about a context lies where its last word occurs. So occurrences are dealt by that word
into parts; a task grows its part of the tree and scores the occurrences there at once, and
the sums come back to the texts. The work grows with the texts, whatever the size of the tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import WordHashes, read_table, ship_by_value, spaced_words, text_remainder
from fleetstar.session import checkpointed, stored

# Next words are held if they follow a context so often. A rarer word has no next words to hold and
# is none, so only words that occur as often need numbers.
LEAST_NEXT = 4
LEAST_WORD = LEAST_NEXT
# Nats that a context must save over all its occurrences against the next shorter one.
LEAST_GAIN = 10.0
# Taken off every count after a context and given to the shorter context.
DISCOUNT = 0.75
# Occurrences whose contexts a task grows and uses at a time. A word that occurs more often has
# its contexts in several parts.
STATES_PER_PART = 1_000_000
_MASK = (1 << 32) - 1
# Words that a task hashes, and deals to parts, at a time.
_BLOCK_WORDS, _DEALT_WORDS = 300_000, 1_000_000
_END = b"\n"
_HASHES = WordHashes()


def _blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words of texts, an end behind each text, and where texts start; about _BLOCK_WORDS at a time."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        words = [*spaced_words(text), _END]
        parts.append(np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words)).view(np.int64))
        size += len(words)
        if size >= _BLOCK_WORDS or i + 1 == len(texts):
            yield np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
            parts, size = [], 0


def _found(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key lies among sorted keys; -1 if it is not there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    # In order, neighbouring searches touch the same memory, which saves more than sorting costs.
    order = np.argsort(wanted)
    at = np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _packed(numbers: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, equal bytes of each row together, which compresses small numbers well."""
    rows = np.ascontiguousarray(np.atleast_2d(numbers), np.int32)
    return rows.view(np.uint8).reshape(*rows.shape, 4).transpose(0, 2, 1).tobytes()


def _unpacked(packed: bytes, rows: int = 1) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(rows, 4, len(packed) // (4 * rows))
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32)[:, :, 0]


def count_words(texts: DataFrame) -> DataFrame:
    """word (its hash) and n of all texts; every text has one end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, _ in _blocks(batch["text"]):
                found, n = np.unique(words, return_counts=True)
                yield pd.DataFrame({"word": found, "n": n})

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _split_words(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words that may be part of a held context or follow one, and the others."""
    return words.where(F.col("n") >= LEAST_WORD), words.where(F.col("n") < LEAST_WORD)


class Vocabulary:
    """Words that may be held, numbered from 1 by falling count; 0 is any other word."""

    def __init__(self, words: pd.DataFrame):
        words = words.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        order = np.argsort(words["word"].to_numpy())
        self.hashes, self.places = words["word"].to_numpy()[order], (order + 1).astype(np.int32)
        self.counts = np.concatenate([[0], words["n"].to_numpy(np.int64)])
        self.end = int(self.numbers(np.array([_HASHES[_END]], np.uint64).view(np.int64))[0])

    def numbers(self, words: np.ndarray) -> np.ndarray:
        at = _found(self.hashes, words)
        return np.where(at >= 0, self.places[at], 0) if len(self.places) else np.zeros(len(words), np.int32)

    def layout(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the first part that has its contexts, and how many parts have some.

        Words that would fill more than one of `parts` equal parts get several of their own.
        The others fill parts in turn, each word in one part.
        """
        size = max(1.0, self.counts.sum() / parts)
        spread = np.maximum(1, np.ceil(self.counts / size)).astype(np.int64)
        own = np.where(spread > 1, spread, 0)
        small = np.where(spread > 1, 0, self.counts)
        shared = own.sum() + ((np.cumsum(small) - small / 2) // size).astype(np.int64)
        return np.where(spread > 1, np.cumsum(own) - own, shared), spread


def _mixed(numbers: np.ndarray) -> np.ndarray:
    return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def _keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts.astype(np.int64) << 32 | words


def _contexts(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word of some texts: the word two before, the word before, and itself. An end stands before a text."""
    own = np.concatenate(texts)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    before = np.concatenate([[end], own[:-1]], dtype=np.int32)
    earlier = np.concatenate([[0, end], own[:-2]], dtype=np.int32)[: len(own)]
    earlier[starts] = 0
    return earlier, before, own


def _text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Numbered texts, about _DEALT_WORDS words at a time."""
    for batch in batches:
        block = (batch["numbers"].map(len).cumsum() // (4 * _DEALT_WORDS)).to_numpy()
        for _, rows in batch.groupby(block):
            yield rows, [_unpacked(numbers)[0] for numbers in rows["numbers"]]


class _Grams:
    """Contexts with their next words, from sorted keys (context << 32 | next word) and counts."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, total: np.ndarray, shorter: np.ndarray):
        """`total` counts each key's context; `shorter` is the next word's probability after the shorter context."""
        self.keys = keys
        self.contexts, first, place, kinds = np.unique(keys >> 32, return_index=True, return_inverse=True, return_counts=True)
        others = total[first] - np.bincount(place, n, len(first))
        # What the counts after a context leave of its total goes to the shorter one.
        left = (others + DISCOUNT * kinds) / total[first]
        self.p = (n - DISCOUNT) / total + left[place] * shorter
        gain = np.bincount(place, n * np.log(self.p / shorter), len(first)) + others * np.log(left)
        self.other_steps = np.where(gain >= LEAST_GAIN, np.log10(left), 0.0)
        self.held = (gain >= LEAST_GAIN)[place]
        self.steps = np.where(self.held, np.log10(self.p / shorter), 0.0)

    def steps_of(self, keys: np.ndarray) -> np.ndarray:
        """What the context of each sorted key changes."""
        if not len(self.keys):
            return np.zeros(len(keys))
        at, context = _found(self.keys, keys), _found(self.contexts, keys >> 32)
        return np.where(at >= 0, self.steps[at], np.where(context >= 0, self.other_steps[context], 0.0))


def _held(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Which next words follow often enough; 0 stands for many different words, each too rare."""
    return (n >= LEAST_NEXT) & (keys & _MASK > 0)


def _part_steps(words: np.ndarray, learned: np.ndarray, counts: np.ndarray, divisor: int, several: int, sums: pd.DataFrame) -> np.ndarray:
    """The steps at each occurrence (word two before, word before, word) of a part.

    Contexts are learned from the occurrences marked so. The first `several` words have their
    contexts in several parts; for these, `sums` has the counts of all parts.
    """
    earlier, before, own = words
    keys, place = np.unique(_keys(before, own), return_inverse=True)
    n = np.bincount(place, learned, len(keys))
    here = _held(keys, n) & (keys >> 32 > several)
    known, n = np.concatenate([keys[here], sums["gram"].to_numpy(np.int64)]), np.concatenate([n[here], sums["n"].to_numpy(float)])
    order = np.argsort(known)
    known, n = known[order], n[order]
    share = (counts + 1) / divisor
    one = _Grams(known, n, counts[known >> 32], share[known & _MASK])
    steps = one.steps_of(keys)[place]

    used = np.flatnonzero(earlier)
    pairs, context = np.unique(_keys(earlier[used], before[used]), return_inverse=True)
    totals = np.bincount(context, learned[used], len(pairs))
    keys, place = np.unique(_keys(context, own[used]), return_inverse=True)
    n = np.bincount(place, learned[used], len(keys))
    here = _held(keys, n)
    known, n = keys[here], n[here]
    if len(known):
        at = _found(one.keys, (pairs[known >> 32] & _MASK) << 32 | known & _MASK)
        two = _Grams(known, n, totals[known >> 32], np.where(one.held[at], one.p[at], share[known & _MASK]))
        steps[used] += two.steps_of(keys)[place]
    return steps


def _tree_steps(texts: DataFrame, vocabulary, divisor: int, parts: int) -> DataFrame:
    """_row and steps, the sum of all steps in a text, of texts (_row, learned, numbers)."""
    # Words are numbered by falling count, so those with several parts come first.
    several = int((vocabulary.value.layout(parts)[1] > 1).sum())

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_part, spread = vocabulary.value.layout(parts)
        for rows, numbers in _text_blocks(batches):
            earlier, before, own = _contexts(numbers, vocabulary.value.end)
            text = np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in numbers])
            learned = rows["learned"].to_numpy(bool)[text]
            used = np.flatnonzero(before)
            if len(used):
                # All that follow the same two words are in one part.
                other = np.where(earlier > 0, earlier, own)[used]
                part = first_part[before[used]] + _mixed(other) % spread[before[used]]
                order = np.argsort(part << 32 | before[used])
                part, used = part[order], used[order]
                found, first = np.unique(part, return_index=True)
                dealt = np.stack([earlier, before, own, text << 1 | learned])[:, used]
                ids = rows["_row"].to_numpy(np.int64)
                yield pd.DataFrame({
                    "part": found, "block": ids[0], "texts": len(rows), "ids": [ids.tobytes(), *[b""] * (len(found) - 1)],
                    "words": [_packed(words) for words in np.split(dealt, first[1:], axis=1)],
                })

    def count_spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, numbers in _text_blocks(batches):
            _, before, own = _contexts(numbers, vocabulary.value.end)
            used = (own > 0) & (before > 0) & (before <= several)
            found, n = np.unique(_keys(before[used], own[used]), return_counts=True)
            yield pd.DataFrame({"gram": found, "n": n})

    def to_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_part, spread = vocabulary.value.layout(parts)
        for sums in batches:
            before = sums["gram"].to_numpy() >> 32
            copies = sums.loc[sums.index.repeat(spread[before])]
            yield copies.assign(part=np.repeat(first_part[before], spread[before]) + copies.groupby(level=0).cumcount().to_numpy())

    def score(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"block": [], "ids": [], "steps": []})
        words = np.concatenate([_unpacked(packed, 4) for packed in rows["words"]], axis=1)
        sizes, counts = rows["words"].map(len).to_numpy() // 16, vocabulary.value.counts
        steps = _part_steps(words[:3], words[3] & 1, counts, divisor, several, sums)
        ends = np.cumsum(sizes)
        made = [np.bincount(words[3, e - n : e] >> 1, steps[e - n : e], texts).tobytes() for e, n, texts in zip(ends, sizes, rows["texts"], strict=True)]
        return pd.DataFrame({"block": rows["block"], "ids": rows["ids"], "steps": made})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_row": np.frombuffer(b"".join(rows["ids"]), np.int64), "steps": sum(np.frombuffer(steps) for steps in rows["steps"])})

    dealt = texts.mapInPandas(deal, "part long, block long, texts int, ids binary, words binary")
    # Contexts of a word that has several parts are counted over all of them first.
    sums = texts.where(F.col("learned") & F.lit(several > 0)).mapInPandas(count_spread, "gram long, n long")
    sums = sums.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_NEXT).mapInPandas(to_parts, "gram long, n long, part long")
    scored = dealt.groupBy("part").cogroup(sums.groupBy("part")).applyInPandas(score, "block long, ids binary, steps binary")
    return scored.groupBy("block").applyInPandas(add, "_row long, steps double")


def score_language(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every document with a model of the training texts.

    Adds n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by word frequencies, one added to every count) and score
    (log10 probability by the suffix tree); columns of these names are replaced. Null and
    empty texts are just an end. Without training texts both scores are 0.
    """
    learned = training.select("text", F.lit(True).alias("_learned"), F.lit(False).alias("_scored"))
    rows = documents.withColumns({"_learned": F.lit(False), "_scored": F.lit(True)}).unionByName(learned, allowMissingColumns=True)
    return _score_rows(rows).where("_scored").drop("_scored")


def _score_rows(texts: DataFrame) -> DataFrame:
    """Scores texts with a model of those that are marked `_learned`."""
    words = checkpointed(count_words(texts.where("_learned")))
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    tokens, divisor = sums["tokens"], sums["tokens"] + sums["kinds"] + 1
    frequent, others = _split_words(words)
    vocabulary = texts.sparkSession.sparkContext.broadcast(Vocabulary(frequent.select("word", "n").toArrow().to_pandas()))

    @F.pandas_udf("struct<n_tokens:bigint,known:bigint,base:double,rare:array<bigint>,numbers:binary>")
    def number(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        logs = np.log10(vocabulary.value.counts + 1.0)
        for batch in batches:
            rows = []
            for block, starts in _blocks(batch):
                own = vocabulary.value.numbers(block)
                sizes = np.diff(np.append(starts, len(block)))
                missing = np.flatnonzero(own == 0)
                rows.append(pd.DataFrame({
                    "n_tokens": sizes, "known": np.add.reduceat((own > 0).astype(np.int64), starts), "base": np.add.reduceat(logs[own], starts) - math.log10(divisor) * sizes,
                    "rare": np.split(block[missing], np.searchsorted(missing, starts[1:])), "numbers": [_packed(x) for x in np.split(own, starts[1:])],
                }))
            yield pd.concat(rows) if rows else pd.DataFrame({"n_tokens": [], "known": [], "base": [], "rare": [], "numbers": []})

    scored = stored(texts.withColumn("_row", F.monotonically_increasing_id()).withColumn("_made", number("text")).drop("text"))
    parts = max(1, -(-(scored.agg(F.sum("_made.n_tokens")).first()[0] or 0) // STATES_PER_PART))
    # Words without a number are looked up by a join.
    sought = scored.where("_scored").select("_row", F.explode("_made.rare").alias("word"))
    rare = sought.join(others, "word").groupBy("_row").agg(F.count("*").alias("_times"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    steps = _tree_steps(scored.select("_row", F.col("_learned").alias("learned"), "_made.numbers"), vocabulary, divisor, parts)
    base = F.col("_made.base") + F.coalesce("_logs", F.lit(0.0))
    made = {
        "n_tokens": F.col("_made.n_tokens"), "n_known": (F.col("_made.known") + F.coalesce("_times", F.lit(0))).cast("long"), "train_tokens": F.lit(tokens).cast("long"),
        "base_score": base, "score": base + F.coalesce("steps", F.lit(0.0)),
    }
    plain = [c for c in texts.columns if c not in ("text", "_learned", *made)]
    steps = steps.withColumnRenamed("_row", "_text")
    return scored.join(rare, "_row", "left").join(steps, F.col("_row") == F.col("_text"), "left").select(*plain, *[column.alias(name) for name, column in made.items()])


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh of the documents is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = text_remainder("doc_id", 7) == 2
    scored = _score_rows(documents.withColumns({"_learned": ~held_out, "_scored": F.lit(True)}))
    return scored.withColumn("held_out", text_remainder("doc_id", 7) == 2).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


ship_by_value(__name__)
