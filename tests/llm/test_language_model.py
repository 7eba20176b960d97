"""The suffix tree's scores against plain Python, on made-up texts with odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetstar.llm import language_model

DOCS = "doc_id long, text string, score string"


def _texts():
    rng = random.Random(6)
    after = {w: rng.sample("abcdefghijkl", 3) for w in "abcdefghijkl"}
    rows = []
    for i in range(150):
        words = [rng.choice("abc")]
        for _ in range(rng.randint(0, 40)):
            words.append(rng.choice(after.get(words[-1], ["a", "b"])) if rng.random() < 0.9 else rng.choice(["rare", "Odd", f"w{i}", "l"]))
        rows.append((i, " ".join(words)))
    return [*rows, (150, None), (151, ""), (152, " \n"), (7, rows[7][1]), (None, rows[9][1]), (153, "a b " * 40_000)]


def _expected(texts, training):
    """Scores by dictionaries of tuples; contexts are the end and the words before, at most two."""
    token = [[*(text or "").lower().split(), None] for text in texts]
    learned = [[*(text or "").lower().split(), None] for text in training]
    counts = Counter(w for words in learned for w in words)
    divisor = sum(counts.values()) + len(counts) + 1
    grams = Counter()
    for words in learned:
        words = [None, *words]
        for i in range(1, len(words)):
            for size in (1, 2):
                gram = tuple(words[i - size : i + 1])
                if i >= size:
                    grams[gram] += 1
    grams = {gram: n for gram, n in grams.items() if n >= language_model.LEAST_NEXT}
    chance, steps, rest = {}, {}, {}
    for size in (1, 2):
        by_context = {}
        for gram, n in grams.items():
            if len(gram) == size + 1:
                by_context.setdefault(gram[:-1], {})[gram[-1]] = n
        for context, following in by_context.items():
            total = counts[context[0]] if size == 1 else grams[context]
            left = (total - sum(following.values()) + language_model.DISCOUNT * len(following)) / total
            shorter = {w: chance.get((*context[1:], w), (counts[w] + 1) / divisor) if size == 2 else (counts[w] + 1) / divisor for w in following}
            p = {w: (n - language_model.DISCOUNT) / total + left * shorter[w] for w, n in following.items()}
            gain = sum(n * math.log(p[w] / shorter[w]) for w, n in following.items()) + (total - sum(following.values())) * math.log(left)
            if gain >= language_model.LEAST_GAIN:
                rest[context] = math.log10(left)
                for w in following:
                    chance[(*context, w)], steps[(*context, w)] = p[w], math.log10(p[w] / shorter[w])
    scores = []
    for words in token:
        score = sum(math.log10((counts[w] + 1) / divisor) for w in words)
        words = [None, *words]
        for i in range(1, len(words)):
            for size in (1, 2):
                gram = tuple(words[i - size : i + 1])
                if i >= size:
                    score += steps.get(gram, rest.get(gram[:-1], 0.0))
        scores.append(score)
    return scores, len(steps)


@pytest.mark.parametrize("per_part", [1_000_000, 20])
def test_scores_equal_plain_python(spark, monkeypatch, per_part):
    monkeypatch.setattr(language_model, "STATES_PER_PART", per_part)
    texts = _texts()
    documents = spark.createDataFrame([(*row, "replaced") for row in texts], DOCS).repartition(3)
    training = documents.where("doc_id IS NULL OR doc_id % 5 > 0")
    expected, states = _expected([t for _, t in texts], [t for key, t in texts if key is None or key % 5 > 0])
    assert states > 30
    rows = language_model.score_language(documents, training).collect()
    got, wanted = (sorted((str(key), score) for key, score in pairs) for pairs in (((r["doc_id"], r["score"]) for r in rows), zip((k for k, _ in texts), expected, strict=True)))
    assert [key for key, _ in got] == [key for key, _ in wanted]
    assert [score for _, score in got] == pytest.approx([score for _, score in wanted], rel=1e-9)


def test_a_larger_tree_takes_no_further_passes(spark, monkeypatch):
    written, stored = [], language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda table: written.append(1) or stored(table))
    documents = spark.createDataFrame([(*row, "") for row in _texts()[:150]], DOCS)
    passes = []
    for per_part in (1_000_000, 50):
        monkeypatch.setattr(language_model, "STATES_PER_PART", per_part)
        language_model.score_language(documents, documents).collect()
        passes.append(len(written))
        written.clear()
    assert passes[0] == passes[1]


def test_all_frequent_words_take_part_in_contexts(spark):
    words = spark.range(1_600_000).select(F.col("id").alias("word"), F.lit(language_model.LEAST_WORD).cast("long").alias("n"))
    frequent, others = language_model._split_words(words)
    assert (frequent.count(), others.count()) == (1_600_000, 0)


def test_words_that_occur_a_few_times_have_contexts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=20)) for _ in range(100)] + ["seldom seen"] * 8
    documents = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCS)
    row = language_model.score_language(documents, documents).where("doc_id = 107").first()
    assert row["score"] > row["base_score"] + 2


def test_only_words_that_fill_a_part_are_spread(spark):
    counts = [5000, *[10] * 999]
    first, spread = language_model.Vocabulary(pd.DataFrame({"word": range(1000), "n": counts})).layout(10)
    assert spread[1] == 4 and (spread[2:] == 1).all()
    held = np.bincount(first[2:], counts[1:])
    assert not held[:4].any() and held.max() < 2 * sum(counts) / 10


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text", "")], DOCS)
    row = language_model.score_language(documents, documents.limit(0)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)
    assert language_model.score_language(documents.limit(0), documents).count() == 0


def test_held_out_texts_score_better_than_by_word_counts(spark, odd):
    sums = language_model.language_scores(spark, odd).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
