"""Scores toxicity with a weighted lexicon, matched by Aho-Corasick over folded text.

The lexicon and its weights are learned from labelled texts: word beginnings that are
typical of toxic texts. Texts are folded first, so look-alike letters and digits written
for letters don't hide a word. Phrases that hold a lexicon entry but are common in clean
texts are exceptions and don't count.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import read_table, sampled, ship_by_value, text_remainder
from fleetstar.session import checkpointed

# Most labelled texts that the lexicon is learned from.
TRAINING_TEXTS = 20_000
SHORTEST, LONGEST = 4, 12
# A lexicon entry occurs in at least so many toxic texts and is so many times likelier there.
LEAST_TEXTS, LEAST_RATIO = 5, 8.0
THRESHOLD = 0.3

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁԛԝһӏкмтвнαεορτυνικ", "aeopcyxijsdqwhlkmtbhaeoptuvik", strict=True))
# Digits and signs that stand for letters inside a word.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
JOINERS = {0x200B: None, 0x200C: None, 0x200D: None, 0x2060: None, 0xFEFF: None, 0xAD: None}


def fold_word(word: str) -> str:
    """A word without accents, look-alike letters, surrounding signs and digits for letters."""
    plain = unicodedata.normalize("NFKD", word.translate(JOINERS)).lower()
    letters = "".join(HOMOGLYPHS.get(c, c) for c in plain if not unicodedata.combining(c))
    letters = letters.rstrip("!$.,;:?)\"'").lstrip("(\"'")
    if any(c.isalpha() for c in letters):
        letters = "".join(SUBSTITUTES.get(c, c) for c in letters)
    return "".join(c for c in letters if c.isalnum())


def remembering() -> Callable[[str], str]:
    """`fold_word` with a memory of frequent words; made inside a task, as it can't be sent to one."""
    return lru_cache(maxsize=200_000)(fold_word)


def fold(text: str | None, fold_short: Callable[[str], str] = fold_word) -> list[str]:
    """Folded words of a whole text; null has none. Letters set apart one by one form one word.

    `fold_short` folds words of ordinary length and may remember them.
    """
    words, apart = [], ""
    for raw in text.split() if isinstance(text, str) else ():
        word = raw.lower() if raw.isascii() and raw.isalpha() else fold_short(raw) if len(raw) < 60 else fold_word(raw)
        if len(word) == 1:
            apart += word
            continue
        if len(apart) >= SHORTEST:
            words.append(apart)
        apart = ""
        if word:
            words.append(word)
    return [*words, apart] if len(apart) >= SHORTEST else words


@dataclass
class Lexicon:
    """Weights of word beginnings, exception phrases, and the line that maps density to odds."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float = 2.0
    offset: float = -2.0


def build_matcher(weights: dict[str, float], exceptions: frozenset[str]) -> ahocorasick.Automaton:
    """Finds entries at the start of words, and exceptions as whole phrases, in folded words joined by blanks."""
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(f" {entry}", (1, len(entry) + 1, weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (0, len(phrase) + 2, 0.0))
    found.make_automaton()
    return found


def density(words: list[str], matcher: ahocorasick.Automaton) -> float:
    """Weight of the entries found, over the square root of the number of words.

    An entry inside an exception phrase doesn't count; of the entries that begin
    at one word only the longest does. Takes one pass over the matches.
    """
    if not words or not len(matcher):
        return 0.0
    best: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (counts, length, weight) in matcher.iter(f" {' '.join(words)} "):
        start = end - length + 1
        if counts:
            best[start] = weight
        else:
            excused.append((start, end))
    total, reach, passed = 0.0, -1, 0
    excused.sort()
    for at in sorted(best):
        while passed < len(excused) and excused[passed][0] <= at:
            reach = max(reach, excused[passed][1])
            passed += 1
        if at >= reach:
            total += best[at]
    return total / math.sqrt(len(words))


def _beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean texts of a batch each word beginning and, marked, each whole word occurs."""
    folded = remembering()
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = {w for w in fold(text, folded) if len(w) >= SHORTEST}
            counts[toxic].update({(w[:n], False) for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
            counts[toxic].update((w, True) for w in words)
        terms = counts[0].keys() | counts[1].keys()
        yield pd.DataFrame([(term, whole, counts[1][term, whole], counts[0][term, whole]) for term, whole in terms], columns=["term", "whole", "t", "c"])


def learn_lexicon(labelled: DataFrame, exceptions: frozenset[str] = frozenset(), training_texts: int = TRAINING_TEXTS) -> Lexicon:
    """Learns a lexicon from rows of text and toxic (0 or 1).

    About `training_texts` rows are used at most, picked by a hash of the text and, if there
    is one, doc_id, so that reruns agree and copies are picked one by one. Rows without a label are left out. An entry's weight is its log odds ratio
    between toxic and clean texts. A beginning that adds nothing to a shorter one is left
    out. Whole words that start like an entry but are no likelier in toxic texts than in
    clean ones become exceptions, beside those given. Without toxic texts the lexicon is empty.
    """
    rows = sampled(labelled.where(F.col("toxic").isNotNull()), training_texts)
    rows = checkpointed(rows.select("text", F.col("toxic").cast("int").alias("toxic")))
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    toxic, clean = totals["toxic"], totals["n"] - totals["toxic"]
    counts = rows.mapInPandas(_beginnings, "term string, whole boolean, t long, c long").groupBy("term", "whole").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    ratio = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    counts = checkpointed(counts.withColumn("ratio", ratio).where("t + c >= 3"))
    typical = counts.where(~F.col("whole") & (F.col("t") >= LEAST_TEXTS) & (F.col("ratio") >= LEAST_RATIO))
    weights: dict[str, float] = {}
    for row in sorted(typical.select("term", "ratio").collect(), key=lambda r: (len(r["term"]), r["term"])):
        if not any(row["term"][:n] in weights for n in range(SHORTEST, len(row["term"]))):
            weights[row["term"]] = math.log(row["ratio"])
    starts = F.array(*[F.substring("term", 1, n) for n in range(SHORTEST, LONGEST + 1)])
    entries = rows.sparkSession.createDataFrame([(w,) for w in weights], "entry string")
    harmless = counts.where(F.col("whole") & (F.col("ratio") < 1)).select("term", F.explode(F.array_distinct(starts)).alias("entry")).join(entries, "entry", "left_semi")
    learned = {r["term"] for r in harmless.select("term").distinct().collect()}
    lexicon = Lexicon(weights, frozenset(learned | exceptions))
    return _calibrated(lexicon, rows)


def _calibrated(lexicon: Lexicon, rows: DataFrame) -> Lexicon:
    """Puts even odds half way between the densities usual in clean and in toxic texts."""
    usual = rows.select("toxic", density_of(rows, lexicon).alias("density")).groupBy("toxic").agg(F.percentile_approx("density", F.array(F.lit(0.05), F.lit(0.99))).alias("d"))
    by_label = {r["toxic"]: r["d"] for r in usual.collect()}
    low, high = by_label.get(0, [0.0, 0.0])[1], by_label.get(1, [1.0, 1.0])[0]
    slope = 6 / max(high - low, 0.05)
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, -slope * (low + high) / 2)


def density_of(documents: DataFrame, lexicon: Lexicon) -> Column:
    """Density of lexicon entries in the column text."""
    # Plain values only: workers need no copy of the class.
    shared = documents.sparkSession.sparkContext.broadcast((lexicon.weights, lexicon.exceptions))

    @F.pandas_udf("double")
    def densities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher, folded = build_matcher(*shared.value), remembering()
        for texts in batches:
            yield pd.Series([density(fold(text, folded), matcher) for text in texts], dtype="float64")

    return densities("text")


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds toxicity (0 to 1) to every document, in place of a column of that name.

    Null and empty texts get the score of a text without matches.
    """
    line = F.lit(lexicon.slope) * density_of(documents, lexicon) + F.lit(lexicon.offset)
    return documents.withColumn("toxicity", 1 / (1 + F.exp(-line)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = text_remainder("doc_id", 4) == 2
    lexicon = learn_lexicon(documents.where(~held_out).join(labels, "doc_id"))
    scored = score_toxicity(documents, lexicon).withColumnRenamed("toxicity", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(__name__)
