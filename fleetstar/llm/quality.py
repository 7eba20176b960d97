"""Scores text quality with a factorisation machine.

A text is described by hashed words, statistics of its structure and optional metadata.
The machine adds to a linear model an interaction of every pair of features, held as the
product of two short vectors. A text is scored in linear time, since the sum over all
pairs is half of (square of the sum - sum of the squares) in every dimension of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import encode, read_table, sampled, ship_by_value, text_remainder
from fleetstar.session import checkpointed

# Labelled texts that the machine is fitted on, at most.
TRAINING_TEXTS = 20_000
WORD_FEATURES = 512
FACTORS = 4
THRESHOLD = 0.3

_UPPER = slice(65, 91)
_DIGITS = slice(48, 58)
_SIGNS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"])


def describe(texts: pd.Series, metadata: pd.DataFrame) -> np.ndarray:
    """One row of features per text, each about 0 to 1; null texts count as empty, null metadata as 0."""
    features = np.zeros((len(texts), WORD_FEATURES + 10 + metadata.shape[1]), np.float32)
    for row, text in zip(features, texts, strict=True):
        raw = encode(text)
        words = raw.lower().split()
        if not words:
            continue
        hashed = np.bincount([crc32(w) % WORD_FEATURES for w in words], minlength=WORD_FEATURES)
        row[:WORD_FEATURES] = hashed / np.sqrt(np.square(hashed).sum())
        seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
        same = sum(a == b for a, b in zip(words, words[1:], strict=False))
        distinct = len(set(words))
        row[WORD_FEATURES : WORD_FEATURES + 10] = (
            seen[_UPPER].sum(), seen[_DIGITS].sum(), seen[_SIGNS].sum() * 3, min(1.0, 10 * seen[10]), min(1.0, 20 * seen[46]),
            same / len(words), distinct / len(words), min(1.0, distinct / (20 * len(words) ** 0.5)), min(1.0, len(raw) / len(words) / 20), np.log1p(len(words)) / 10,
        )
    features[:, WORD_FEATURES + 10 :] = metadata.fillna(0).to_numpy(np.float32)
    return features


@dataclass
class FactorisationMachine:
    """Intercept, one weight per feature, and one vector per feature for the interactions."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()


def probability(x: np.ndarray, intercept: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row of features."""
    pairs = 0.5 * (np.square(x @ factors) - np.square(x) @ np.square(factors)).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(intercept + x @ weights + pairs, -30, 30)))


def _inputs(metadata: tuple[str, ...]):
    """The text and a struct of the metadata columns, which may be none."""
    return F.col("text"), F.struct(F.lit(0.0).alias("none"), *[F.col(name).cast("double").alias(name) for name in metadata])


def fit_quality(labelled: DataFrame, metadata: tuple[str, ...] = (), training_texts: int = TRAINING_TEXTS) -> FactorisationMachine:
    """Fits the machine on rows of text and quality (0 or 1).

    `metadata` names numeric columns to use as further features. About `training_texts`
    rows are used at most, picked by a hash of the text and, if there is one, doc_id, so that
    reruns agree and copies are picked one by one. Rows without a label are left out. Without rows of both labels, every text gets the share of label 1.
    """
    rows = labelled.where(F.col("quality").isNotNull())
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col("quality").cast("double")), F.lit(0.0)).alias("good")).first()
    size = WORD_FEATURES + 10 + len(metadata) + 1
    if not 0 < totals["good"] < totals["n"]:
        share = (totals["good"] + 0.5) / (totals["n"] + 1)
        return FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size), np.zeros((size, 1)), metadata)
    rows = sampled(rows, training_texts)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series, extra: pd.DataFrame) -> pd.Series:
        return pd.Series(list(describe(texts, extra)))

    described = checkpointed(rows.select(array_to_vector(features(*_inputs(metadata))).alias("features"), F.col("quality").cast("double").alias("label")))
    model = FMClassifier(factorSize=FACTORS, maxIter=60, stepSize=0.1, regParam=0.005, seed=11).fit(described)
    return FactorisationMachine(model.intercept, model.linear.toArray(), model.factors.toArray(), metadata)


def quality_of(documents: DataFrame, machine: FactorisationMachine) -> Column:
    """Probability (0 to 1) that a document is good; null and empty texts get that of no words."""
    # Plain values only: workers need no copy of the class.
    shared = documents.sparkSession.sparkContext.broadcast((machine.intercept, machine.weights, machine.factors))

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.Series]:
        for texts, extra in batches:
            yield pd.Series(probability(describe(texts, extra), *shared.value), dtype="float64")

    return score(*_inputs(machine.metadata))


def score_quality(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Adds quality_score to every document, in place of a column of that name."""
    return documents.withColumn("quality_score", quality_of(documents, machine))


def keep_good_documents(documents: DataFrame, machine: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose quality score reaches the threshold, with their own columns."""
    return documents.where(quality_of(documents, machine) >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    held_out = text_remainder("doc_id", 5) == 0
    machine = fit_quality(documents.where(~held_out).join(labels, "doc_id"))
    scored = score_quality(documents, machine).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(__name__)
