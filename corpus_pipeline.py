"""Prepares a corpus of documents for training: quality, duplicates, leaks, and the mix of sources.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it kept, and
returns documents with their own columns. `run` writes every stage as Parquet under the
session's shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstar.llm import decontamination, mixing, quality, similarity_join, suffix_array
from fleetstar.llm.text import read_table
from fleetstar.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the labelled documents."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    machine = quality.fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.keep_good_documents(docs, machine)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return similarity_join.keep_one_of_each(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out that occur more than once in the corpus."""
    return suffix_array.drop_repeats(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or samples documents so that every source has its share of the words."""
    return mixing.repeat_documents(docs, [1.0, 2.0, 3.0])


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("repeated strings", without_repeated_strings),
    ("benchmark text", without_benchmark_text),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
