"""Fingerprints documents by spot signatures, with DataFrame operations only.

Very common words are anchors. The content words right behind an anchor, up to four in a
chain, are the signatures of a text. Navigation and boilerplate hold few common words and so
add little. The start of a text counts as an anchor, so texts without any have a signature too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstar.session import checkpointed

# Very common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "avec ce dans de des du en est et la le les pas pour que qui sur un une "
    "con del el es la las lo los no para por que se su un una y"
).split()
CHAIN_WORDS = 4


def signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's chains; none for null, empty and all-anchor texts."""
    anchored = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(set(ANCHORS)))})(?![\p{{L}}\p{{N}}])", "\u0001")
    word = r"[^\x01\s]+"
    chains = F.regexp_extract_all(anchored, F.lit(rf"(?:^|\x01)\s*({word}(?:\s+{word}){{0,{CHAIN_WORDS - 1}}})"), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(chains, lambda chain: F.hash(chain))))


def fingerprint(found: Column) -> Column:
    """Signatures as one string: their hashes in hexadecimal."""
    return F.array_join(F.transform(found, lambda value: F.hex(value.bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(first: Column, second: Column) -> Column:
    """Jaccard similarity of two sets of signatures; 1 if both are empty."""
    common = F.size(F.array_intersect(first, second))
    either = F.size(first) + F.size(second) - common
    return F.when(either == 0, 1.0).otherwise(common / either)


def similar_fingerprints(documents: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Near duplicates by signatures: (kind, doc_id) of all documents, and pairs (a, b, likeness) of kinds.

    Documents with equal fingerprints are one kind, named by its smallest doc_id. Sets are
    partitioned by size, so that similar ones lie in the same or the next partition; pairs
    must share one of the first signatures, as two similar sets do. Null and empty texts
    form one kind without partners.
    """
    found = checkpointed(documents.select("doc_id", signatures(F.col("text")).alias("spots")))
    kinds = checkpointed(found.groupBy("spots").agg(F.min("doc_id").alias("kind")).where("kind is not null"))
    size = F.size("spots")
    part = F.floor(F.log(size.cast("double")) / -F.log(F.lit(threshold)))
    first = F.slice("spots", 1, (size - F.ceil(size * threshold) + 1).cast("int"))
    rows = kinds.where(size > 0).select("kind", size.alias("n"), part.alias("part"), F.explode(first).alias("spot"))
    left = rows.select(F.col("kind").alias("a"), F.col("n").alias("na"), "spot", F.explode(F.array("part", F.col("part") + 1)).alias("part"), F.col("part").alias("own"))
    right = rows.select(F.col("kind").alias("b"), F.col("n").alias("nb"), "spot", "part")
    near = left.join(right, ["spot", "part"]).where((F.least("na", "nb") >= threshold * F.greatest("na", "nb")) & ((F.col("own") < F.col("part")) | (F.col("a") < F.col("b"))))
    sets = kinds.select(F.col("kind").alias("a"), F.col("spots").alias("sa")), kinds.select(F.col("kind").alias("b"), F.col("spots").alias("sb"))
    pairs = near.select("a", "b").distinct().join(sets[0], "a").join(sets[1], "b").select("a", "b", likeness(F.col("sa"), F.col("sb")).alias("likeness"))
    return found.join(kinds, "spots").select("kind", "doc_id"), pairs.where(F.col("likeness") >= threshold)
