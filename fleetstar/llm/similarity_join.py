"""Links near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Shingles are put in one order for all documents, rare ones first. Two sets that are
similar enough must then share a shingle among their first few, so only these prefixes are
joined. Length, position and suffix filters remove most pairs before their texts are compared.

Large groups of near copies would give a pair for every two members. So all rows with equal
sets are one row first, and rows that share a shingle are first compared with a few leaders
only. What a leader links needs no further comparison inside; the remaining pairs, between
different components, are then all compared. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import WordHashes, read_table, ship_by_value, small_side, spaced_words
from fleetstar.operators.graph import connected_components
from fleetstar.session import checkpointed, in_few_files

# Near duplicates share this percentage of the shingles that either has, unless told otherwise.
SHINGLE_WORDS, PERCENT = 5, 80
# Frequent shingles whose order is sent to all tasks; the others count as equally rare.
FREQUENT_SHINGLES = 400_000
# Shingles are counted in lots of so many; those that occur once in a lot are left out of the counts.
_LOT = 1_000_000
LEADER_ROUNDS = 2
_SKETCH = 64
# Bits that tell for ranges of hashes whether a set has an odd number of shingles there, 64 a column.
_PARITY = ["p0", "p1", "p2", "p3"]


_HASHES = WordHashes()


def _runs(words: list[bytes], size: int) -> np.ndarray:
    """64-bit hashes of all runs of `size` words; of all words if there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64)
    each = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of `size` words; of all words if there are fewer."""
    found = _runs(spaced_words(text), size)
    found.sort()
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _measured_shingles(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text, and how many bytes the words of each have."""
    words = spaced_words(text)
    found, first = np.unique(_runs(words, size), return_index=True)
    ends = np.cumsum([0, *map(len, words)])
    return found, ends[np.minimum(first + size, len(words))] - ends[first]


def _alike(common: Column | np.ndarray, a, b, percent: int):
    """Whether sets of sizes a and b with so many common members are similar enough."""
    return 100 * common >= percent * (a + b - common)


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, the digest of the set, and two sketches of it.

    `sketch` holds how many shingles fall in each of 64 ranges, the parity columns whether
    their number is odd in each of 256 ranges.
    """
    fields = "".join(f",{p}:bigint" for p in _PARITY)

    @F.pandas_udf(f"struct<n:bigint,digest:string,sketch:binary{fields}>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, size)
            sketch = np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=_SKETCH).astype(np.uint32)
            odd = np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=64 * len(_PARITY)) % 2
            rows.append((len(found), xxhash.xxh128_hexdigest(found.tobytes()), sketch.tobytes(), *np.packbits(odd.astype(np.uint8)).view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "digest", "sketch", *_PARITY])

    made = documents.select("doc_id", describe("text").alias("_made"))
    return made.select("doc_id", F.col("_made.n").alias("n_shingles"), "_made.digest", "_made.sketch", *[f"_made.{p}" for p in _PARITY])


def _frequent(texts: DataFrame, size: int) -> np.ndarray:
    """The shingles that occur in most documents, rarest first.

    A lot is the same part of the input at any size, so a shingle that a given share of the
    documents holds is found in a large table as in a small one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lot, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                lot.append(shingles(text, size))
                held += len(lot[-1])
                if held >= _LOT:
                    yield repeated(lot)
                    lot, held = [], 0
        if lot:
            yield repeated(lot)

    def repeated(lot: list[np.ndarray]) -> pd.DataFrame:
        found = np.concatenate(lot)
        found.sort()
        starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, len(found)))
        told = counts > 1
        return pd.DataFrame({"shingle": found[starts][told].view(np.int64), "n": counts[told]})

    counts = texts.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts.where("n > 3"))
    # The least count, in steps of a quarter power of two, for which the shingles are few enough to send.
    power, room, least = F.floor(F.log2("n") * 4), FREQUENT_SHINGLES, None
    for row in sorted(counts.groupBy(power.alias("p")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["p"]
    if least is None:
        return np.empty(0, np.uint64)
    found, n = (column.to_numpy() for column in counts.where(power >= least).select("shingle", "n").toArrow().columns)
    return found[np.lexsort((found, n))].view(np.uint64)


def _prefixes(texts: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """doc_id, n, shingle and at for the first shingles of every document, rare ones first."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_shingle = np.argsort(shared.value)
        ranked = shared.value[by_shingle]
        for batch in batches:
            parts = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                found, lengths = _measured_shingles(text, size)
                ranks = np.zeros(len(found), np.int64)
                if len(ranked):
                    at = np.minimum(np.searchsorted(ranked, found), len(ranked) - 1)
                    ranks = np.where(ranked[at] == found, by_shingle[at] + 1, 0)
                length = len(found) - -(-percent * len(found) // 100) + 1
                # Where counts tell nothing, runs of long words are the rarer ones.
                chosen = found[np.lexsort((found, -lengths, ranks))][:length]
                parts.append((np.full(len(chosen), key), np.full(len(chosen), len(found)), chosen.view(np.int64), np.arange(len(chosen))))
            if parts:
                yield pd.DataFrame(dict(zip(["doc_id", "n", "shingle", "at"], map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return texts.mapInPandas(first, "doc_id long, n long, shingle long, at int")


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs a, b from rows a, b, na, nb, ata, atb of shared prefix shingles that may be similar.

    All common shingles up to the last one shared in the prefixes are counted; at most the
    shorter rest can follow (position filter).
    """
    grouped = pairs.groupBy("a", "b").agg(F.first("na").alias("na"), F.first("nb").alias("nb"), F.count("*").alias("common"), F.max("ata").alias("ata"), F.max("atb").alias("atb"))
    most = F.col("common") + F.least(F.col("na") - F.col("ata"), F.col("nb") - F.col("atb")) - 1
    return grouped.where(_alike(most, F.col("na"), F.col("nb"), percent)).select("a", "b", "common")


def _verified(candidates: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate pairs that are similar enough, each compared once."""

    @F.pandas_udf("boolean")
    def may_match(first: pd.Series, second: pd.Series) -> pd.Series:
        # Sets differ at least by the differences of their counts in every range of hashes.
        a, b = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, _SKETCH).astype(np.int64) for s in (first, second))
        return pd.Series(_alike(np.minimum(a, b).sum(axis=1), a.sum(axis=1), b.sum(axis=1), percent))

    @F.pandas_udf("boolean")
    def match(first: pd.Series, second: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(first, second, strict=True):
            a, b = shingles(a, size), shingles(b, size)
            found.append(bool(_alike(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)))
        return pd.Series(found, dtype=bool)

    sketch = sets.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sa")), sets.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sb"))
    likely = in_few_files(candidates.join(sketch[0], "a").join(sketch[1], "b").where(may_match("sa", "sb")).select("a", "b"))
    # Only texts that a pair needs are moved; their ids are few as long as they fit a broadcast.
    ids = in_few_files(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = texts.join(small_side(ids, 2_000_000), "doc_id", "left_semi")
    text = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb"))
    return in_few_files(likely.join(text[0], "a").join(text[1], "b").where(match("ta", "tb")).select("a", "b"))


def similar_components(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when they share at least `percent` of the distinct runs of `size`
    words that either has; component_id is the smallest doc_id that links reach. Null and
    empty texts have no shingles and link with nothing. `doc_id` is an integer key; rows
    without one are left out. Repeated rows are returned as often as they come.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sets = checkpointed(shingle_sets(documents, size))
    filled = sets.where("n_shingles > 0")
    kinds = in_few_files(filled.groupBy("digest").agg(F.min("doc_id").alias("kind")))
    single = filled.join(kinds, "digest").where("doc_id = kind").dropDuplicates(["doc_id"]).select("doc_id", "sketch", *_PARITY)
    single = checkpointed(single)
    texts = documents.dropDuplicates(["doc_id"]) if documents.count() > sets.select("doc_id").distinct().count() else documents

    prefixes = _prefixes(documents, _frequent(documents, size), size, percent).join(single.select("doc_id"), "doc_id", "left_semi")
    prefixes = checkpointed(prefixes)
    shared = prefixes.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1").select("shingle")
    prefixes = checkpointed(prefixes.join(shared, "shingle", "left_semi"))
    # The first leaders are those with the fewest shingles of their own: what a group was copied from.
    own = prefixes.groupBy("doc_id").agg((-F.count("*") / F.first("n")).alias("rank"))
    labels, links = in_few_files(own.withColumn("label", F.col("doc_id"))), None
    for round_number in range(LEADER_ROUNDS):
        rows = prefixes.join(labels, "doc_id")
        leaders = rows.groupBy("shingle").agg(F.min_by(F.struct(F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("at").alias("atb"), F.col("label").alias("lb")), F.struct("rank", "doc_id")).alias("_lead"), F.min("label").alias("low"), F.max("label").alias("high"))
        leaders = in_few_files(leaders.where("low != high").select("shingle", "_lead.*"))
        prefixes = in_few_files(prefixes.join(leaders.select("shingle"), "shingle", "left_semi"))
        pairs = prefixes.join(labels, "doc_id").join(leaders, "shingle").where("label != lb")
        pairs = pairs.select(F.col("doc_id").alias("a"), "b", F.col("n").alias("na"), "nb", F.col("at").alias("ata"), "atb")
        # One leader a document is enough here, the one it shares most with.
        nearest = _candidates(_same_length(pairs, percent), percent).groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b"))
        found = _verified(nearest, single, texts, size, percent)
        links = found if links is None else links.unionByName(found)
        labels = _labels(single, links).withColumn("rank", F.xxhash64("label", F.lit(round_number)))

    rows = prefixes.join(labels, "doc_id")
    mixed = rows.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("shingle")
    rows = checkpointed(rows.join(in_few_files(mixed), "shingle", "left_semi").join(single.select("doc_id", *_PARITY), "doc_id"))
    left = rows.select("shingle", F.col("doc_id").alias("a"), F.col("n").alias("na"), F.col("at").alias("ata"), F.col("label").alias("la"), *[F.col(p).alias(f"{p}a") for p in _PARITY])
    right = rows.select("shingle", F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("at").alias("atb"), F.col("label").alias("lb"), *[F.col(p).alias(f"{p}b") for p in _PARITY])
    rest = _same_parity(_early_enough(left.join(right, "shingle").where("la < lb"), percent), percent)
    links = links.unionByName(_verified(_candidates(rest, percent), single, texts, size, percent))
    labels = _labels(single, links)
    members = kinds.join(labels, F.col("kind") == F.col("doc_id")).select("digest", "label")
    joined = sets.join(members, "digest", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id")).alias("component_id"))


def _same_length(pairs: DataFrame, percent: int) -> DataFrame:
    return pairs.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))


def _early_enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs at shared shingles that have enough shingles from there on; the first that similar sets share has."""
    rest = F.least(F.col("na") - F.col("ata"), F.col("nb") - F.col("atb"))
    return pairs.where(_alike(rest, F.col("na"), F.col("nb"), percent))


def _same_parity(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar by their parity bits: sets that differ in d bits differ in d members at least."""
    differing = sum((F.bit_count(F.col(f"{p}a").bitwiseXOR(F.col(f"{p}b"))) for p in _PARITY), F.lit(0))
    both = F.col("na") + F.col("nb")
    return pairs.where(100 * (both - differing) >= percent * (both + differing))


def _labels(single: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), "component")
    return in_few_files(single.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("label")))


def keep_one_of_each(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest doc_id."""
    others = similar_components(documents, size, percent).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(in_few_files(others), "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_components(read_table(spark, data_dir, "documents"), size=3, percent=90)


ship_by_value(__name__)
