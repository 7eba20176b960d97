"""Removes byte strings that occur more than once across all texts, with distributed suffix arrays.

Every string of LENGTH bytes belongs to an anchor: the piece inside it whose hash is lowest.
Equal strings have equal anchors, so texts fall into short stretches that can be dealt out by
anchor. Stretches that occur several times as a whole are found by their digests. Only where
equal anchors stand in different surroundings do single bytes matter: these stretches get
suffix arrays. Where one anchor has more of them than an array should hold, they are first
split by the bytes next to the anchor. An array is built by a difference cover. It sorts the triples at two of three positions,
recurs on their names, merges the remaining suffixes, and compares neighbours in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import encode, read_table, ship_by_value, small_side
from fleetstar.session import checkpointed

LENGTH = 200
# Bytes that one suffix array orders on average, and most bytes with one anchor that it orders.
ARRAY_BYTES = 1_000_000
_PIECE = 64


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of positive integers, in lexicographic order."""
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(values[i:])), np.int64)
    t = np.concatenate([values, np.zeros(4, np.int64)])
    bits = int(max(n + 1, values.max())).bit_length()
    # Two neighbours as one number, small enough to take a third below.
    two = t[:-1] << bits | t[1:]
    if 3 * bits > 63:
        two = np.unique(two, return_inverse=True)[1]
    every = np.arange(n + (n % 3 == 1))
    sampled = np.concatenate([every[every % 3 == 1], every[every % 3 == 2]])
    # Names of the sampled triples, in their order; equal triples share a name.
    triples = two[sampled] << bits | t[sampled + 2]
    order = np.argsort(triples)
    new = np.concatenate([[True], np.diff(triples[order]) != 0])
    if new.all():
        by_suffix = sampled[order]
    else:
        names = np.empty(len(sampled), np.int64)
        names[order] = np.cumsum(new)
        by_suffix = sampled[suffix_order(names)]
    rank = np.zeros(n + 4, np.int64)
    rank[by_suffix] = np.arange(1, len(by_suffix) + 1)
    by_suffix = by_suffix[by_suffix < n]
    # The remaining suffixes: one value and the rank behind it give their order.
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(t[rest] << bits | rank[rest + 1])]
    # Merge: count how many sampled suffixes of either kind stand before each of them.
    ones, twos = by_suffix[by_suffix % 3 == 1], by_suffix[by_suffix % 3 == 2]
    before = np.searchsorted(t[ones] << bits | rank[ones + 1], t[rest] << bits | rank[rest + 1])
    before += np.searchsorted(two[twos] << bits | rank[twos + 2], two[rest] << bits | rank[rest + 2])
    at = before + np.arange(len(rest))
    sampled_at = np.ones(n, bool)
    sampled_at[at] = False
    result = np.empty(n, np.int64)
    result[at], result[sampled_at] = rest, by_suffix
    return result


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """Per stretch, where strings of `length` bytes start that also start elsewhere in the stretches."""
    sizes = np.array([len(s) + 1 for s in stretches])
    ends = np.cumsum(sizes)
    values = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8).astype(np.int64) + 1
    values[ends - 1] = 257 + np.arange(len(stretches))  # a different end for each, so no match crosses one
    order = suffix_order(values)
    room = np.repeat(ends - 1, sizes) - np.arange(len(values)) >= length
    order = order[room[order]]
    windows = np.lib.stride_tricks.sliding_window_view(values.astype(np.int32), length)
    same = np.concatenate([(windows[order[i : i + 20_000]][: len(order) - 1 - i] == windows[order[i + 1 : i + 20_001]]).all(axis=1) for i in range(0, max(1, len(order) - 1), 20_000)]) if len(order) > 1 else np.zeros(0, bool)
    repeated = np.zeros(len(values), bool)
    repeated[order[:-1][same]] = repeated[order[1:][same]] = True
    return [np.flatnonzero(part) for part in np.split(repeated, ends[:-1])]


def _anchored(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of every stretch of strings with one anchor, the anchor's hash and its place."""
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    step = 1
    while step < _PIECE:
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        step *= 2
    # The lowest hash in reach of every start, the first of equal ones.
    lowest = (hashes * np.uint64(0xD6E8FEB86659FD93) & ~np.uint64((1 << 28) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    reach, step = length - _PIECE + 1, 1
    while 2 * step <= reach:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    if reach > step:
        lowest = np.minimum(lowest[: step - reach], lowest[reach - step :])
    at = (lowest & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return first, np.append(first[1:], len(at)) - 1, hashes[at[first]].view(np.int64), at[first]


def split_pieces(pieces: DataFrame, length: int, most_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Splits groups of more than `most_bytes` until each fits one array.

    `pieces` has doc_id, first, last, key (equal for all that may share a string), open
    (whether its repeats are still sought) and bytes.
    Equal strings have the anchor at equal distance from their start. A step halves the
    range of distances: all strings of one half hold the same bytes around the anchor, so
    only pieces that agree on these stay together. Pieces equal in a whole half are repeats,
    and one of them goes on. At a single distance nothing else is left, so steps end.
    Returns the pieces for arrays, and the ranges found on the way.
    """
    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for p in batch.itertuples(index=False):
                at = p.at if p.at >= 0 else p.first + int(_anchored(p.bytes, length)[3][0])
                middle = (p.low + p.high) // 2
                for low, high in ((p.low, middle), (middle + 1, p.high)):
                    first, last = max(p.first, at - high), min(p.last, at - low)
                    if first <= last:
                        raw = p.bytes[first - p.first : last - p.first + length]
                        core = p.bytes[at - low - p.first : at - high - p.first + length]
                        key = xxhash.xxh3_64_intdigest(core, seed=low) - (1 << 63)
                        rows.append((p.doc_id, first, last, key, at, p.open, raw, low, high, xxhash.xxh3_64_intdigest(raw) - (1 << 63)))
            yield pd.DataFrame(rows, columns=[*columns, "digest"])

    columns = ["doc_id", "first", "last", "key", "at", "open", "bytes", "low", "high"]
    types = "doc_id long, first int, last int, key long, at int, open boolean, bytes binary, low int, high int"
    pieces = checkpointed(pieces.withColumns({"at": F.lit(-1), "low": F.lit(0), "high": F.lit(length - _PIECE)}).select(*columns))
    ready, found = pieces.limit(0), pieces.select("doc_id", "first", "last").limit(0)
    while True:
        large = pieces.groupBy("key", "low").agg(F.sum(F.length("bytes")).alias("_bytes")).where(F.col("_bytes") > most_bytes).select("key", "low")
        large = checkpointed(large)
        if large.isEmpty():
            return ready.unionByName(pieces), found
        large = small_side(large)
        ready = ready.unionByName(pieces.join(large, ["key", "low"], "left_anti").select(*columns))
        parts = checkpointed(pieces.join(large, ["key", "low"], "left_semi").select(*columns).mapInPandas(halves, f"{types}, digest long"))
        kind = ["key", "low", "digest"]
        one = F.min(F.struct("doc_id", "first", "last", "at", "high", "open", "bytes")).alias("one")
        kinds = checkpointed(parts.groupBy(*kind).agg(F.count("*").alias("n"), one))
        again = kinds.where("n > 1").select(*kind)
        found = found.unionByName(checkpointed(parts.where("open").join(again, kind, "left_semi").select("doc_id", "first", "last")))
        # Of use are only groups of several kinds of which one is still open.
        still = F.col("one.open") & (F.col("n") == 1)
        useful = kinds.groupBy("key", "low").agg(F.count("*").alias("_kinds"), F.max(still).alias("_open")).where("_kinds > 1 and _open").select("key", "low")
        kinds = kinds.join(checkpointed(useful), ["key", "low"], "left_semi")
        pieces = checkpointed(kinds.select("one.*", "key", "low", still.alias("_still")).withColumn("open", F.col("_still")).select(*columns))


def find_repeats(documents: DataFrame, length: int = LENGTH, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """Ranges of starts (doc_id, first, last) of all strings of `length` bytes that occur more than once."""

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                if len(raw := encode(text)) >= length:
                    first, last, anchors, _ = _anchored(raw, length)
                    digests = [xxhash.xxh3_64_intdigest(raw[a : b + length]) - (1 << 63) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                    parts.append((np.full(len(first), key), first, last, anchors, np.array(digests, np.int64)))
            if parts:
                yield pd.DataFrame(dict(zip(["doc_id", "first", "last", "anchor", "digest"], map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    found = checkpointed(documents.mapInPandas(stretches, "doc_id long, first int, last int, anchor long, digest long"))
    anchors = checkpointed(found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high")).where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differs")))
    shared = checkpointed(found.join(anchors, "anchor"))
    kinds = shared.groupBy("anchor", "digest", "differs").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    kinds = checkpointed(kinds)
    # Where all surroundings of an anchor are the same, all its stretches repeat. Elsewhere all do that are
    # not alone of their kind. These are set against each other by place, so a frequent passage is no frequent key.
    place = ["doc_id", "first", "last", "anchor", "digest"]
    alone = kinds.where("differs and n = 1").select("one.*", "anchor", "digest", F.lit(True).alias("alone"))
    again = shared.where("differs").select(*place, F.lit(False).alias("alone")).unionByName(alone).groupBy(*place).agg(F.max("alone").alias("alone")).where("not alone")
    whole = shared.where("not differs").select("doc_id", "first", "last").unionByName(again.select("doc_id", "first", "last"))

    # Anchors whose surroundings differ: one stretch of each kind, unless all kinds repeat anyway.
    single = checkpointed(kinds.where("differs and n = 1").select("anchor").distinct())
    needed = kinds.where("differs").join(single, "anchor", "left_semi").select("one.*", "anchor", (F.col("n") == 1).alias("open"))
    needed = checkpointed(needed)
    weights = checkpointed(needed.groupBy("anchor").agg(F.sum(F.col("last") - F.col("first") + length).alias("bytes")))
    total, largest = weights.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.max("bytes"), F.lit(0))).first()
    wanted = needed.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "anchor", "open")).alias("wanted"))

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([[encode(text)[w["first"] : w["last"] + length] for w in of] for text, of in zip(texts, wanted, strict=True)])

    pieces = documents.join(wanted, "doc_id").select("doc_id", F.explode(F.arrays_zip("wanted", cut("text", "wanted").alias("bytes"))).alias("_w"))
    pieces = pieces.select("doc_id", "_w.wanted.*", F.col("_w.bytes").alias("bytes")).withColumnRenamed("anchor", "key")
    if largest > array_bytes:
        pieces, found = split_pieces(pieces, length, array_bytes)
        whole = whole.unionByName(found)
        total = pieces.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(max(1, total // array_bytes))))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, start, open_, starts in zip(part["doc_id"], part["first"], part["open"], repeated_starts(list(part["bytes"]), length), strict=True):
            if open_ and len(starts):
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    rows.append((key, start + run[0], start + run[-1]))
        return pd.DataFrame(rows, columns=["doc_id", "first", "last"])

    return whole.unionByName(pieces.groupBy("part").applyInPandas(compare, "doc_id long, first int, last int"))


def _with_cuts(documents: DataFrame, length: int, kept_type: str) -> DataFrame:
    """Adds _cut: n_bytes, n_removed, n_spans and what is kept, null where nothing is removed."""
    ranges = find_repeats(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null"), length)
    ranges = checkpointed(ranges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_ranges")))
    finish = bytes if kept_type == "binary" else lambda raw: raw.decode("utf-8", "ignore")

    @F.pandas_udf(f"struct<kept:{kept_type},n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, of in zip(texts, ranges, strict=True):
            raw, kept, reached, spans, removed = encode(text), [], 0, 0, 0
            for r in () if of is None else of:
                if r["first"] > reached or not spans:
                    kept.append(raw[reached : r["first"]])
                    reached, spans = r["first"], spans + 1
                removed += max(0, r["last"] + length - reached)
                reached = max(reached, r["last"] + length)
            rows.append((finish(b"".join([*kept, raw[reached:]])) if spans else None, len(raw), removed, spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Filters on the result would otherwise be planned with a second run of the function.
    return documents.join(ranges, "doc_id", "left").withColumn("_cut", cut.asNondeterministic()("text", "_ranges"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Finds every byte of `text` that a string of `length` bytes covers which also starts elsewhere.

    Texts are taken as UTF-8; null is empty, and matches never cross texts. Strings are
    judged on the input, so all copies go. Returns the documents' columns and kept (the
    remaining bytes), n_bytes, n_removed and n_spans, which replace columns of these names.
    `doc_id` is a unique integer key; a row without one stays whole.
    """
    cut = _with_cuts(documents, length, "binary")
    kept = F.coalesce("_cut.kept", F.col("text").cast("binary"), F.lit(b""))
    found = [kept.alias("kept"), *(F.col(f"_cut.{name}") for name in ("n_bytes", "n_removed", "n_spans"))]
    return cut.select(*(c for c in documents.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")), *found)


def drop_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated strings cut out of `text`; documents that keep nothing of a text go.

    A character that a cut leaves incomplete is dropped.
    """
    cut = _with_cuts(documents, length, "string").withColumn("text", F.coalesce("_cut.kept", "text"))
    return cut.where("_cut.n_removed = 0 or trim(text) != ''").select(*documents.columns)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats strings of 200 bytes, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
