"""Finds benchmark passages in documents with a Wu-Manber multi-pattern search over words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import alphanumeric_words, read_table, ship_by_value
from fleetstar.session import checkpointed

WINDOW = 10
# Most windows that one search holds in memory; larger benchmarks are searched block after block.
WINDOWS_PER_BLOCK = 500_000
HITS = "struct<n_words:bigint,n_hit:bigint,spans:array<int>,items:array<string>>"


class WordSearch:
    """Wu-Manber search for word patterns of one length.

    The last two words of the current position give the shift: how far the search may
    move on because no pattern can end sooner. A shift of zero leads to the patterns
    with that suffix, narrowed by their first two words and then compared whole.
    """

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[str]]]] = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            by_prefix = self.buckets.setdefault(words[-self.block :], {})
            by_prefix.setdefault(words[: self.block], {})[words] = items

    def find(self, words: tuple[bytes, ...]) -> Iterator[tuple[int, list[str]]]:
        """Start and items of every occurrence, in order."""
        end, block, length, far, shift = self.length, self.block, self.length, self.far, self.shift
        while end <= len(words):
            tail = words[end - block : end]
            if step := shift.get(tail, far):
                end += step
                continue
            start = end - length
            if (near := self.buckets[tail].get(words[start : start + block])) and (items := near.get(words[start:end])) is not None:
                yield start, items
            end += 1


def _searches(rows: list[tuple[str, list[str]]]) -> list[WordSearch]:
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
    for window, items in rows:
        words = tuple(window.encode().split(b" "))
        by_length.setdefault(len(words), {})[words] = items
    return [WordSearch(length, patterns) for length, patterns in sorted(by_length.items())]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of consecutive words with the ids of the items that hold them.

    An item with fewer words is one window; an item without words has none. Items with
    a null id give windows that count as hits but name no item.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = alphanumeric_words(text)
                rows += [(b" ".join(words[i : i + window]).decode("utf-8"), item) for i in range(max(1, len(words) - window + 1)) if words]
            yield pd.DataFrame(rows, columns=["window", "item"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInPandas(split, "window string, item string").groupBy("window").agg(F.collect_set("item").alias("items"))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Adds to every document which benchmark windows occur in its text.

    New columns: n_words, n_hit (words inside any occurrence), items (sorted ids of the
    items found) and contaminated. Null and empty texts have no words and no hits; an
    empty benchmark hits nothing. Rows and other columns stay as they are; columns with the
    names of the new ones are replaced.
    """
    windows = checkpointed(benchmark_windows(benchmark, window))
    blocks = max(1, -(-windows.count() // windows_per_block))
    context = documents.sparkSession.sparkContext
    found = documents.withColumn("_found", F.lit(None).cast(HITS))
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        patterns = context.broadcast([(r["window"], r["items"]) for r in rows])

        @F.pandas_udf(HITS)
        def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            searches = _searches(patterns.value)
            for texts, earlier in batches:
                rows = []
                for text, spans, items in zip(texts, earlier["spans"], earlier["items"], strict=True):
                    words = tuple(alphanumeric_words(text))
                    spans, names = [] if spans is None else list(spans), set(() if items is None else items)
                    for one in searches:
                        for start, of in one.find(words):
                            if spans and spans[-2] <= start <= spans[-1]:
                                spans[-1] = max(spans[-1], start + one.length)
                            else:
                                spans += [start, start + one.length]
                            names.update(of)
                    rows.append((len(words), _covered(spans), spans, sorted(names)))
                yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

        found = found.withColumn("_found", search("text", "_found"))
        if block + 1 < blocks:
            found = checkpointed(found)

    columns = {name: F.col(f"_found.{name}") for name in ("n_words", "n_hit", "items")}
    return found.withColumns(columns | {"contaminated": F.col("_found.n_hit") > 0}).drop("_found")


def _covered(spans) -> int:
    """Positions inside any of the spans given as start, end, start, end, ..."""
    total = reach = 0
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return int(total)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    # Numbered names can't clash with those of the new columns.
    rows = documents.toDF(*[name if name == "text" else f"own_{i}" for i, name in enumerate(documents.columns)])
    return find_benchmark_passages(rows, benchmark).where(~F.col("contaminated")).select(*rows.columns).toDF(*documents.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


ship_by_value(__name__)
