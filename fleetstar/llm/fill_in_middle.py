"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut at two places drawn from its doc_id. The cuts are given in code points, the
text is UTF-8, so code points have to be found among bytes. That is done eight bytes at a
time: arithmetic on 64-bit words marks the last byte of every code point, and population
counts lead to the word, and within it to the byte, where a code point ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import read_table, ship_by_value

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 documents, so many stay as they are; of the others, so many begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Texts are searched in blocks of about so many bytes.
_BLOCK_BYTES = 4_000_000
_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)


class CodePoints:
    """Finds code points in UTF-8 bytes that begin and end with whole ones."""

    def __init__(self, data: np.ndarray):
        # At least one zero byte follows, which marks the last byte of the data as an end.
        padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # A byte goes on with a code point if its top bits are 10; else it starts one.
        starts = ~((words >> np.uint64(7)) & ~(words >> np.uint64(6))) & _ONES
        self.ends = starts >> np.uint64(8)
        self.ends[:-1] |= starts[1:] << np.uint64(56)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def count_before(self, offsets: np.ndarray) -> np.ndarray:
        """Code points that end before each byte offset."""
        words, inside = offsets >> 3, (offsets & 7).astype(np.uint64)
        lower = (np.uint64(1) << np.uint64(8) * inside) - np.uint64(1)
        return self.before[words] + np.bitwise_count(self.ends[words] & lower)

    def offset_after(self, counts: np.ndarray) -> np.ndarray:
        """Byte offset behind each number of code points, all counted from the start."""
        words = np.maximum(np.searchsorted(self.before, counts) - 1, 0)
        wanted = (counts - self.before[words]).astype(np.uint64)
        # After the product, byte i of a word holds how many code points end in its bytes 0 to i.
        reached = ((self.ends[words] * _ONES | _TOPS) - wanted * _ONES) & _TOPS
        return np.where(counts > 0, 8 * words + 9 - np.bitwise_count(reached), 0)


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about _BLOCK_BYTES each, or one longer text."""
    first = 0
    while first + 1 < len(offsets):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, side="right")) - 1)
        yield first, last
        first = last


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Code points of each text, and both cuts in code points and in bytes."""
    texts = texts.cast(pa.large_binary())
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    numbers = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    made = [np.zeros((5, 0), np.int64)]
    for first, last in _blocks(offsets):
        edges = offsets[first : last + 1] - offsets[first]
        found = CodePoints(data[offsets[first] : offsets[last]])
        counted = found.count_before(edges)
        n = np.diff(counted)
        cuts = np.sort(numbers[:, first:last] % (n + 1), axis=0)
        made.append(np.vstack([n, cuts, found.offset_after(counted[:-1] + cuts) - edges[:-1]]))
    return pa.StructArray.from_arrays([pa.array(row) for row in np.hstack(made)], ["n", "first", "second", "first_byte", "second_byte"])


def _numbers(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 drawn from a document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every document.

    Forms are plain (the text as it is), psm (prefix, suffix, middle) and spm (suffix, prefix,
    middle), each part behind its mark. `n` counts code points; prefix_chars and
    middle_chars are null for plain texts. Empty and null texts and texts that hold a mark
    are plain, with an empty output for null. Equal doc_ids are cut by the same numbers; a
    null doc_id counts as an empty one. One row comes out for each row; other columns are left out.
    """
    text, numbers = F.coalesce("text", F.lit("")), _numbers(F.col("doc_id"), seed)
    rows = documents.select("doc_id", text.alias("text"), *[number.alias(f"_h{i}") for i, number in enumerate(numbers, 1)])
    cuts = F.arrow_udf(_cuts, "struct<n:bigint,first:bigint,second:bigint,first_byte:bigint,second_byte:bigint>")
    rows = rows.withColumn("_cut", cuts("text", "_h1", "_h2"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((F.col("text") == "") | marked | (F.col("_h3") % 100 >= 100 - plain_percent), "plain").when(F.col("_h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), "_cut.*")
    cut = F.col("form") != "plain"
    prefix, suffix, middle = (F.expr(f"cast(substring(cast(text AS binary), {part}) AS string)") for part in (
        "1, int(first_byte)", "int(second_byte) + 1", "int(first_byte) + 1, int(second_byte - first_byte)"))
    start = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix)).otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix))
    output = F.when(cut, F.concat(start, F.lit(MIDDLE), middle)).otherwise(F.col("text"))
    return rows.select("doc_id", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"), F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made an output of: its parts, told apart by the marks, in their first order."""
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearranges every document; digests of the outputs and of the texts restored from them."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("output").cast("binary"), 256), F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest[0].alias("output_sha256"), digest[1].alias("restored_sha256"))


ship_by_value(__name__)
