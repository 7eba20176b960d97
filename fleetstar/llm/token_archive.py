"""Writes documents as token ids to compressed files, and reads all or single ones back.

An archive is a folder with three Parquet tables:

- `dictionary`: one row with a zstandard dictionary, trained on the ids of some documents,
  and its SHA-256.
- `blocks`: about a megabyte of documents a row, in ascending doc_id. Every document's ids
  are compressed on their own, with the dictionary, so that even a short one takes little
  room and can be read alone. `data` holds the compressed ids one after another, `offsets`
  where each document's begin, `n_tokens` how many there are, `dictionary_sha256` what they
  were compressed with.
- `parts`: how many ids precede those of each written part.

Ids are unsigned little-endian integers of `id_bytes` bytes each.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetstar.llm.text import read_table, ship_by_value
from fleetstar.session import new_run_folder

# The dictionary is trained on this many documents of at most so many characters each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2_000, 20_000
DICTIONARY_BYTES = 64_000
BLOCK_BYTES = 1_000_000
LEVEL = 3
WIDE = re.compile("[\U00010000-\U0010ffff]").search
# Ids of pieces of up to so many characters are remembered, for so many pieces.
PIECE_CHARS, PIECES = 40, 400_000
# White space as tokenizer patterns understand it, for use in a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_BLOCK = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("id_bytes", pa.int32()), ("dictionary_sha256", pa.string()), ("data", pa.binary()),
])
_BLOCK_DDL = "part int, start long, first_id long, last_id long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, id_bytes int, dictionary_sha256 string, data binary"


def load_vocabulary(path: str | None = None) -> str:
    """A tokenizer file of the `tokenizers` library; by default the one for words in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def _category(first: str, last: int) -> str:
    """The characters up to `last` whose Unicode category begins with a letter, as ranges for a pattern."""
    held = np.array([unicodedata.category(chr(c))[0] == first for c in range(last + 1)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]]))).reshape(-1, 2)
    return "".join(f"{re.escape(chr(start))}-{re.escape(chr(end - 1))}" for start, end in edges)


def _splitter(pattern: str, last: int) -> Callable[[str], list[str]]:
    """Finds the pieces of a text whose characters go up to `last`."""
    for name, characters in ((r"\p{L}", _category("L", last)), (r"\p{N}", _category("N", last)), (r"\s", WHITE_SPACE)):
        pattern = pattern.replace(name, characters)
    return re.compile(pattern).findall


class PieceEncoder(dict):
    """Serialized ids of texts, as the tokenizer gives them.

    The tokenizer's own way through a text costs far more than looking its pieces up. So texts
    are normalised and split here, as the vocabulary file says, and only new pieces go to the
    tokenizer. That is done for vocabularies that compose characters, lower-case them and split
    by one pattern; texts of others, and texts that hold a special token, take the tokenizer's way.
    """

    def __init__(self, vocabulary: str, end_id: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)").search
        steps = [(json.loads(vocabulary)[name] or {}).get(f"{name.replace('_', '')}s", []) for name in ("normalizer", "pre_tokenizer")]
        self.known = [[step["type"] for step in some] for some in steps] == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
        if self.known:
            pattern = steps[1][0]["pattern"]["Regex"]
            self.pattern, self.split = pattern, _splitter(pattern, 0xFFFF)
        largest = max(end_id, self.tokenizer.get_vocab_size() - 1)
        self.kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        codes, size = np.arange(self.tokenizer.get_vocab_size(), dtype=self.kind).tobytes(), self.kind.itemsize
        self.codes = [codes[i : i + size] for i in range(0, len(codes), size)]

    @cached_property
    def split_wide(self) -> Callable[[str], list[str]]:
        """For texts with characters beyond 16 bits, where Python's patterns are slower."""
        return _splitter(self.pattern, sys.maxunicode)

    def _serialized(self, ids: list[int]) -> bytes:
        return b"".join([self.codes[i] for i in ids])

    def __missing__(self, piece: str) -> bytes:
        letters = piece if piece.isascii() and piece.isprintable() else self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)[0][0]
        ids = self._serialized([token.id for token in self.model.tokenize(letters)])
        if len(piece) <= PIECE_CHARS:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text and the end id."""
        if not self.known or self.special(text):
            return self._serialized(self.tokenizer.encode(text, add_special_tokens=False).ids) + self.end
        # The tokenizer lower-cases each character alone, so a sigma does not depend on its place.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = self.split_wide(text) if WIDE(text) else self.split(text)
        return b"".join(map(self.__getitem__, pieces)) + self.end


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(documents: DataFrame, vocabulary: str, end_id: int) -> bytes:
    """A dictionary for the ids of documents like these; empty if they are too few to train one.

    It is trained on SAMPLE_DOCUMENTS documents, those whose doc_id has the smallest hash.
    """
    ids = documents.where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).distinct()
    texts = documents.where(F.length("text").between(1, SAMPLE_CHARS)).join(F.broadcast(chosen), "doc_id").select("text")
    encoder = PieceEncoder(vocabulary, end_id)
    samples = sorted(encoder.encode(row["text"]) for row in texts.orderBy(F.xxhash64("text")).limit(SAMPLE_DOCUMENTS).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(documents: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Writes the ids of every document, with `end_id` behind them, to a new archive in `folder`.

    Documents are ordered by doc_id, a null one first, and those with equal ones by a hash of
    the text. Null and empty texts have just the end id. A block is written as soon as it is
    full, so no task holds more than one block or one document.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(documents, vocabulary, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, data binary").write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast((vocabulary, dictionary))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value[0], end_id)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(shared.value[1]))
        part, start, size, keys, counts, frames = 0, 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(frame) for frame in frames])[:-1]])
            known = [key for key in keys if key is not None]
            row = [part, start, min(known, default=None), max(known, default=None), keys, counts, offsets, encoder.kind.itemsize, digest, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _BLOCK, strict=True)], schema=_BLOCK)

        for batch in batches:
            for part, key, text in zip(*(batch.column(name) for name in ("part", "doc_id", "text")), strict=True):
                part, ids = part.as_py(), encoder.encode(text.as_py())
                keys.append(key.as_py())
                counts.append(len(ids) // encoder.kind.itemsize)
                frames.append(compressor.compress(ids))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start, size, keys, counts, frames = start + sum(counts), 0, [], [], []
        if keys:
            yield block()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = ordered.select(F.spark_partition_id().alias("part"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows.mapInArrow(pack, _BLOCK_DDL).write.parquet(f"{folder}/blocks")
    written = spark.read.schema(_BLOCK_DDL).parquet(f"{folder}/blocks")
    # One row for each part, so there are no more of them than tasks.
    parts = written.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).cast("long").alias("before")).write.parquet(f"{folder}/parts")


def read_archive(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids of all documents of an archive, or of those named.

    `start` is how many ids all documents before have together; `ids` holds the ids as
    unsigned little-endian integers of four bytes. For named documents only their own ids are
    decompressed, out of the blocks that may hold them.
    """
    digest, dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary))
    blocks = spark.read.schema(_BLOCK_DDL).parquet(f"{folder}/blocks")
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        here = F.lit(False)
        for key in sorted(wanted):
            here = here | (F.col("first_id") <= key) & (F.col("last_id") >= key)
        blocks = blocks.where(here)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(shared.value))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if row["dictionary_sha256"].as_py() != digest:
                    raise ValueError(f"{folder}: a block was compressed with another dictionary")
                keys, counts, offsets = (row[name].as_py() for name in ("doc_ids", "n_tokens", "offsets"))
                data, kind = memoryview(row["data"].as_buffer()), np.dtype(f"<u{row['id_bytes'].as_py()}")
                starts = row["before"].as_py() + row["start"].as_py() + np.cumsum([0, *counts[:-1]])
                found = [j for j, key in enumerate(keys) if wanted is None or key in wanted]
                # A few documents at a time, since ids take more room here than in the block.
                for at in range(0, len(found), 500):
                    some = found[at : at + 500]
                    ids = [np.frombuffer(decompressor.decompress(data[offsets[j] : (offsets + [len(data)])[j + 1]]), kind).astype("<u4").tobytes() for j in some]
                    yield pa.RecordBatch.from_arrays([pa.array([keys[j] for j in some], pa.int64()), pa.array(starts[some], pa.int64()), pa.array([counts[j] for j in some], pa.int64()), pa.array(ids, pa.binary())], schema=schema)

    parts = spark.read.schema("part int, before long").parquet(f"{folder}/parts")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all documents and reads them back: where each one's ids lie, and a checksum of them."""
    folder = new_run_folder(spark, "token_archive")
    write_archive(read_table(spark, data_dir, "documents"), folder, load_vocabulary(), end_id=1)
    return read_archive(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


ship_by_value(__name__)
