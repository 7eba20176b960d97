"""Word splitting and small table helpers shared by the text operators."""

from __future__ import annotations

import sys

import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: blank and the control characters tab to carriage return.
SPACES = r"[ \t-\r]"
WORD = r"[^ \t-\r]+"

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a blank.
_ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ship_by_value(module: str) -> None:
    """Send a module's functions to Python workers whole, so workers need no copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def spaced_words(text: str | None) -> list[bytes]:
    """Words between white space, A-Z lower-cased, as UTF-8 bytes."""
    return encode(text).lower().split()


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased, as UTF-8 bytes."""
    return encode(text).translate(_ALPHANUMERIC).split()


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def text_remainder(key: str, modulus: int):
    """crc32 of a key written as text, modulo `modulus`: a stable fold number per document."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % modulus


def sampled(labelled: DataFrame, most_rows: int) -> DataFrame:
    """About `most_rows` rows at most, the same in every run, picked by their text and, if there is one, doc_id."""
    share = min(1.0, most_rows / max(1, labelled.count()))
    key = [F.col(name) for name in ("text", "doc_id") if name in labelled.columns]
    return labelled.where(F.pmod(F.xxhash64(*key), F.lit(1_000_000)) < share * 1_000_000)


def small_side(table: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """`table` marked for broadcast if it has at most `most_rows` rows, else as it is, for a shuffled join."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


ship_by_value(__name__)
