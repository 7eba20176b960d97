"""Archived token ids against the tokenizer's own, on made-up texts with odd rows."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetstar.llm import token_archive
from fleetstar.session import new_run_folder

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["the", "Café", "don't", "42", "x" * 60, "<|endoftext|>", "東京", "ΣΑΣ", "é", "́a", "a b", "\x1c", "!?"]
    rows = [(3 * i, rng.choice(" \n\t").join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(200)]
    odd = [(-5, "negative key"), (1000, None), (1001, ""), (1002, " \n "), (1003, "word " * 300_000), (None, "no key")]
    return rows + odd


def _ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def test_archive_returns_the_ids_of_the_tokenizer(spark, texts, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_BYTES", 2000)
    vocabulary = token_archive.load_vocabulary()
    folder = new_run_folder(spark, "archive_test")
    token_archive.write_archive(spark.createDataFrame(texts, DOCS).repartition(4), folder, vocabulary, end_id=1)
    rows = token_archive.read_archive(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    start = 0
    for row, (key, text) in zip(rows, sorted(texts, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (key, start, len(ids))
        assert _ids(row) == ids
        start += len(ids)
    chosen = token_archive.read_archive(spark, folder, [3, 1001, 7]).collect()
    assert {r["doc_id"]: _ids(r) for r in chosen} == {r["doc_id"]: _ids(r) for r in rows if r["doc_id"] in (3, 1001)}
    assert spark.read.parquet(f"{folder}/blocks").count() > 4


def test_few_documents_and_repeated_keys(spark):
    # Too little text to train a dictionary.
    for rows in ([], [(1, "one"), (1, "one"), (1, "two")]):
        folder = new_run_folder(spark, "archive_test")
        token_archive.write_archive(spark.createDataFrame(rows, DOCS), folder, token_archive.load_vocabulary(), end_id=70_000)
        got = token_archive.read_archive(spark, folder).collect()
        assert [r["doc_id"] for r in got] == [r[0] for r in rows]
        assert all(_ids(r)[-1] == 70_000 for r in got)


def test_another_dictionary_is_refused(spark):
    folders = [new_run_folder(spark, "archive_test") for _ in range(2)]
    rng = random.Random(2)
    for folder, letters in zip(folders, ("abcdef", "uvwxyz"), strict=True):
        docs = [(i, " ".join("".join(rng.choices(letters, k=3)) for _ in range(80))) for i in range(300)]
        token_archive.write_archive(spark.createDataFrame(docs, DOCS), folder, token_archive.load_vocabulary(), end_id=1)
    mixed = new_run_folder(spark, "archive_test")
    for name, folder in (("dictionary", folders[0]), ("blocks", folders[1]), ("parts", folders[1])):
        spark.read.parquet(f"{folder}/{name}").write.parquet(f"{mixed}/{name}")
    with pytest.raises(Exception, match="another dictionary"):
        token_archive.read_archive(spark, mixed).collect()
