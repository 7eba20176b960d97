"""Rearranged documents against plain string slicing, on made-up texts with odd rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from fleetstar.llm.fill_in_middle import CodePoints, fill_in_middle, restored

DOCS = "doc_id long, text string"


def _texts():
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab é€😀\n<>PS") for _ in range(rng.randint(0, 40)))) for i in range(300)]
    odd = [(400, None), (401, ""), (402, "holds <S> itself"), (403, "<"), (403, "repeated key"), (None, "no key"), (404, "€" * 3_000_000), (405, "<S<P")]
    return rows + odd


def _expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    one, other, third, fourth = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or third % 100 >= 90:
        return len(text), "plain", None, None, text
    if fourth % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_equal_string_slices_and_are_undone(spark):
    texts = _texts()
    made = fill_in_middle(spark.createDataFrame(texts, DOCS).withColumn("form", F.lit("clash")).repartition(3))
    rows = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in rows))) == sorted(str((key, *_expected(key, text))) for key, text in texts)
    assert sorted(r["back"] for r in rows) == sorted(text or "" for _, text in texts)
    assert {"plain", "spm", "psm"} == {r["form"] for r in rows}


def test_shares_of_forms_are_parameters(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], DOCS)
    assert {r["form"] for r in fill_in_middle(docs, plain_percent=0, suffix_first_percent=100).collect()} == {"spm"}
    assert {r["form"] for r in fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_code_points_are_found_at_every_place():
    for text in ("", "a", "é" * 4, "a€b😀" * 9, "x" * 64):
        data = np.frombuffer(text.encode(), np.uint8)
        found = CodePoints(data)
        ends = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
        assert found.count_before(ends).tolist() == list(range(len(text) + 1))
        assert found.offset_after(np.arange(len(text) + 1)).tolist() == ends.tolist()
