"""Suffix arrays and repeated strings against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from fleetstar.llm.suffix_array import drop_repeats, find_repeats, remove_repeats, split_pieces, suffix_order


@pytest.mark.parametrize("kinds", [1, 2, 5, 200])
def test_suffix_order_equals_sorted_suffixes(kinds):
    rng = random.Random(kinds)
    for n in [1, 2, 3, 4, 5, 6, 7, 40, 101]:
        values = [rng.randint(1, kinds) for _ in range(n)]
        assert suffix_order(np.array(values)).tolist() == sorted(range(n), key=lambda i: values[i:])


def _expected(texts, length):
    raws = {key: (text or "").encode() for key, text in texts}
    seen = Counter(raw[i : i + length] for raw in raws.values() for i in range(len(raw) - length + 1))
    result = {}
    for key, raw in raws.items():
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        result[key] = (kept, int(gone.sum()), int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if raw else 0)
    return result


def test_removed_bytes_equal_brute_force(spark):
    # Made-up texts: shared passages with edits, copies, periodic text, short, empty and null texts.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(150))
    texts = [(i, " ".join(word() for _ in range(40)) + passage[rng.randint(0, 300) : rng.randint(400, 700)] + " ".join(word() for _ in range(30))) for i in range(40)]
    copy = texts[3][1]
    texts += [(50, copy), (51, copy[:200] + "X" + copy[201:]), (52, "ab " * 300), (53, "ab " * 100), (54, ""), (55, None), (56, "short"), (57, passage[:199]), (58, passage + passage)]
    rows = remove_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows} == _expected(texts, 200)


def test_one_passage_in_many_texts_is_split_over_arrays(spark):
    # Made-up texts: one passage between each text's own words, some of them partly alike.
    rng = random.Random(4)
    own = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, alike = own(400), [own(90) for _ in range(4)]
    texts = [(i, own(150) + rng.choice(alike)[rng.randint(0, 60) :] + passage + rng.choice(alike)[: rng.randint(5, 90)] + own(150)) for i in range(120)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    covered = {key: set() for key, _ in texts}
    for r in find_repeats(documents, 200, array_bytes=3000).collect():
        covered[r["doc_id"]].update(range(r["first"], r["last"] + 1))
    seen = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    assert covered == {key: {i for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1} for key, text in texts}

    pieces = [(i, 0, 0, 1, True, bytearray((passage[:199] + chr(65 + i % 60)).encode())) for i in range(90)]
    arrays, found = split_pieces(spark.createDataFrame(pieces, "doc_id long, first int, last int, key long, open boolean, bytes binary"), 200, 3000)
    sizes = Counter()
    for r in arrays.collect():
        sizes[r["key"]] += len(r["bytes"])
    assert max(sizes.values(), default=0) <= 3000
    assert {r["doc_id"] for r in found.collect()} == {*range(30), *range(60, 90)}


def test_a_frequent_passage_is_not_joined_with_its_digests(spark):
    # Made-up texts: one passage in all of them, between own words or between the same words.
    rng = random.Random(5)
    own = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, frame = own(900), own(300)
    texts = [(i, (frame if i % 3 == 0 else own(300)) + passage + own(300)) for i in range(60)]
    repeats = find_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    covered = {key: set() for key, _ in texts}
    for r in repeats.collect():
        covered[r["doc_id"]].update(range(r["first"], r["last"] + 1))
    seen = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    assert covered == {key: {i for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1} for key, text in texts}
    # All stretches of the passage would meet at few keys there.
    assert "Join" not in repeats.select("doc_id").where("first >= 0")._jdf.queryExecution().optimizedPlan().toString().split("FlatMapGroupsInPandas")[0]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_keep_their_columns_and_are_cut_once(spark):
    # Made-up texts: a shared passage inside one text, alone in another, and texts without repeats.
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(90))
    rows = [(1, "before " + passage + " after", 7), (2, passage, None), (3, "short", 8), (4, None, 9), (None, "no key", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    kept = drop_repeats(documents)
    assert kept.columns == documents.columns
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {tuple(r) for r in kept.collect()} == {(1, "before  after", 7), (3, "short", 8), (4, None, 9), (None, "no key", 1)}
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeats(documents).collect()} == {1: len(passage), 2: len(passage), 3: 0, 4: 0, None: 0}
