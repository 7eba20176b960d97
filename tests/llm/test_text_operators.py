"""The text operators against brute force and round trips, on small made-up texts with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetstar.llm import chat, decontamination, language_model, mixing, quality, similarity_join, spot_signatures, toxicity, urls

DOCS = "doc_id long, text string, source string"


def _words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randint(0, 9)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = []
    for i in range(30):
        words = _words(rng, rng.randint(20, 90))
        rows.append((3 * i, " ".join(words), f"s{i % 3}"))
        words[rng.randrange(len(words))] = "edited"
        rows.append((3 * i + 1, " ".join(words), None))
    return [*rows, (200, None, None), (201, "", "s1"), (202, "two words", "s1"), (203, "TWO words", "s2"), (204, rows[0][1], "s0")]


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, texts, size, percent):
    sets = {key: _shingles(text, size) for key, text, _ in texts}
    label = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    rows = similarity_join.similar_components(spark.createDataFrame(texts, DOCS), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {k: (len(sets[k]), label[k]) for k in sets}


def test_copies_of_one_original_that_differ_from_each_other(spark):
    """Every copy has edits of its own, so that it is near the original but not near other copies."""
    rng = random.Random(9)
    original = _words(rng, 200)
    rows = [(0, " ".join(original), "s")]
    for i in range(1, 40):
        words = list(original)
        for _ in range(5):
            words[rng.randrange(200)] = f"edit{rng.random()}"
        rows.append((i, " ".join(words), "s"))
    # A passage that many unlike documents share links none of them.
    shared = " ".join(original[:60])
    rows += [(100 + i, " ".join([shared, *_words(rng, 200)]), "s") for i in range(40)]
    sets = {key: _shingles(text, 3) for key, text, _ in rows}
    near = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert {b for a, b in near if a == 0} and len([pair for pair in near if pair[0]]) < 200
    label = {key: key for key in sets}
    for _ in sets:
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    got = similarity_join.similar_components(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == label


def test_pairs_are_compared_only_at_early_shared_shingles(spark):
    pairs = spark.createDataFrame([(100, 100, 5, 5), (100, 100, 5, 19), (100, 82, 0, 0), (100, 82, 0, 3)], "na int, nb int, ata int, atb int")
    kept = similarity_join._early_enough(pairs, 80).collect()
    assert [(r["nb"], r["atb"]) for r in kept] == [(100, 5), (82, 0)]


def test_runs_of_long_words_come_first_among_uncounted_ones(spark):
    text = " ".join(["we", "go", "to", "it", "as", "is", "extraordinary", "circumstances", "in", "an", "of", "at", "on"])
    rows = similarity_join._prefixes(spark.createDataFrame([(1, text, "s")], DOCS), np.empty(0, np.uint64), 2, 80).collect()
    first = min(rows, key=lambda r: r["at"])
    assert np.uint64(first["shingle"] % 2**64) == similarity_join.shingles("extraordinary circumstances", 2)[0]


def test_benchmark_hits_equal_brute_force(spark, texts):
    items = [(1, " ".join(texts[0][1].split()[3:16])), (2, "Two, WORDS"), (3, None), (4, "!"), (None, texts[4][1])]
    windows = {}
    for item, text in items:
        words = (text or "").lower().replace(",", " ").replace("!", " ").split()
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    expected = {}
    for key, text, _ in texts:
        words, hit, named = (text or "").lower().split(), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named.update(str(x) for x in of if x is not None)
        expected[key] = (len(words), len(hit), sorted(named))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_block in (1000, 7):
        rows = decontamination.find_benchmark_passages(spark.createDataFrame(texts, DOCS), benchmark, windows_per_block=per_block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected


def test_mix_meets_targets_and_repeats_agree(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, [1.0, 2.0, 3.0])
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 5
        assert r["most"] <= 3
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(docs.repartition(5), [1.0, 2.0, 3.0]).collect(), key=str)
    assert mixing.mix_sources(docs.limit(0), [1.0]).count() == 0


def test_mix_passes_over_documents_that_do_not_fit(spark, monkeypatch):
    # Ten sources with one long and many short documents each, and an eleventh that takes the rest.
    rows = [(1000 * s + i, " ".join(["w"] * (2000 if i == 0 else 10)), f"s{s:02}") for s in range(10) for i in range(201)]
    rows += [(20_000 + i, " ".join(["w"] * 100), "t") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    for per_bucket in (5000, 40):
        monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", per_bucket)
        mixed = mixing.mix_sources(docs, [1.0] * 10 + [30.0])
        for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
            assert abs(r["taken"] - r["target"]) <= (50 if r["source"] == "t" else 5)


@pytest.mark.parametrize("text", ["<s>", "<\\s>", "<\\\\s>", "a [INST] b [/INST]</s>", "<|end|><\\|end|>", "\\", "", "<</s>"])
def test_escapes_are_undone(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(mark in chat.escape(text) for mark in chat.CONTROL_STRINGS)


def test_rules_and_links_judge_urls(spark):
    link = '<a href="http://bad.net/fr/1">x</a>'
    rows = [(1, "http://bad.net/fr/1", ""), (2, "http://near.org/", link), (3, "http://far.org/", "<a href='/x'>"), (4, "HTTP://WWW.Example.com/en/a?b", None), (5, "http://example.com/en/", ""), (6, None, None), (7, "no url", "")]
    judged = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert judged[1][2:] == ("net/fr/", "block")
    assert judged[2][2:] == (None, "block")
    assert judged[3] == ("far.org", "/", None, "allow")
    assert judged[4] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert judged[5][2:] == ("example.com/en/", "block")
    assert judged[6] == judged[7] == ("", "", None, "allow")


def test_distrust_travels_as_far_among_many_unrelated_hosts(spark):
    chain = [(1, "http://bad.net/fr/1", ""), *[(i, f"http://h{i}.org/", f'<a href="http://{"bad.net" if i == 2 else f"h{i - 1}.org"}/">x</a>') for i in (2, 3, 4, 5)]]
    for unrelated in (10, 5000):
        rows = chain + [(100 + i, f"http://u{i}.com/", "") for i in range(unrelated)]
        judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id < 100")
        assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block"}


def test_classifiers_and_language_model_hold_out(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    for scored, label in ((toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")):
        rows = scored(spark, sf001).where("held_out").join(labels, "doc_id")
        assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "né " * 5000)], "doc_id long, text string")
    scores = {r["doc_id"]: r for r in language_model.score_language(odd, docs).collect()}
    assert scores[1]["score"] == scores[2]["score"] and scores[1]["n_tokens"] == 1 and scores[3]["n_tokens"] == 5001


def test_equal_texts_have_equal_signatures(spark):
    rows = [(1, "the quick brown fox and the lazy dog"), (2, "the quick brown fox and the lazy dog"), (3, None), (4, "")]
    members, pairs = spot_signatures.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["kind"] for r in members.collect()} == {1: 1, 2: 1, 3: 3, 4: 3}
    assert pairs.count() == 0
