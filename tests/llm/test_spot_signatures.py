"""Spot signatures against plain Python, on made-up texts."""

import random

from pyspark.sql import functions as F

from fleetstar.llm.spot_signatures import ANCHORS, CHAIN_WORDS, signatures, similar_fingerprints


def _chains(text):
    found, chain = set(), []
    for word in [*(text or "").lower().split(), "the"]:
        if word in ANCHORS:
            found |= {" ".join(chain[:CHAIN_WORDS])} if chain else set()
            chain = []
        else:
            chain.append(word)
    return found


def _text(rng, words):
    return " ".join(rng.choice(["the", "of", "und"]) if rng.random() < 0.3 else f"w{rng.randint(0, 400)}" for _ in range(words))


def test_chains_follow_an_anchor_or_the_start(spark):
    rng = random.Random(3)
    texts = [None, "", "the of The", "menu home shop cart login help", "Wolves and the bears  of\nthe north are here", *[_text(rng, n) for n in (1, 5, 40, 3000)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rows.select("text", signatures(F.col("text")).alias("spots")).collect():
        chains = spark.createDataFrame([(c,) for c in _chains(row.text)], "chain string").select(F.hash("chain")).collect()
        assert row.spots == sorted({hashed for (hashed,) in chains})


def test_similar_pairs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = {}
    for i in range(0, 40, 2):
        words = _text(rng, rng.randint(30, 300)).split()
        texts[i] = " ".join(words)
        words[rng.randrange(len(words))] = "edited"
        texts[i + 1] = " ".join(words)
    texts |= {50: None, 51: "", 52: texts[0]}
    members, pairs = similar_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 0.8)
    kind = {r.doc_id: r.kind for r in members.collect()}
    assert kind[52] == kind[0] and kind[50] == kind[51] and set(kind) == set(texts)
    sets = {key: _chains(texts[key]) for key in set(kind.values())}
    near = {(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert near and {(min(r.a, r.b), max(r.a, r.b)) for r in pairs.collect()} == near
