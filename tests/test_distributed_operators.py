"""Skew-safe interval, order-statistic, sketch and graph operators against brute force.

The inputs are random and include one hot key holding a large share of the rows.
"""

import datetime as dt
import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from fleetstar.llm.mixing import mix_sources
from fleetstar.operators.graph import components_by_shared_keys, connected_components
from fleetstar.operators.intervals import busy_periods, gaps_between, kth_smallest, overlapping_pairs
from fleetstar.operators.sketches import heavy_hitters
from fleetstar.session import state_root

BASE = dt.datetime(2025, 1, 1)


def _intervals(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 12)
        start = BASE + dt.timedelta(hours=rnd.randint(0, 24 * 90))
        if rnd.random() < 0.1 and rows:
            start = rows[-1][3]  # touching the previous interval's end
        end = start + dt.timedelta(hours=rnd.randint(1, 24 * 12))
        rows.append((key, i, start, end))
    return rows


def test_overlapping_pairs_match_brute_force(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "k bigint, item bigint, s timestamp_ntz, e timestamp_ntz")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "k", "item", "s", "e").collect())
    want = sorted(
        (a[0], min(a[1], b[1]), max(a[1], b[1]), max(a[2], b[2]), min(a[3], b[3]))
        for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]
    )
    assert got == want


def test_busy_periods_and_gaps_match_brute_force(spark):
    rows = _intervals(seed=11)
    df = spark.createDataFrame(rows, "k bigint, item bigint, s timestamp_ntz, e timestamp_ntz")
    got = sorted(tuple(r) for r in gaps_between(busy_periods(df, "k", "item", "s", "e"), "k").collect())
    want = []
    for key in {r[0] for r in rows}:
        merged = []
        for _, _, s, e in sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1])):
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        want += [(key, a[1], b[0]) for a, b in zip(merged, merged[1:])]
    assert got == sorted(want)


def test_kth_smallest_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("aab"), rnd.randint(0, 20000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    ranks = spark.createDataFrame([("a", 1), ("b", 700)], "g string, k bigint")
    got = {r.g: r.kth for r in kth_smallest(df, "g", "v", ranks).collect()}
    assert got == {"a": sorted(v for g, v in rows if g == "a")[0], "b": sorted(v for g, v in rows if g == "b")[699]}


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    items = ["HOT"] * 3000 + [f"w{rnd.randint(0, 50)}" for _ in range(2000)] + [f"c{i}" for i in range(5000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "plate string").repartition(7)
    k = 40
    est = {r.plate: r.est for r in heavy_hitters(df, "plate", k).collect() if r.plate is not None}
    true = Counter(items)
    n = len(items)
    for item, c in true.items():
        assert est.get(item, 0) <= c
        assert c - est.get(item, 0) <= n / (k + 1)


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    links = [(i, f"k{rnd.randint(0, 60)}") for i in range(200)] + [(i, "shared") for i in range(0, 200, 17)]
    links += [(500, None)]
    df = spark.createDataFrame(links, "node bigint, key string")
    got = {r.node: r.component for r in components_by_shared_keys(df, "node", "key").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for node, key in links:
        find(node)
        if key is not None:
            if key in by_key:
                a, b = find(node), find(by_key[key])
                parent[max(a, b)] = min(a, b)
            else:
                by_key[key] = node
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = {node: min(ms) for ms in members.values() for node in ms}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS n", "explode(array(id, id + 1)) AS k")
    assert components_by_shared_keys(links, "n", "k").where("component = 0").count() == 300


def test_small_results_need_few_files(spark, tmp_path):
    """Links, labels and sums of a few rows are not written as one file for every shuffle partition."""
    changed = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    folder = Path(state_root(spark).removeprefix("file:"))
    files = set(folder.rglob("part-*"))
    docs = spark.createDataFrame([(i, f"a b c d e f g h {i // 2}", "xy"[i % 2]) for i in range(30)], "doc_id long, text string, source string")
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        mixed = mix_sources(docs, [1.0, 2.0])
        assert mixed.count() == 30
        assert len(set(folder.rglob("part-*")) - files) < 80
        linked = connected_components(docs.select("doc_id", (F.col("doc_id") - 1).alias("other")).where("doc_id > 0"), "doc_id", "other")
        assert {r["component"] for r in linked.collect()} == {0} and linked.count() == 30
        assert len(set(folder.rglob("part-*")) - files) < 110
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
