"""Whitened vectors against plain numpy, on made-up vectors with copies and odd rows."""

import numpy as np
import pytest

from fleetstar.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, component int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * [5, 4, 3, 2, 1, 1]).astype(np.float32).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)] + [(7, rows[8][1])]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    return rows, [(5000 + i, vector) for i, vector in enumerate(odd)]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_numpy(spark, vectors, weigh_copies):
    rows, odd = vectors
    table = spark.createDataFrame([(*r, 9) for r in rows + odd], VECTORS).repartition(5)
    x = np.floor(np.array([v for _, v in rows], np.float64) * 256).astype(np.int64)
    distinct, copies = np.unique(x, axis=0, return_counts=True)
    fit = np.repeat(distinct, copies, axis=0) if weigh_copies else distinct
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = {}
    for (key, _), own in zip(rows, x, strict=True):
        for k in range(4):
            white = abs((own - sums / n) @ axes[:, k]) / np.sqrt(values[k])
            expected.setdefault((key, k + 1), []).append((int(((n * own - sums) ** 2).sum()), round(white, 9), round(values[k] / values.sum(), 9)))
    found = {}
    for r in whiten(table, weigh_copies=weigh_copies).collect():
        assert r["n"] == n and r["identity_error"] < 1e-9
        found.setdefault((r["vec_id"], r["component"]), []).append((int(r["deviation"]), round(abs(r["whitened"]), 9), round(r["explained"], 9)))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        assert whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [2.0**40 * i, float(i % 3)], 0) for i in range(10)]
    x = [[int(c * 256) for c in v] for _, v, _ in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {i: sum((10 * c - s) ** 2 for c, s in zip(own, sums, strict=True)) for i, own in enumerate(x)}
