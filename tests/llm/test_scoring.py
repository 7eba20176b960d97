"""Toxicity and quality scores against plain versions, and operators on columns with clashing names."""

import os
import subprocess
import sys
import textwrap

import numpy as np
import pytest

from fleetstar.llm import decontamination, mixing, quality, toxicity, urls

# Made-up words stand for toxic ones.
WEIGHTS = {"grob": 2.0, "grobb": 3.0, "zunk": 1.5}
EXCEPTIONS = frozenset({"grobnitz", "zunk tree"})


def plain_density(words):
    """Every entry at every word; an entry counts unless an exception phrase covers its start."""
    text, total, at = f" {' '.join(words)} ", 0.0, 0
    covered = set()
    for phrase in EXCEPTIONS:
        for start in range(len(text)):
            if text.startswith(f" {phrase} ", start):
                covered.update(range(start, start + len(phrase) + 1))
    for word in words:
        fitting = [entry for entry in WEIGHTS if word.startswith(entry)]
        if fitting and at not in covered:
            total += WEIGHTS[max(fitting, key=len)]
        at += len(word) + 1
    return total / len(words) ** 0.5 if words else 0.0


@pytest.mark.parametrize("text", ["", "grob", "Gr0b! fine grobbing", "grobnitz grob", "zunk tree zunk trees zunk", "zunk tree grobnitz zunk tree", "g r o b day"])
def test_density_equals_plain_version(text):
    words = toxicity.fold(text)
    assert toxicity.density(words, toxicity.build_matcher(WEIGHTS, EXCEPTIONS)) == pytest.approx(plain_density(words))


def test_many_exceptions_in_one_text_take_one_pass():
    words = ["grobnitz"] * 400_000 + ["grob"]
    assert toxicity.density(words, toxicity.build_matcher(WEIGHTS, EXCEPTIONS)) == pytest.approx(2.0 / 400_001**0.5)
    assert toxicity.density(["word"], toxicity.build_matcher({}, frozenset())) == 0.0


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    x, weights, factors = rng.random((4, 9)), rng.normal(size=9), rng.normal(size=(9, 3))
    pairs = [sum(row[i] * row[j] * factors[i] @ factors[j] for i in range(9) for j in range(i)) for row in x]
    expected = 1 / (1 + np.exp(-(0.5 + x @ weights + np.array(pairs))))
    assert np.allclose(quality.probability(x, 0.5, weights, factors), expected)


def test_clashing_columns_survive(spark):
    names = ["n_words", "n_hit", "items", "contaminated", "copies", "id", "row", "quality_score", "toxicity", "rule", "verdict", "host"]
    own = tuple(f"own {name}" for name in names)
    rows = [(1, "one two three four", "a", *own), (2, None, None, *own), (2, None, None, *own), (3, "a leaked passage of text", "a", *own)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{name} string' for name in names)}")
    benchmark = spark.createDataFrame([("b", "leaked passage")], "item_id string, text string")

    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(map(tuple, clean.collect()), key=str) == rows[:3]
    found = decontamination.find_benchmark_passages(docs, benchmark)
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == {1: 0, 2: 0, 3: 2} and found.columns.count("items") == 1

    mixed = mixing.repeat_documents(docs, [1.0])
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)

    width = quality.WORD_FEATURES + 11
    everything_good = quality.FactorisationMachine(9.0, np.zeros(width), np.zeros((width, 1)))
    good = quality.keep_good_documents(docs, everything_good)
    assert good.columns == docs.columns and sorted(map(tuple, good.collect()), key=str) == rows
    scored = toxicity.score_toxicity(docs, toxicity.Lexicon(WEIGHTS, EXCEPTIONS))
    assert scored.columns == docs.columns and all(0 <= r["toxicity"] <= 1 for r in scored.collect())

    pages = docs.selectExpr("doc_id page_id", "'http://a.net/es/x' url", "text html", "rule", "verdict", "host")
    judged = urls.judge_urls(pages)
    assert sorted(judged.columns) == sorted([*pages.columns, "path"]) and {r["verdict"] for r in judged.collect()} == {"block"}


def test_workers_need_no_copy_of_the_package(tmp_path):
    """Runs in a folder from which Python workers can't import the package, though the driver can."""
    script = tmp_path / "score.py"
    script.write_text(textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {os.path.dirname(os.path.dirname(quality.__file__.rsplit(os.sep, 1)[0]))!r})
        import numpy as np
        from pyspark.sql import SparkSession
        from fleetstar.llm import quality, toxicity
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        docs = spark.createDataFrame([(1, "grob"), (2, None)], "doc_id long, text string")
        width = quality.WORD_FEATURES + 11
        machine = quality.FactorisationMachine(0.0, np.zeros(width), np.zeros((width, 1)))
        scored = toxicity.score_toxicity(quality.score_quality(docs, machine), toxicity.Lexicon({{"grob": 2.0}}, frozenset()))
        print("scored", scored.where("quality_score = 0.5 and toxicity > 0").count())
    """))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "scored 2" in done.stdout, done.stderr[-2000:]
