"""The corpus pipeline on made-up documents with one case for every stage."""

import random

import corpus_pipeline


def _text(rng, words=120):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(words))


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    good = {i: _text(rng) for i in range(60)}
    shared = _text(rng, 60)
    good[10], good[11] = f"{good[10]} {shared}", f"{shared} {good[11]}"
    leaked = " ".join(good[20].split()[30:50])
    bad = {100 + i: "BUY!!! $$$ " * 60 + str(i) for i in range(40)}
    copies = {200: good[5], 201: good[5] + " more"}
    rows = [(i, text, "b" if i % 2 else "a", "kept") for i, text in {**good, **bad, **copies}.items()]
    rows += [(300, None, None, "kept"), (301, "", "a", "kept")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, copies string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100 or i >= 200)) for i, *_ in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("x", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not kept["quality"].keys() & bad.keys() and good.keys() <= kept["quality"].keys()
    assert good.keys() <= kept["near duplicates"].keys() and not kept["near duplicates"].keys() & copies.keys()
    assert all(shared not in kept["repeated strings"][i] for i in (10, 11)) and kept["repeated strings"][1] == good[1]
    assert kept["repeated strings"].keys() - kept["benchmark text"].keys() == {20}
    assert kept["source mix"].keys() <= kept["benchmark text"].keys() and len(kept["source mix"]) > 30


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string, source string", "labels": "doc_id long, quality int", "benchmark": "item_id string, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
