"""The corpus pipeline over a small made-up table: every stage's decision takes effect."""

from __future__ import annotations

import random

import corpus_pipeline


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic boolean").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_drop_cut_redact_and_mix(spark, scratch):
    rng = random.Random(5)
    clean = [words(rng, 60) for _ in range(400)]
    # Made-up words stand for toxic ones.
    toxic = [f"{words(rng, 30)} zzgrumble zzsnarl zzhiss {words(rng, 30)}" for _ in range(200)]
    passage = words(rng, 14)
    clean[1] = clean[0]
    clean[2] = f"{clean[2]} {passage} {words(rng, 40)}"
    clean[3] += " password = made0up0for0the0test"
    texts = [*clean, *toxic, None, ""]
    docs = [(i, t, "en", "ab"[i % 2], len(t or ""), "clash") for i, t in enumerate(texts)]
    labels = [(i, 400 <= i < 600) for i in range(600)]
    _write(spark, scratch, docs, labels, [("q1", passage), ("q2", None)])
    rows = corpus_pipeline.run(spark, scratch).collect()
    got = {r.doc_id: r for r in rows}
    assert not [i for i in got if 400 <= i < 600]
    assert 1 not in got
    sizes = {s: sum(len(r.text.split()) for r in rows if r.source == s) for s in "ab"}
    # Every source is in the mix; the heavier one's share is twice the other's.
    assert abs(sizes["b"] / sizes["a"] - 2) < 0.05
    all_text = " ".join(r.text for r in rows)
    assert passage not in all_text and "made0up0for0the0test" not in all_text
    assert set(rows[0].asDict()) >= {"doc_id", "text", "lang", "source", "n_chars", "row"}


def test_empty_tables_and_odd_rows(spark, scratch, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic boolean")
    tests = spark.createDataFrame([], "item_id string, text string")
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        tests.write.parquet(f"{scratch}/{name}/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    kept = corpus_pipeline.run(spark, f"{scratch}/odd")
    assert kept.columns == odd_docs.columns and kept.count() > 0
