"""The operators over whole tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigroll.llm import (
    decontaminate,
    embeddings,
    filter_audit,
    licences,
    mixing,
    pii,
    pitman_yor,
    resampling,
    secrets,
    simhash,
    token_files,
    toxicity,
)
from rigroll.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    sizes = mixing.document_sizes(_table(spark, root, "documents"))
    plan = mixing.mix_sources(sizes)
    same = F.col("s.id").eqNullSafe(F.col("p.id")) & F.col("s.source").eqNullSafe(F.col("p.source"))
    return sizes.alias("s").join(plan.alias("p").hint("merge"), same).select(
        F.col("s.id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "s.source", "copies",
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with counts by kind."""
    found = secrets.with_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    parts = F.col("secrets")
    return found.select(
        "doc_id",
        *[secrets.count_of(parts, k).alias(f"n_{k}") for k in secrets.BASE],
        F.sha2(secrets.as_text(secrets.base_parts(parts)), 256).alias("base_sha256"),
        secrets.as_text(parts).alias("spans"),
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many words of them."""
    docs = _table(spark, root, "documents").select("text", F.struct("doc_id").alias("row"))
    found = decontaminate.find_passages(docs, _table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        "spans",
    )


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected."""
    docs = _table(spark, root, "documents")
    model = toxicity.train(docs, _table(spark, root, "labels"))
    found = toxicity.with_severity(docs.select("text", F.struct("doc_id").alias("row")), model)
    return found.select("row.doc_id", "severity", (F.col("severity") >= toxicity.REJECT_FROM).alias("toxic"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings; the least of each group is kept."""
    found = embeddings.near_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is not learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return pitman_yor.score_documents(docs)


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with counts by kind."""
    docs = _table(spark, root, "documents").select("text", F.struct("doc_id").alias("row"))
    strict = F.col("strict")
    return pii.personal_data(docs).select(
        "row.doc_id", *[pii.count_of(strict, k).alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(pii.as_text(strict), 256).alias("base_sha256"), pii.as_text(F.col("spans")).alias("spans"),
    )


def licence_families(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document: families and places."""
    docs = _table(spark, root, "documents").select("text", F.struct("doc_id").alias("row"))
    return licences.licence_notices(docs).select(
        "row.doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), "notices",
    )


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of applying them."""
    return filter_audit.filter_interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))


def token_id_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files; returns what reading them back gives.

    ``tokenizer`` is a tokenizer's file; unless given, one of the folder in TOKENIZER_DIR.
    """
    path = Path(tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    folder = run_dir(spark, "token-ids")
    shards = token_files.write_ids(_table(spark, root, "documents"), folder, path.read_text(encoding="utf-8"))
    return token_files.digests(shards, folder)


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
