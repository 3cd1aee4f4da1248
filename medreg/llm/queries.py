"""The operators applied to the stored tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medreg.llm import (
    decontaminate,
    divergence,
    fill_middle,
    language,
    licenses,
    line_dedup,
    packing,
    quality,
    secrets,
    simhash,
    toxicity,
    window_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_window_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word windows that an earlier document holds."""
    out = window_dedup.remove_repeated_windows(_table(spark, folder, "documents"), 50)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; a source counts as an owner, a document as a repository."""
    kinds = F.array(*map(F.lit, secrets.KINDS))
    base = F.filter("secrets", lambda s: s.kind < 3)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s.kind], s.start, s.end)), ",")

    return secrets.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *[F.expr(f"cast(size(filter(secrets, s -> s.kind = {k})) as long) as n_{kind}")
                    for k, kind in enumerate(secrets.KINDS[:3])],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return language.predict_languages(_table(spark, folder, "documents"), vocabulary)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality.quality_verdicts(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    out = simhash.near_duplicates(_table(spark, folder, "documents"), 4, 4)
    return out.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4,096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary)


def line_run_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier document holds."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named = F.transform("phrases", lambda p: p.label)
    places = F.transform("phrases", lambda p: p["at"].cast("long"))
    return licenses.find_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, F.transform("notices", lambda n: n.label))).alias("labels"), "score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and in which words."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text restored from it."""
    texts = fill_middle.restore(fill_middle.fill_in_middle(_table(spark, folder, "documents")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))
