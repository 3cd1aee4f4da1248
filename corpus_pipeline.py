"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of ``documents``. Between stages the rows are written as
Parquet and read again, so that a stage never repeats the work before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medreg.llm import decontaminate, line_dedup, packing, quality, simhash
from medreg.llm.frames import packed


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without runs of lines that an earlier document holds. Documents with fewer words
    left than the quality rules ask for go: they are the rests of copies."""
    left = line_dedup.remove_repeated_lines(docs).filter(F.regexp_count("text", F.lit(r"\S+")) >= quality.MIN_WORDS)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Documents
    without an id come last. Repeated rows are a group too, so one of them stays."""
    rows = packed(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    groups = simhash.near_duplicates(rows.select("key", "row.text"), 4, 4, id_col="key")
    ids = rows.select("key", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key").alias("place"))
    kept = (groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(ids, "key")
            .groupBy("component_id").agg(F.min("place").alias("place")).select("place.key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; their results lie in a new folder of ``spark.checkpoint.dir``."""
    place = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
