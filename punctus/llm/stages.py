"""Stages of a cleaning pipeline: each takes and returns a table like ``documents``, the last one token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.llm import bpe, decontamination, jaccard, pii, quality
from punctus.llm.queries import tokenizer_path
from punctus.llm.storage import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is usual for their language."""
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    return quality.judge_quality(docs, trusted).where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones."""
    groups = jaccard.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = written(decontamination.find_benchmark_items(docs, benchmark).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, four little-endian bytes each."""
    encoded = bpe.encode(docs, tokenizer_path())
    return encoded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")
