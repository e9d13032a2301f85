"""The text operators applied to the tables of one folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.llm import (bpe, decontamination, filter_audit, huffman, jaccard, merkle, neighbours, passages, pii, quality,
                         ranked_merges, secrets, toxicity)
from punctus.llm.storage import shared_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, IP addresses, payment cards, phone and bank account numbers in every document."""
    return pii.personal_data_report(_table(spark, tables_dir, "documents"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and random-looking strings in every document."""
    docs = _table(spark, tables_dir, "documents")
    return secrets.secrets_report(docs, secrets.train_string_models(secrets.labelled_strings(docs)))


def tokenizer_path() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_pair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.encoding_report(_table(spark, tables_dir, "documents"), tokenizer_path())


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document written in compressed files, as read back from them."""
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    return huffman.token_files_report(_table(spark, tables_dir, "documents"), folder, tokenizer_path())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85% alike."""
    return jaccard.near_duplicate_groups(_table(spark, tables_dir, "documents"), k=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occur earlier in the corpus."""
    return passages.repeated_passages_report(_table(spark, tables_dir, "documents"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether its language accepts it."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    return (quality.judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), trusted)
            .select("doc_id", "lang", F.pow(F.lit(2.0), "bits").alias("perplexity"),
                    F.pow(F.lit(2.0), "most").alias("most"), "accepted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").where("toxic is not null")
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontamination.find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree of the dataset, and whether its proof finds changed texts."""
    return merkle.merkle_manifest(_table(spark, tables_dir, "documents"))


def ranked_merge_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document by ranked merges for many languages, and the way back, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return ranked_merges.encoding_report(_table(spark, tables_dir, "documents"), path)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common text filters remove in every order, and each one's fair share."""
    judged = filter_audit.failed_filters(_table(spark, tables_dir, "documents"))
    return filter_audit.audit_filters(filter_audit.with_labels(judged, _table(spark, tables_dir, "labels")))
