"""Cleans a corpus for training, stage by stage.

Every stage reads all documents its predecessor kept, written as Parquet in
the shared folder that ``spark.checkpoint.dir`` names, so a lost executor
costs one stage's tasks at most.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from punctus.llm import stages
from punctus.llm.storage import shared_folder

STAGES = [
    ("text quality", stages.drop_low_quality),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("personal data", stages.mask_personal_data),
    ("byte-pair encoding", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
