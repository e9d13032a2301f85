"""Tables that text jobs write between their steps.

They lie in the folder that ``spark.checkpoint.dir`` names, which the driver
and all executors share.  Only where that is unset, as in tests, the
session's own checkpoint folder or a temporary one is used.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for tables between steps."""
    context = spark.sparkContext
    named = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if named is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="punctus-"))
        named = context.getCheckpointDir()
    return named.rstrip("/")


_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run within remove their shuffle files when they end, not when Spark forgets their plans."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table and read again, so no later step or lost executor computes it anew."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/step-{uuid.uuid4().hex}"
    with short_lived_shuffles(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``written`` returned.  Nothing may read them, or what was derived from them, any more."""
    for table in tables:
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
