"""Tables between steps."""

import os

from pyspark.sql import functions as F

from punctus.llm.storage import discard, written


def test_written_tables_keep_rows_until_discarded(spark):
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    first, second = written(counts), written(counts)
    assert sorted(first.collect()) == sorted(counts.collect())
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    discard(first)
    assert not os.path.exists(folder)
    assert second.count() == 7


def test_session_setting_is_restored(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    written(spark.range(3))
    assert spark.conf.get(name) == before
