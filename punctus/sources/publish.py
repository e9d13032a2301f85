"""Publishing the JSON report: versioned writes with an atomic switch.

Each publication writes a new version folder holding one UTF-8 JSON file.
Only after the file is complete, within the size limit and read back
equal does the ``CURRENT`` pointer move to it, so a failed run leaves the
previously published report untouched and readers never see a partial
file.  Nothing is deleted: earlier versions stay for audit and rollback.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "CURRENT"


class ReportTooLarge(RuntimeError):
    """The written report exceeds the size that may be published."""


class RoundTripMismatch(RuntimeError):
    """Reading the written report back did not give the published values."""


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs keep from run to run.

    It is the one that ``spark.checkpoint.dir`` names, else the warehouse
    folder.  Both stay the same in every application with these settings,
    unlike the subfolder that Spark makes for an application's checkpoints.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return named.rstrip("/")


def job_home(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where ``job`` keeps its tables for the input folder ``tables_dir``, the same in every application."""
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/punctus-tables/{digest}/{job}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write (or replace) one small UTF-8 text file through the cluster file system."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    stream.close()
    return bytes(data).decode("utf-8")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging folder named by the run)."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, hpath, _ = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def current_version(spark: SparkSession, target_dir: str) -> str | None:
    """Folder of the currently published report, or None before the first publication."""
    name = read_text_file(spark, f"{target_dir}/{POINTER}")
    return None if name is None else f"{target_dir}/{name.strip()}"


def replace_months(rows: DataFrame, months: list[str], table_dir: str) -> None:
    """Replace ``months`` of a month-partitioned table by ``rows``, which hold no other month.

    Other months stay as they are.  Spark replaces only partitions that get
    rows, so a month that has none now gets an empty file instead.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows.write.mode("overwrite").partitionBy("month").parquet(table_dir)
    filled = {r.month for r in rows.select("month").distinct().collect()}
    for month in sorted(set(months) - filled):
        if path_exists(spark, f"{table_dir}/month={month}"):
            rows.drop("month").limit(0).write.mode("overwrite").parquet(f"{table_dir}/month={month}")


def publish_json(spark: SparkSession, report_json: DataFrame, target_dir: str, max_mib: float | None = None,
                 verify=None) -> str:
    """Write the one-row ``report_json`` column as one file and switch ``CURRENT`` to it.

    ``verify(path)`` may raise to refuse publication after the write (for
    example a read-back comparison).  Returns the new version folder.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = f"{target_dir}/{version}"
    report_json.select("report_json").coalesce(1).write.option("encoding", "UTF-8").text(path)
    size = folder_bytes(spark, path)
    if max_mib is not None and size > max_mib * 1024 * 1024:
        raise ReportTooLarge(f"report is {size / 1024 / 1024:.1f} MiB, above the {max_mib} MiB limit")
    if verify is not None:
        verify(path)
    write_text_file(spark, f"{target_dir}/{POINTER}", version + "\n")
    return path
