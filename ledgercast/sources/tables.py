"""Readers for the stored P&L tables.

Every table is one Parquet dataset below a root folder. Schemas come from the
Parquet footers (never inferred from text), and Spark prunes columns and pushes
filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "report_files",
    "report_lines",
    "forecast_points",
    "model_registry",
    "load_log",
    "kept_levels",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(root, name))


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str | None, str]:
    """Where a stream finds a table's files: folder, file name filter, and a digest of the files.

    The digest covers names, sizes and modification times, so it changes when
    the table is rewritten or extended.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files, found = system.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]
    if system.getFileStatus(path).isDirectory():
        return table_path(root, name), None, digest
    return root, f"{name}.parquet", digest


class Tables:
    """Lazy handle on the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
