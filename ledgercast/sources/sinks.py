"""Writers for staged rows, ledger tables, CSV exports and append-only tables.

Replacing rather than appending is done with Spark's dynamic partition
overwrite: a write replaces exactly the partitions present in its rows, so
reloading a report rewrites that report's partition and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per output file when appending to a published table.
PUBLISH_BATCH_ROWS = 10_000


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       fmt: str = "parquet") -> None:
    """Write ``df`` so that each partition it holds is replaced, others kept.

    Rows are dealt to tasks by partition and size: a small partition is one file,
    a large one is split, whatever number of tasks the rows come from.
    """
    overwrite_partitions(df.hint("rebalance", *partition_by), path, partition_by, fmt)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace each partition that ``df`` holds, with rows dealt to tasks as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def replace_rows(df: DataFrame, replaced: DataFrame, path: str, partition_by: list[str], keys: list[str]) -> None:
    """Write ``df`` in place of the stored rows whose keys are in ``replaced``; partitions without such keys stay untouched.

    ``replaced`` holds the keys and their partitions. The other rows of these
    partitions are written again; their old files go only when the new ones are complete.
    """
    stored = read_if_exists(df.sparkSession, path)
    if stored is not None:
        touched = stored.join(replaced.select(*partition_by).distinct(), partition_by, "left_semi")
        df = df.unionByName(touched.join(replaced.select(*keys), keys, "left_anti"))
    replace_partitions(df, path, partition_by)


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """One CSV file with a header and no index column; a rerun replaces it.

    Used for exports whose consumers need exactly one file (one country and
    scenario folder, or one component); the rows are range-sorted in parallel
    and only the final file write is a single task.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_csv_per_value(df: DataFrame, path: str, column: str) -> None:
    """One CSV folder per value of ``column``, each written by one task, replaced on rerun."""
    (df.repartition(column).write.mode("overwrite").option("header", True)
     .partitionBy(column).csv(path))


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Read a table folder, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) \
                or "does not exist" in str(exc):
            return None
        raise


def append_new_rows(df: DataFrame, path: str, keys: list[str],
                    rows_per_file: int = PUBLISH_BATCH_ROWS) -> int:
    """Append the rows whose key is not yet in the table at ``path``; returns rows added.

    Publishing the same rows again adds nothing. Files hold at most
    ``rows_per_file`` rows, the batch size of the published table.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    new = df if existing is None else df.join(existing.select(*keys), keys, "left_anti")
    new = new.persist()
    n = new.count()
    if n:
        (new.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path))
    new.unpersist()
    return n


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_rows: int = PUBLISH_BATCH_ROWS) -> None:
    """Append to a SQL table over JDBC in batches of ``batch_rows`` rows."""
    (df.write.mode("append").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))
