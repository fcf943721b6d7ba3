"""Spark session settings and shared storage locations.

Jobs that persist intermediate tables write them below the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: So many independent parts of a job run at once, so that one's short steps and last tasks leave no cores idle.
PARTS_AT_ONCE = 4

# Settings every job of the package relies on: UTC timestamps, adaptive
# execution with partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgercast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared storage folder: ``spark.checkpoint.dir`` when set, else
    the SQL warehouse folder where Spark keeps managed tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def store_path(spark: SparkSession, data_root: str, name: str) -> str:
    """A folder for the tables one job derives from one data folder.

    Keyed by a digest of the data folder's path, so reruns over the same
    tables find (and replace) what earlier runs wrote.
    """
    import hashlib

    digest = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/ledgercast-store/{digest}/{name}"


def cut_lineage(df):
    """Materialise a table that later steps read several times.

    With a checkpoint folder the table is checkpointed reliably (it survives
    lost executors without recomputing its inputs); without one it is
    persisted and recomputed from lineage if a block is lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def side_by_side(work: Callable, parts: Iterable) -> list:
    """The results of ``work`` for each part, in their order; the Spark jobs of several parts run at once."""
    with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
        return list(pool.map(work, parts))
