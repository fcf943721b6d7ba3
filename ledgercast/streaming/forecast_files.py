"""Forecast files ingested as a stream, keeping the latest run's value per key.

The stream of forecast rows is aggregated per forecast key with ``max_by``
on ``scored_at``; Spark's state store holds one row per key, so a file
delivered twice or split into several batches changes nothing, and an
equal or older ``scored_at`` never replaces the stored value. Each batch of
updated keys is written to a changelog partition named by its batch id
(rewritten if the batch is replayed after a restart), and the checkpoint
records which input files were consumed: a restart neither skips nor
double-applies a file. The maintained table is the latest changelog row per
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.operators.forecasts import FORECAST_KEYS, with_forecast_keys
from ledgercast.sources import sinks


def _changelog(store: str) -> str:
    return f"{store}/changelog"


def start_forecast_stream(spark: SparkSession, source_dir: str, store: str, schema,
                          path_glob: str | None = None, max_files_per_batch: int | None = None,
                          available_now: bool = True):
    """Start the stream over the forecast files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    rows = with_forecast_keys(reader.parquet(source_dir))
    latest = (rows.groupBy(*FORECAST_KEYS)
              .agg(F.max_by(F.struct("country", "forecast"), "scored_at").alias("v"),
                   F.max("scored_at").alias("scored_at"))
              .select("v.country", *FORECAST_KEYS, "v.forecast", "scored_at"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(_changelog(store)))

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{store}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def maintained_forecasts(spark: SparkSession, store: str) -> DataFrame | None:
    """The maintained table: the newest value per forecast key in the changelog."""
    log = sinks.read_if_exists(spark, _changelog(store))
    if log is None:
        return None
    return (log.groupBy(*FORECAST_KEYS)
            .agg(F.max_by(F.struct("country", "forecast"), F.struct("scored_at", "batch_id"))
                 .alias("v"), F.max("scored_at").alias("scored_at"))
            .select("v.country", *FORECAST_KEYS, "v.forecast", "scored_at"))
