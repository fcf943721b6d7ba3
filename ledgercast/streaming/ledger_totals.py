"""Monthly component totals maintained from workbook rows arriving as a stream.

Raw sheet rows stream in, upload after upload; each row is joined to the
static upload listing (broadcast) for its path and upload time. Copies of a
row (same file_id and row_no) are dropped however late they arrive, so the
state holds the two numbers of every row seen. Each micro-batch is cleaned by the ledger rules and summed
per upload, customer, material and month into a contributions table,
written to a partition named by the batch id (rewritten when a batch is
replayed after a restart). The totals are the contributions of the current
upload of every path among the uploads seen so far, so a corrected
re-upload replaces the earlier upload's contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions import paths
from ledgercast.operators.joins import broadcast_within
from ledgercast.operators.ledger import clean_lines, detail_rows
from ledgercast.operators.uploads import current_uploads, has_data_sheet
from ledgercast.schema import COMPONENTS, SUM_TYPE
from ledgercast.sources import sinks

TOTAL_KEYS = ["scenario", "country", "date", "ship_to_party", "material"]


def start_ledger_stream(spark: SparkSession, source_dir: str, files: DataFrame, store: str,
                        schema, path_glob: str | None = None,
                        max_files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over raw sheet rows arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    meta = broadcast_within(files.where(has_data_sheet()).select(
        "file_id", "path", "uploaded_at",
        paths.path_country(F.col("path")).alias("country"),
        paths.path_scenario(F.col("path")).alias("scenario"),
        paths.path_file_name(F.col("path")).alias("file_name")), files)
    rows = (reader.parquet(source_dir).join(meta, "file_id")
            .dropDuplicates(["file_id", "row_no"]))

    def contribute(batch: DataFrame, batch_id: int) -> None:
        clean = clean_lines(detail_rows(batch), extra=["path", "uploaded_at"])
        contrib = (clean.groupBy("path", "file_id", "uploaded_at", *TOTAL_KEYS)
                   .agg(*[F.sum(c).cast(SUM_TYPE).alias(c) for c in COMPONENTS]))
        (contrib.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{store}/contributions"))
        (batch.agg(F.max("uploaded_at").alias("high_water")).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{store}/progress"))

    writer = (rows.writeStream.foreachBatch(contribute)
              .option("checkpointLocation", f"{store}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def maintained_totals(spark: SparkSession, store: str, files: DataFrame) -> DataFrame | None:
    """Totals per scenario, country, month, customer and material from the uploads seen."""
    contrib = sinks.read_if_exists(spark, f"{store}/contributions")
    progress = sinks.read_if_exists(spark, f"{store}/progress")
    if contrib is None or progress is None:
        return None
    high = progress.agg(F.max("high_water")).first()[0]
    seen = files.where(F.col("uploaded_at") <= F.lit(high))
    current = broadcast_within(current_uploads(seen).select("file_id"), files)
    return (contrib.join(current, "file_id").groupBy(*TOTAL_KEYS)
            .agg(*[F.sum(c).cast(SUM_TYPE).alias(c) for c in COMPONENTS]))
