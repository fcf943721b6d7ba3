"""Jobs that start from P&L workbooks, in a folder or as a table of bytes, instead of the stored tables.

The folder holds ``COUNTRY/SCENARIO/<file>.xlsm`` workbooks. They are listed
and decoded once (materialised, so the listing and the rows come from the
same read), turned into the upload listing and raw sheet rows, and then go
through the same ledger jobs as the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.periods import parse_fiscal_period
from ledgercast.operators import ledger as led
from ledgercast.operators.uploads import with_path_parts
from ledgercast.plans import ingest
from ledgercast.schema import COMPONENTS, SUM_TYPE
from ledgercast.session import cut_lineage, store_path
from ledgercast.sources import workbooks as wb
from ledgercast.sources.tables import read_table


def workbook_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(uploads, raw sheet rows, unreadable files) of every workbook below ``folder``."""
    decoded = cut_lineage(wb.read_workbooks(spark, folder))
    uploads = cut_lineage(wb.uploads_from_workbooks(decoded, wb.list_files(spark, folder), folder))
    lines = wb.lines_from_workbooks(decoded, uploads, folder)
    errors = decoded.where("kind = 'error'").select("path", "cells")
    return uploads, lines, errors


def clean_workbook_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ledger of the workbooks below ``folder``."""
    uploads, lines, _ = workbook_tables(spark, folder)
    return led.clean_ledger(uploads, lines)


def load_workbook_folder(spark: SparkSession, folder: str, out_root: str,
                         country: str | None = None, scenario: str | None = None) -> DataFrame:
    """Load the workbooks below ``folder`` into one ledger table per scenario.

    Reloading replaces each report's rows; one load-log attempt per workbook
    is appended below ``out_root``.
    """
    uploads, lines, _ = workbook_tables(spark, folder)
    return ingest.load_ledger_into(uploads, lines, out_root, country, scenario,
                                   log_path=f"{out_root}/load_log")


def stage_workbook_folder(spark: SparkSession, folder: str, out: str, country: str = "US") -> int:
    """Stage the raw detail rows of a country's workbooks as Parquet per source file."""
    uploads, lines, _ = workbook_tables(spark, folder)
    staged = led.staged_rows(uploads, lines, country).drop("country")
    return ingest.write_staged(staged, out, country)


# Workbooks that arrive as a table of bytes -------------------------------------------------------

def workbook_decode(spark: SparkSession, root: str) -> DataFrame:
    """The `Data` rows of all newly arrived workbooks; those that give none are recorded with the reason."""
    decoded = cut_lineage(wb.decode_files(read_table(spark, root, "report_workbooks")))
    silent = decoded.select("path").distinct().join(decoded.where("kind = 'row'").select("path"), "path", "left_anti")
    reasons = silent.join(wb.workbook_problems(decoded), "path", "left").select(
        "path", F.coalesce("status", F.lit("no_rows")).alias("reason"), "error")
    reasons.write.mode("overwrite").parquet(store_path(spark, root, "workbooks_without_rows"))
    return wb.sheet_lines(decoded)


def import_files(files: DataFrame, out: str) -> DataFrame:
    """Load workbooks given as (path, content) into the ledger tables below ``out``; one row per path.

    A workbook loads whole or not at all: a failed one is reported and leaves what an
    earlier import has stored. Clean rows go to one table per scenario, rows whose
    period doesn't parse to ``quarantine``, and each outcome to ``import_log``. A
    path's rows replace those it had before, so importing again changes nothing.
    """
    spark = files.sparkSession
    decoded = cut_lineage(wb.decode_files(files))
    uploads = with_path_parts(decoded.select("path").distinct()).withColumn("file_id", F.xxhash64("path"))
    rows = led.detail_rows(wb.sheet_lines(decoded)).join(uploads, "path")
    ledger = cut_lineage(led.clean_lines(rows, extra=["path"]))
    rejected = cut_lineage(rows.where(parse_fiscal_period(F.col("fiscal_year_period")).isNull())
                           .select("path", "country", "scenario", "file_name", "row_no", "fiscal_year_period"))
    loaded = ledger.groupBy("path").agg(F.count("*").alias("n_rows"), *[F.sum(c).cast(SUM_TYPE).alias(c) for c in COMPONENTS])
    problems = wb.workbook_problems(decoded).select("path", "status")
    zero = F.lit(0).cast(SUM_TYPE)
    result = cut_lineage(
        uploads.join(problems, "path", "left").join(loaded, "path", "left")
        .join(rejected.groupBy("path").agg(F.count("*").alias("n_rejected")), "path", "left")
        .select("path", "country", "scenario", ingest.table_name_of(F.col("scenario")).alias("table_name"),
                F.coalesce("status", F.lit("loaded")).alias("status"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"), *[F.coalesce(c, zero).alias(c) for c in COMPONENTS]))
    ingest.write_ledger(ledger.drop("path"), out)
    ingest.replace_reports(rejected, rejected.select(*ingest.REPORT_KEYS).distinct(), f"{out}/quarantine")
    result.withColumn("imported_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/import_log")
    return result


def read_imported(spark: SparkSession, out: str) -> DataFrame:
    """The ledger rows of every path as its last successful import has left them."""
    log = spark.read.parquet(f"{out}/import_log").where("status = 'loaded'")
    last = log.groupBy("path").agg(F.max_by("n_rows", "imported_at").alias("n_rows")).where("n_rows > 0")
    return ingest.stored_rows(spark, out).join(last.select(F.xxhash64("path").alias("file_id")), "file_id", "left_semi")


def import_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Import the newly arrived workbooks into the shared store; one row per workbook with what was loaded or why not."""
    return import_files(read_table(spark, root, "report_workbooks"), store_path(spark, root, "imported"))
