"""Streaming jobs over the stored tables, run until the available input is consumed.

The stream reads the table's files, be it one file or a folder of many; its
checkpoint and maintained tables live in a shared store that belongs to these
files. A rerun over the same files resumes from the checkpoint; a table that
has been rewritten or extended is streamed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans.forecast_jobs import CLEAN_FORECASTS_SQL
from ledgercast.plans.ledger_sql import with_ledger
from ledgercast.schema import COMPONENTS
from ledgercast.session import store_path
from ledgercast.sources.tables import Tables, table_files, table_path
from ledgercast.streaming import forecast_files, ledger_totals


def stream_forecast_files(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows streamed in and upserted per key, the newest scored_at winning."""
    source, glob, state = table_files(spark, root, "forecast_points")
    store = store_path(spark, root, f"stream_forecast_files-{state}")
    schema = spark.read.parquet(table_path(root, "forecast_points")).schema
    q = forecast_files.start_forecast_stream(spark, source, store, schema, path_glob=glob)
    q.awaitTermination()
    return forecast_files.maintained_forecasts(spark, store)


def stream_ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly component totals per series maintained from streamed workbook rows."""
    source, glob, state = table_files(spark, root, "report_lines")
    store = store_path(spark, root, f"stream_ledger_totals-{state}")
    files = Tables(spark, root).report_files
    schema = spark.read.parquet(table_path(root, "report_lines")).schema
    q = ledger_totals.start_ledger_stream(spark, source, files, store, schema, path_glob=glob)
    q.awaitTermination()
    return ledger_totals.maintained_totals(spark, store, files)


STREAM_FORECAST_FILES_SQL = CLEAN_FORECASTS_SQL

STREAM_LEDGER_TOTALS_SQL = with_ledger(
    "SELECT scenario, country, date, ship_to_party, material, "
    + ", ".join(f"CAST(sum({c}) AS DECIMAL(38,4)) AS {c}" for c in COMPONENTS)
    + " FROM clean_ledger GROUP BY ALL")
