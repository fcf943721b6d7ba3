"""Streaming jobs: arrivals split per file and batch, a file delivered twice and a
restart from the checkpoint end at the batch result."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq

from ledgercast.plans import stream_jobs
from ledgercast.sources.tables import Tables, table_path
from ledgercast.streaming import forecast_files, ledger_totals
from tests.conftest import assert_same_rows, duck


def _deliver(folder: str, tables, start: int) -> int:
    """Write arrival files one by one with increasing modification times."""
    for i, t in enumerate(tables, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(t, path)
        stamp = time.time() - 10_000 + i
        os.utime(path, (stamp, stamp))
    return start + len(tables)


def _run_forecast_stream(spark, inbox, store, schema):
    q = forecast_files.start_forecast_stream(spark, inbox, store, schema, max_files_per_batch=2)
    q.awaitTermination()


def test_forecast_stream_with_repeats_and_restart(spark, odd):
    points = pq.read_table(table_path(odd, "forecast_points")).to_pandas()
    points = points.sort_values(["scored_at", "run_file"])
    inbox, store = tempfile.mkdtemp(prefix="fc-inbox-"), tempfile.mkdtemp(prefix="fc-store-")
    import pyarrow as pa

    tables = []
    for _, g in points.groupby("run_file", sort=False):
        half = len(g) // 2
        tables += [pa.Table.from_pandas(g.iloc[:half], preserve_index=False),
                   pa.Table.from_pandas(g.iloc[half:], preserve_index=False)]
    tables.append(tables[0])
    schema = spark.read.parquet(table_path(odd, "forecast_points")).schema
    n = _deliver(inbox, tables[: len(tables) // 2], 0)
    _run_forecast_stream(spark, inbox, store, schema)
    _deliver(inbox, tables[len(tables) // 2:], n)
    _run_forecast_stream(spark, inbox, store, schema)
    result = forecast_files.maintained_forecasts(spark, store)
    assert_same_rows(result, duck(odd), stream_jobs.STREAM_FORECAST_FILES_SQL,
                     ["source", "origin_date", "ship_to_party", "material", "model_type",
                      "feature_forecasted", "window_prediction"])


def test_ledger_stream_in_upload_order_with_restart(spark, odd):
    import pyarrow as pa

    lines = pq.read_table(table_path(odd, "report_lines")).to_pandas()
    files = pq.read_table(table_path(odd, "report_files")).to_pandas()[["file_id", "uploaded_at"]]
    lines = lines.merge(files, on="file_id", how="left").sort_values(["uploaded_at", "file_id", "row_no"])
    tables = []
    for _, g in lines.groupby("file_id", sort=False):
        g = g.drop(columns=["uploaded_at"])
        half = max(1, len(g) // 2)
        tables += [pa.Table.from_pandas(g.iloc[:half], preserve_index=False),
                   pa.Table.from_pandas(g.iloc[half:], preserve_index=False)]
    inbox, store = tempfile.mkdtemp(prefix="led-inbox-"), tempfile.mkdtemp(prefix="led-store-")
    schema = spark.read.parquet(table_path(odd, "report_lines")).schema
    rf = Tables(spark, odd).report_files
    n = _deliver(inbox, tables[: len(tables) // 2], 0)
    ledger_totals.start_ledger_stream(spark, inbox, rf, store, schema,
                                      max_files_per_batch=25).awaitTermination()
    _deliver(inbox, tables[len(tables) // 2:], n)
    ledger_totals.start_ledger_stream(spark, inbox, rf, store, schema,
                                      max_files_per_batch=25).awaitTermination()
    result = ledger_totals.maintained_totals(spark, store, rf)
    assert_same_rows(result, duck(odd), stream_jobs.STREAM_LEDGER_TOTALS_SQL,
                     ["scenario", "country", "date", "ship_to_party", "material"])


def test_registered_stream_jobs_match_batch(spark, sf001):
    assert_same_rows(stream_jobs.stream_forecast_files(spark, sf001), duck(sf001),
                     stream_jobs.STREAM_FORECAST_FILES_SQL,
                     ["source", "origin_date", "ship_to_party", "material", "model_type",
                      "feature_forecasted", "window_prediction"])
    assert_same_rows(stream_jobs.stream_ledger_totals(spark, sf001), duck(sf001),
                     stream_jobs.STREAM_LEDGER_TOTALS_SQL,
                     ["scenario", "country", "date", "ship_to_party", "material"])
