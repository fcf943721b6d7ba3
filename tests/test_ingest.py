"""Ingest jobs: staging, loading, merging, resuming, consolidating and publishing,
checked against SQL statements of the same results and for idempotent reruns."""

from __future__ import annotations

import glob
import os
import tempfile

from ledgercast.operators import forecasts as fc
from ledgercast.sources import sinks
from ledgercast.sources.tables import Tables
from tests.conftest import duck

LEDGER_KEYS = ["file_id", "row_no"]


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"ledgercast-{name}-")


def test_publishing_twice_adds_no_rows(spark, odd):
    layout = fc.publish_layout(fc.clean_forecasts(Tables(spark, odd).forecast_points))
    path = _fresh("publish") + "/published"
    keys = ["country", "file_date", "ship_to_party", "material", "model_type", "forecast_window"]
    n = sinks.append_new_rows(layout, path, keys)
    assert n == layout.count() and sinks.append_new_rows(layout, path, keys) == 0
    assert spark.read.parquet(path).count() == n
