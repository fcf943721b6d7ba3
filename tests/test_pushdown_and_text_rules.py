"""Filters below the first shuffle, exact text rules, repeated versions, and streams over tables of many files."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgercast.functions.periods import is_fiscal_period, parse_fiscal_period
from ledgercast.operators.registry import rmse_history
from ledgercast.plans import ledger_jobs, stream_jobs
from ledgercast.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


def test_filters_apply_before_copies_are_removed(spark, sf001):
    df = ledger_jobs.clean_ledger(spark, sf001, (F.col("scenario") == "Actuals") & (F.col("date") >= dt.date(2018, 1, 1)))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window = plan.index("Window [row_number()")
    assert "Filter" in plan[window:] and re.search(r"= Actuals", plan[window:]) and not re.search(r"= Actuals", plan[:window])


def test_raw_rows_are_filtered_without_building_dates(spark, sf001):
    plan = ledger_jobs.clean_ledger(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert any("RLIKE" in line for line in filters) and not any("make_date" in line for line in filters)
    texts = {"1.2020": True, "012.2": True, "10.0001": True, "0.2020": False, "13.2020": False, "1.0": False, "1.000": False,
             "1.20200": False, "1.": False, ".2020": False, "1.20.20": False, "no period": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", is_fiscal_period(F.col("t")).alias("valid"), parse_fiscal_period(F.col("t")).isNotNull().alias("parsed")).collect()
    assert {r.t: r.valid for r in rows} == {r.t: r.parsed for r in rows} == texts


def test_white_space_and_final_newlines(spark):
    texts = {"\t1.2020": dt.date(2020, 1, 1), "1.202\n": dt.date(2020, 1, 1), " 03.2019 ": dt.date(2019, 3, 1), "1.20\n2": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_fiscal_period(F.col("t")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts


def test_history_with_a_repeated_version(spark):
    at = dt.datetime(2020, 1, 1)
    rows = [(1, "m", 1, at, "p", [], "2.0"), (2, "m", 2, at, "p", [], "3.0"), (3, "m", 2, at, "p", [], "4.0")]
    registry = spark.createDataFrame(rows, "model_id long, model_name string, version int, registered_at timestamp, path string, "
                                           "tags array<string>, rmse string")
    assert {r.model_id: r.previous_rmse for r in rmse_history(registry).collect()} == {1: None, 2: 2.0, 3: 2.0}


def test_streams_read_folders_in_any_order_and_again_after_a_rewrite(spark, sf001, tmp_path):
    root = str(tmp_path)
    for name in ("report_files", "report_lines"):
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    lines = read_table(spark, sf001, "report_lines")
    keys = ["scenario", "country", "date", "ship_to_party", "material"]
    for files in (5, 2):
        lines.repartition(files, "row_no").write.mode("overwrite").parquet(f"{root}/report_lines.parquet")
        spark.catalog.refreshByPath(root)
        assert_same_rows(stream_jobs.stream_ledger_totals(spark, root), duck(sf001), stream_jobs.STREAM_LEDGER_TOTALS_SQL, keys)
