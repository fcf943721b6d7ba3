"""CSV and Parquet helpers: index columns dropped, leading zeros kept, origin dates
restored, write-once paths and date helpers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgercast.functions import dates
from ledgercast.sources import files


def test_csv_drops_index_and_keeps_zeros(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "panel.csv")
    # The codes below are made up for the test.
    with open(path, "w") as fh:
        fh.write(",ship_to_party,material,new_cogs\n0,0000000042,07252233CO,1.5\n1,#,075077-200,2\n")
    df = files.read_csv(spark, path, "ship_to_party string, material string, new_cogs decimal(24,4)")
    assert df.columns == ["ship_to_party", "material", "new_cogs"]
    assert sorted(r["ship_to_party"] for r in df.collect()) == ["#", "0000000042"]


def test_parquet_helpers(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    df = spark.createDataFrame([("US", 18262), ("CAN", 18293)], "country string, date bigint")
    df.write.partitionBy("country").parquet(f"{folder}/fc")
    us = files.forecast_origin_dates(files.read_parquet_folder(spark, f"{folder}/fc", country="US"))
    assert [r["date"] for r in us.collect()] == [dt.date(2020, 1, 1)]
    files.write_parquet_new(df, f"{folder}/once")
    with pytest.raises(Exception):
        files.write_parquet_new(df, f"{folder}/once")
    assert [r["n"] for r in files.preview(df.withColumn("n", F.col("date")), ["date"], 1).collect()] == [18262]


def test_date_helpers(spark):
    row = spark.createDataFrame([("20200131", "2020-01-01")], "k string, iso string").select(
        dates.parse_date(F.col("k")).alias("d"), dates.parse_date(F.col("k"), to_month=True).alias("m"),
        dates.add_days(F.col("iso"), 365).alias("cut"),
        dates.format_date_key(F.lit(dt.date(2020, 3, 1)), dates.MONTH_KEY).alias("mk")).first()
    assert row["d"] == dt.date(2020, 1, 31) and row["m"] == dt.date(2020, 1, 1)
    assert row["cut"] == "2020-12-31" and row["mk"] == "202003"


def test_named_csv_keeps_texts_in_any_column_order(spark, tmp_path):
    # Texts are made up to hold what CSV files often lose.
    rows = [("007", None, ' a "b"\\'), ("", " ", "x,y\nz"), (None, "", "\\N"), ("a", "b", "d")]
    schema = "a string, b string, c string"
    files.write_exact_csv(spark.createDataFrame(rows[:2], schema), f"{tmp_path}/one")
    files.write_exact_csv(spark.createDataFrame(rows[2:], schema).select("c", "a", "b"), f"{tmp_path}/two")
    cells = files.read_named_csv(spark, f"{tmp_path}/*", ["a", "b", "c"])
    got = [(r.cells["a"], r.cells["b"], r.cells["c"]) for r in cells.collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)
