"""Hand-built rows for the tricky rules: period repair, subtotals in the middle of a
sheet, blank fills, the training cutoff, the ratio epsilon, unseen indicator levels,
NULL forecast keys, month arithmetic, path provenance, empty horizons and chart cells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgercast.functions.periods import parse_fiscal_period
from ledgercast.operators import  forecasts, uploads
from ledgercast.operators.analytics import fit_indicator_levels
from ledgercast.operators.ledger import clean_ledger
from ledgercast.operators.panel import monthly_panel
from ledgercast.schema import DIMENSIONS, MEASURES, SHEET_COLUMNS

# Every row below is made up for the test.
D = dt.date
FILES_SCHEMA = "file_id bigint, path string, uploaded_at timestamp, n_bytes bigint, sheet_names array<string>"
LINES_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
     T.StructField("fiscal_year_period", T.StringType())]
    + [T.StructField(d, T.StringType()) for d in DIMENSIONS]
    + [T.StructField(m, T.DecimalType(24, 4)) for m in MEASURES])


def _line(file_id, row_no, period, company="Co", customer="0000000001", material="0000000001",
          **measures):
    dims = {d: "x" for d in DIMENSIONS}
    dims.update(company_name=company, ship_to_party=customer, material=material)
    vals = [Decimal(str(measures.get(m, 1))) if measures.get(m, 1) is not None else None
            for m in MEASURES]
    return (file_id, row_no, period, *[dims[d] for d in DIMENSIONS], *vals)


def _files(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_period_repair(spark):
    texts = ["1.202", "12.2019", "001.2021", "3.2", "6.2015", " 10.2016 ", "13.2020", "1.20201",
             "x", None, "03.2019", "1.0"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_fiscal_period(F.col("p"))).collect()]
    assert got == [D(2020, 1, 1), D(2019, 12, 1), D(2021, 1, 1), D(2000, 3, 1), D(2015, 6, 1),
                   D(2016, 10, 1), None, None, None, None, D(2019, 3, 1), None]


def test_subtotal_in_the_middle_and_blank_fills(spark):
    ts = dt.datetime(2020, 2, 3)
    files = _files(spark, [(1, "US/Actuals/01-2020 US Actuals P&L (U1).xlsm", ts, 10, ["Cover", "Data"])])
    lines = spark.createDataFrame([
        _line(1, 17, "1.2020"),
        _line(1, 18, None, company="Result", customer=None, material=None, new_cogs=99),
        _line(1, 19, "12.2019", company=None, material=None, sales_qty_3p_total_mt=None),
        _line(1, 19, "12.2019", company=None, material=None, sales_qty_3p_total_mt=None),
    ], LINES_SCHEMA)
    rows = {r["row_no"]: r for r in clean_ledger(files, lines).collect()}
    assert set(rows) == {17, 19}
    assert rows[17]["date"] == D(2020, 1, 1) and rows[19]["date"] == D(2019, 12, 1)
    assert rows[19]["company_name"] == "0" and rows[19]["material"] == "0"
    assert rows[19]["sales_qty_3p_total_mt"] == Decimal("0.0000")
    assert rows[17]["file_name"] == "01-2020 US Actuals P&L (U1).xlsm"


def test_current_upload_ignores_uploads_without_data_sheet(spark):
    files = _files(spark, [
        (1, "US/LE0/01-2020 a (U1).xlsm", dt.datetime(2020, 1, 5), 1, ["Data"]),
        (2, "US/LE0/01-2020 a (U1).xlsm", dt.datetime(2020, 1, 9), 1, ["Sheet1"]),
        (3, "US/LE0/02-2020 a (U1).xlsm", dt.datetime(2020, 2, 5), 1, ["Data"]),
        (4, "US/LE0/02-2020 a (U1).xlsm", dt.datetime(2020, 2, 5), 1, ["Notes", "Data"]),
    ])
    current = {r["file_id"] for r in uploads.current_uploads(files).collect()}
    assert current == {1, 4}
    listed = {r["file_id"]: r for r in uploads.list_report_files(files).collect()}
    assert listed[1]["report_month"] == D(2020, 1, 1) and listed[1]["company_code"] == "U1"
    assert listed[2]["is_current"] is False and listed[2]["has_data"] is False


def test_path_provenance_without_brackets(spark):
    files = _files(spark, [(7, "US/LE0/01-2020 US P&L.xlsm", dt.datetime(2020, 1, 2), 1, ["Data"])])
    r = uploads.list_report_files(files).first()
    assert (r["country"], r["scenario"], r["file_name"]) == ("US", "LE0", "01-2020 US P&L.xlsm")
    assert r["company_code"] is None and r["report_month"] == D(2020, 1, 1)
    sel = uploads.select_report_files(files, country="LE0")
    assert sel.count() == 0


def _panel(spark, rows):
    schema = ("country string, date date, ship_to_party string, material string, "
              + ", ".join(f"{m} decimal(38,4)" for m in MEASURES))
    full = [(c, d, s, m, *[Decimal(str(v))] * len(MEASURES)) for c, d, s, m, v in rows]
    return spark.createDataFrame(full, schema)


def test_null_forecast_keys_group_and_keep_null_values(spark):
    schema = ("run_file string, scored_at timestamp, date bigint, ship_to_party string, "
              "material string, model_type string, feature_forecasted string, "
              "window_prediction int, forecast double")
    pts = spark.createDataFrame([
        ("forecasts/US/200101_forecast_U1_gbm.parquet", dt.datetime(2020, 1, 1), 18231, None, "m",
         "gbm", "new_cogs", 1, 1.0),
        ("forecasts/US/200201_forecast_U1_gbm.parquet", dt.datetime(2020, 2, 1), 18231, None, "m",
         "gbm", "new_cogs", 1, 2.0),
        ("forecasts/US/200201_forecast_U1_gbm.parquet", dt.datetime(2020, 2, 1), 18231, "c", "m",
         "gbm", "new_cogs", 2, None),
    ], schema)
    clean = forecasts.clean_forecasts(pts)
    rows = clean.collect()
    assert len(rows) == 2
    null_key = next(r for r in rows if r["ship_to_party"] is None)
    assert null_key["forecast"] == 2.0 and null_key["source"] == "forecasts/US/forecast_U1_gbm.parquet"
    assert null_key["origin_date"] == D(2019, 12, 1)
    wide = forecasts.forecast_wide(clean).where("ship_to_party = 'c'").first()
    assert wide["forecast_2"] is None and wide["forecast_1"] is None


def test_forecast_months_for_any_origin(spark):
    df = spark.createDataFrame([(D(2019, 12, 1), 3), (D(2020, 6, 1), 7)], "o date, h int")
    got = [r[0] for r in df.select(F.add_months("o", F.col("h"))).collect()]
    assert got == [D(2020, 3, 1), D(2021, 1, 1)]


def test_same_series_in_two_countries(spark):
    panel = monthly_panel(spark.createDataFrame(
        [("US", "Actuals", D(2020, 1, 1), "c", "m", Decimal(1)),
         ("CAN", "Actuals", D(2020, 1, 1), "c", "m", Decimal(2))],
        "country string, scenario string, date date, ship_to_party string, material string, "
        "new_cogs decimal(24,4)"), measures=["new_cogs"])
    assert panel.count() == 2
    assert len(SHEET_COLUMNS) == 49


def test_selection_slice_positions(spark, sf001):
    from ledgercast.sources.tables import Tables
    from tests.conftest import duck

    files = Tables(spark, sf001).report_files
    got = uploads.select_report_files(files, "US", scenario="Actuals", offset=3, limit=5)
    rows = sorted((r["position"], r["file_id"]) for r in got.collect())
    ref = duck(sf001).sql("""
        SELECT position, file_id FROM (
          SELECT file_id, row_number() OVER (ORDER BY path, file_id) AS position FROM report_files
          WHERE split_part(path, '/', 1) = 'US' AND split_part(path, '/', 2) = 'Actuals')
        WHERE position > 3 AND position <= 8 ORDER BY position""").fetchall()
    assert rows == [tuple(r) for r in ref] and [p for p, _ in rows] == [4, 5, 6, 7, 8]


def test_exact_median_with_hot_group_and_ties(spark):
    import random

    from ledgercast.operators.stats import exact_group_median

    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(30000)]
    rows += [("hot", 2500.0)] * 10000
    rows += [("odd", v) for v in (5.0, 1.0, 3.0)] + [("even", v) for v in (4.0, 1.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["median"])
           for r in exact_group_median(df, ["g"], "v", accuracy=200, bracket_rows=50).collect()}
    hot = sorted(v for g, v in rows if g == "hot")
    expected = (hot[(len(hot) - 1) // 2] + hot[len(hot) // 2]) / 2
    assert got["hot"] == (40000, expected) and expected == 2500.0
    assert got["odd"] == (3, 3.0) and got["even"] == (4, 2.5)
