"""Properties: reshapes preserve totals, and results do not depend on row order or
partitioning. Ledgers are generated by Hypothesis and made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgercast.operators import forecasts, reconcile
from ledgercast.operators.panel import monthly_panel
from ledgercast.schema import COMPONENTS

LEDGER_SCHEMA = ("scenario string, country string, date date, ship_to_party string, "
                 "material string, " + ", ".join(f"{c} decimal(24,4)" for c in COMPONENTS))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["Actuals", "LE0", "LE3"]), st.sampled_from(["US", "CAN"]),
              st.integers(0, 30), st.sampled_from(["0000000001", "#", "0", "12"]),
              st.sampled_from(["M1", "M2 ", "0"]),
              *[st.integers(-10_000_000, 10_000_000) for _ in COMPONENTS]),
    min_size=1, max_size=60)


def _ledger(spark, rows):
    base = dt.date(2018, 1, 1)
    data = [(s, c, dt.date(base.year + (base.month - 1 + m) // 12, (base.month - 1 + m) % 12 + 1, 1),
             cu, ma, *[Decimal(v).scaleb(-4) for v in vals])
            for s, c, m, cu, ma, *vals in rows]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_reconciliation_keeps_totals_and_ignores_order(spark, rows):
    ledger = _ledger(spark, rows)
    rec = reconcile.actuals_vs_estimate(ledger, since="2000-01-01")
    got = rec.agg(F.sum("actuals"), F.sum("le0")).first()
    act = ledger.where("scenario = 'Actuals'").agg(
        sum(F.sum(c) for c in COMPONENTS)).first()[0]
    est = ledger.where("scenario = 'LE0'").agg(sum(F.sum(c) for c in COMPONENTS)).first()[0]
    assert (got[0] or 0) == (act or 0) and (got[1] or 0) == (est or 0)
    shuffled = ledger.repartition(5).orderBy(F.rand(7))
    assert _rows(rec) == _rows(reconcile.actuals_vs_estimate(shuffled, since="2000-01-01"))


forecast_strategy = st.lists(
    st.tuples(st.sampled_from(["lasso", "gbm"]), st.sampled_from(["new_cogs", "n3p_net_revenue"]),
              st.integers(1, 12), st.sampled_from(["c1", "c2", None]),
              st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))),
    min_size=1, max_size=40, unique_by=lambda r: r[:4])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=forecast_strategy)
def test_wide_layout_round_trips_long_forecasts(spark, rows):
    schema = ("run_file string, scored_at timestamp, date bigint, ship_to_party string, "
              "material string, model_type string, feature_forecasted string, "
              "window_prediction int, forecast double")
    pts = spark.createDataFrame(
        [(f"forecasts/US/200101_forecast_U1_{m}.parquet", dt.datetime(2020, 1, 1), 18231, cu, "m",
          m, f, h, v) for m, f, h, cu, v in rows], schema)
    clean = forecasts.clean_forecasts(pts)
    wide = forecasts.forecast_wide(clean)
    stack = ", ".join(f"{h}, forecast_{h}" for h in range(1, 13))
    back = wide.select("source", "ship_to_party", "model_type", "feature_forecasted",
                       F.expr(f"stack(12, {stack}) as (window_prediction, forecast)"))
    present = clean.select("source", "ship_to_party", "model_type", "feature_forecasted",
                           "window_prediction", "forecast")
    assert _rows(present.where("forecast IS NOT NULL")) == _rows(
        back.where("forecast IS NOT NULL").select(present.columns))
