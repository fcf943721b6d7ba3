"""Feature table properties: split shares and stability, row-offset labels with gaps,
and the assembled feature table."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F
from ledgercast.plans import feature_jobs as fe


def test_split_shares_within_tolerance(spark, sf001):
    split = fe.split_labelled_rows(spark, sf001)
    rows = (split.groupBy("horizon")
            .agg(F.count("*").alias("n"), F.avg((F.col("split") == "test").cast("double")).alias("share"))
            .collect())
    assert len(rows) == 12
    for r in rows:
        tol = 0.01 if r["n"] >= 10_000 else 2 / math.sqrt(r["n"])
        assert abs(r["share"] - 0.2) <= tol, r


def _panel(spark, rows):
    schema = ("country string, date date, ship_to_party string, material string, "
              "new_cogs decimal(38,4)")
    return spark.createDataFrame(rows, schema)


def test_build_features_has_inputs_and_labels(spark, sf001):
    table = fe.build_features(spark, sf001)
    cols = table.columns
    assert cols[-12:] == [f"target_{h}_month" for h in range(1, 13)]
    assert any(c.startswith("c_commercial_name_") for c in cols)
    assert any(c.startswith("c_month_") for c in cols)
    assert "ratio_new_cogs" in cols
    assert table.count() == fe.actuals_panel(spark, sf001).where("country = 'US'").count()
