from __future__ import annotations

import pytest

from ledgercast.plans import reconciliation as rec
from tests.conftest import assert_same_rows, duck

KEYS = ["country", "date", "ship_to_party", "material", "component"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_actuals_vs_estimate_matches_sql(spark, which, request):
    root = request.getfixturevalue(which)
    n = assert_same_rows(rec.actuals_vs_estimate(spark, root), duck(root),
                         rec.ACTUALS_VS_ESTIMATE_SQL, KEYS)
    assert n > 0


def test_actuals_vs_estimate_schema(spark, sf001):
    df = rec.actuals_vs_estimate(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("country", "string"), ("date", "date"), ("ship_to_party", "string"),
        ("material", "string"), ("component", "string"),
        ("actuals", "decimal(38,4)"), ("le0", "decimal(38,4)")]


def test_estimate_only_rows(spark, sf001):
    assert_same_rows(rec.estimate_only_rows(spark, sf001), duck(sf001),
                     rec.ESTIMATE_ONLY_ROWS_SQL, KEYS)


def test_largest_estimate_misses(spark, odd):
    assert_same_rows(rec.largest_estimate_misses(spark, odd), duck(odd),
                     rec.LARGEST_ESTIMATE_MISSES_SQL, ["country", "component", "rank"])


def test_estimate_bias(spark, sf001):
    assert_same_rows(rec.estimate_bias(spark, sf001), duck(sf001), rec.ESTIMATE_BIAS_SQL,
                     ["country", "estimate", "date", "component"])
