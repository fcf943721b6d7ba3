"""Approximate reports checked against exact answers from the same tables: distinct
series counts within their error bound, and quantiles within their rank bound."""

from __future__ import annotations

import bisect
import math

import pytest

from ledgercast.plans import ledger_sql
from ledgercast.plans import reporting as rp
from tests.conftest import duck

EXACT_SERIES_SQL = ledger_sql.with_ledger("""
SELECT scenario, country, date, count(DISTINCT (ship_to_party, material)) AS exact, count(*) AS n_lines
FROM clean_ledger GROUP BY ALL""")

EXACT_PRICES_SQL = ledger_sql.with_ledger("""
SELECT country, material,
       list(CAST(gross_revenue_usd AS DOUBLE) / CAST(sales_qty_total_mt AS DOUBLE)) AS prices
FROM clean_ledger
WHERE scenario = 'Actuals' AND sales_qty_total_mt > 0 AND gross_revenue_usd > 0
GROUP BY ALL""")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_counts_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in duck(root).sql(EXACT_SERIES_SQL).fetchall()}
    got = rp.approx_series_per_month(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n_exact, n_lines = exact[(r["scenario"], r["country"], r["date"])]
        assert r["n_lines"] == n_lines
        bound = 2 if n_exact < 40 else 0.15 * n_exact
        assert abs(r["n_series_approx"] - n_exact) <= bound, (r, n_exact)


def _rank_ok(prices: list[float], value: float, q: float) -> bool:
    ordered = sorted(prices)
    n = len(ordered)
    target = math.ceil(q * n)
    lo = bisect.bisect_left(ordered, value) + 1
    hi = bisect.bisect_right(ordered, value)
    tol = max(1.0, 0.01 * n)
    return hi >= lo and not (hi < target - tol or lo > target + tol)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_quantiles_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {(r[0], r[1]): r[2] for r in duck(root).sql(EXACT_PRICES_SQL).fetchall()}
    got = rp.approx_price_quantiles(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        prices = exact[(r["country"], r["material"])]
        assert r["n_rows"] == len(prices)
        assert _rank_ok(prices, r["p50"], 0.5), r
        assert _rank_ok(prices, r["p90"], 0.9), r
