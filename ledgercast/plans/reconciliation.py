"""Jobs that reconcile actuals with management estimates.

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over the stored tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.operators import reconcile
from ledgercast.operators.ledger import of_scenario
from ledgercast.plans.ledger_jobs import clean_ledger
from ledgercast.plans.ledger_sql import with_ledger
from ledgercast.schema import COMPONENT_LABELS, COMPONENTS, ESTIMATES


def actuals_vs_estimate(spark: SparkSession, root: str, estimate: str = "LE0",
                        since: str = "2018-01-01") -> DataFrame:
    """Actuals against the LE0 estimate per country, month, customer, material and component."""
    rows = of_scenario("Actuals", estimate) & (F.col("date") >= F.lit(since).cast("date"))
    return reconcile.actuals_vs_estimate(clean_ledger(spark, root, rows), estimate, since)


def estimate_only_rows(spark: SparkSession, root: str) -> DataFrame:
    """LE0 estimate rows that have no matching actuals."""
    return reconcile.estimate_only_rows(actuals_vs_estimate(spark, root))


def largest_estimate_misses(spark: SparkSession, root: str, year: int = 2021,
                            k: int = 20) -> DataFrame:
    """The k series per country and component with the largest yearly LE0 miss."""
    return reconcile.largest_estimate_misses(actuals_vs_estimate(spark, root), year, k)


def estimate_bias(spark: SparkSession, root: str) -> DataFrame:
    """Bias and percentage error of each estimate against actuals per country and month."""
    return reconcile.estimate_bias(clean_ledger(spark, root))


def estimate_revision_path(spark: SparkSession, root: str) -> DataFrame:
    """How the LE0, LE2 and LE3 estimates of one month moved from one to the next."""
    return reconcile.estimate_revision_path(clean_ledger(spark, root, of_scenario(*ESTIMATES)))


def _component_union(prefix_side: str, scenario: str) -> str:
    parts = [f"SELECT country, date, ship_to_party, material, '{COMPONENT_LABELS[c]}' AS component, "
             f"CAST(sum({c}) AS DECIMAL(38,4)) AS v FROM clean_ledger WHERE scenario = '{scenario}' "
             f"GROUP BY country, date, ship_to_party, material" for c in COMPONENTS]
    return f"{prefix_side} AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


ACTUALS_VS_ESTIMATE_SQL = with_ledger(
    """SELECT coalesce(a.country, e.country) AS country, coalesce(a.date, e.date) AS date,
       coalesce(a.ship_to_party, e.ship_to_party) AS ship_to_party,
       coalesce(a.material, e.material) AS material,
       coalesce(a.component, e.component) AS component,
       a.v AS actuals, e.v AS le0
FROM actual_side a FULL OUTER JOIN estimate_side e
  ON a.country = e.country AND a.date = e.date AND a.ship_to_party = e.ship_to_party
 AND a.material = e.material AND a.component = e.component
WHERE coalesce(a.date, e.date) >= DATE '2018-01-01'""",
    _component_union("actual_side", "Actuals") + ",\n" + _component_union("estimate_side", "LE0"),
)

ESTIMATE_ONLY_ROWS_SQL = (
    f"SELECT country, date, ship_to_party, material, component, le0 FROM ({ACTUALS_VS_ESTIMATE_SQL}) r "
    "WHERE actuals IS NULL"
)

LARGEST_ESTIMATE_MISSES_SQL = f"""
SELECT country, component, CAST(rank AS INTEGER) AS rank, ship_to_party, material, actual, estimate, miss
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, component
                               ORDER BY abs(miss) DESC, ship_to_party, material) AS rank
  FROM (
    SELECT country, component, ship_to_party, material,
           CAST(sum(coalesce(actuals, 0)) AS DECIMAL(38,4)) AS actual,
           CAST(sum(coalesce(le0, 0)) AS DECIMAL(38,4)) AS estimate,
           CAST(sum(coalesce(le0, 0)) - sum(coalesce(actuals, 0)) AS DECIMAL(38,4)) AS miss
    FROM ({ACTUALS_VS_ESTIMATE_SQL}) r
    WHERE year(date) = 2021
    GROUP BY country, component, ship_to_party, material
  ) s
) t WHERE rank <= 20
"""

_BIAS_TOTALS = "\n  UNION ALL ".join(
    f"SELECT scenario, country, date, '{c}' AS component, CAST(sum({c}) AS DECIMAL(38,4)) AS total "
    f"FROM clean_ledger GROUP BY scenario, country, date" for c in COMPONENTS
)

ESTIMATE_BIAS_SQL = with_ledger(
    """SELECT e.country, e.scenario AS estimate, e.date, e.component,
       a.total AS actual_total, e.total AS estimate_total,
       CAST(e.total - a.total AS DECIMAL(38,4)) AS bias,
       CASE WHEN a.total <> 0 THEN CAST(abs(e.total - a.total) AS DOUBLE) / CAST(abs(a.total) AS DOUBLE) END AS ape
FROM totals e JOIN totals a
  ON a.scenario = 'Actuals' AND e.country = a.country AND e.date = a.date AND e.component = a.component
WHERE e.scenario IN ('LE0', 'LE2', 'LE3')""",
    f"totals AS (\n  {_BIAS_TOTALS}\n)",
)

ESTIMATE_REVISION_PATH_SQL = with_ledger(
    """SELECT country, company_code_id, date, component, estimate, total,
       lag(estimate) OVER path AS previous_estimate, lag(total) OVER path AS previous_total,
       CAST(total - lag(total) OVER path AS DECIMAL(38,4)) AS revision
FROM estimate_totals WINDOW path AS (PARTITION BY country, company_code_id, date, component ORDER BY estimate)""",
    "estimate_totals AS (\n  " + "\n  UNION ALL ".join(
        f"SELECT country, company_code_id, date, '{c}' AS component, scenario AS estimate, "
        f"CAST(sum({c}) AS DECIMAL(38,4)) AS total FROM clean_ledger WHERE scenario IN ('LE0', 'LE2', 'LE3') GROUP BY ALL"
        for c in COMPONENTS) + "\n)")
