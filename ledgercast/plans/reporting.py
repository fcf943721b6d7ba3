"""Management reports over the clean ledger and the actuals panel.

Each job takes a session and the folder of stored tables and returns a lazy
DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL where
the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import analytics
from ledgercast.operators.panel import monthly_panel
from ledgercast.operators.ledger import of_scenario
from ledgercast.plans.ledger_jobs import clean_ledger
from ledgercast.plans.ledger_sql import panel_cte, with_ledger
from ledgercast.schema import COMPONENTS, COST_LINES, MEASURES
from ledgercast.sources.tables import Tables


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return monthly_panel(clean_ledger(spark, root, of_scenario("Actuals")), "Actuals")


def top_materials(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten materials with the highest 3P net revenue per country and year."""
    return analytics.top_materials(clean_ledger(spark, root, of_scenario("Actuals")), k)


def country_monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly P&L statement per country and company from current actuals."""
    return analytics.country_monthly_pnl(clean_ledger(spark, root, of_scenario("Actuals")))


def margin_by_material(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue, cost and gross margin per country and material."""
    return analytics.margin_by_material(clean_ledger(spark, root, of_scenario("Actuals")))


def cost_structure(spark: SparkSession, root: str) -> DataFrame:
    """Cost of goods sold by cost line per country and year with shares."""
    return analytics.cost_structure(clean_ledger(spark, root, of_scenario("Actuals")))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Customer concentration of 3P net revenue per country and month."""
    return analytics.revenue_concentration(clean_ledger(spark, root, of_scenario("Actuals")))


def approx_series_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate active series per scenario, country and month."""
    return analytics.approx_series_per_month(clean_ledger(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile price per ton per country and material."""
    return analytics.approx_price_quantiles(clean_ledger(spark, root, of_scenario("Actuals")))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Lines priced more than five times away from their material's median that year."""
    return analytics.price_outliers(clean_ledger(spark, root, of_scenario("Actuals")))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """History, gaps and lag readiness of every actuals series."""
    return analytics.series_coverage(_panel(spark, root))


def rolling_12m_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trailing twelve calendar month totals per actuals series."""
    return analytics.rolling_12m_totals(_panel(spark, root))


def year_over_year_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each component against the same month a year before."""
    return analytics.year_over_year_growth(clean_ledger(spark, root, of_scenario("Actuals")))


def kept_level_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of panel rows and revenue covered by the kept materials and customers."""
    return analytics.kept_level_coverage(_panel(spark, root), Tables(spark, root).kept_levels)


def price_volume_mix(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change in net revenue by price, volume, mix, and business gained and lost."""
    return analytics.price_volume_mix(_panel(spark, root))


def fit_indicator_levels(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    """Indicator levels of one country's actuals panel, as the models use them."""
    from pyspark.sql import functions as F

    p = _panel(spark, root).where(F.col("country") == country)
    return analytics.fit_indicator_levels(p, Tables(spark, root).kept_levels)


_ACT = "FROM clean_ledger WHERE scenario = 'Actuals'"

TOP_MATERIALS_SQL = with_ledger(f"""
SELECT country, year, CAST(rank AS INTEGER) AS rank, material, revenue,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY revenue DESC, material) AS rank,
         sum(revenue) OVER (PARTITION BY country, year) AS total
  FROM (SELECT country, CAST(year(date) AS INTEGER) AS year, material,
               CAST(sum(n3p_net_revenue) AS DECIMAL(38,4)) AS revenue {_ACT} GROUP BY ALL) s
) t WHERE rank <= 10
""")

COUNTRY_MONTHLY_PNL_SQL = with_ledger(
    "SELECT country, company_code_id, date, count(*) AS n_lines, count(DISTINCT ship_to_party) AS n_customers, "
    + ", ".join(f"CAST(sum({m}) AS DECIMAL(38,4)) AS {m}" for m in MEASURES)
    + f" {_ACT} GROUP BY country, company_code_id, date")

MARGIN_BY_MATERIAL_SQL = with_ledger(f"""
SELECT *, CASE WHEN revenue <> 0 THEN CAST(gross_profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM (SELECT country, material, CAST(year(date) AS INTEGER) AS year,
             CAST(sum(sales_qty_total_mt) AS DECIMAL(38,4)) AS quantity,
             CAST(sum(new_net_revenue) AS DECIMAL(38,4)) AS revenue,
             CAST(sum(new_cogs) AS DECIMAL(38,4)) AS cogs,
             CAST(sum(gross_profit) AS DECIMAL(38,4)) AS gross_profit {_ACT} GROUP BY ALL) s
""")

COST_STRUCTURE_SQL = with_ledger(
    "SELECT country, year, cost_line, amount, cogs, "
    "CASE WHEN cogs <> 0 THEN CAST(amount AS DOUBLE) / CAST(cogs AS DOUBLE) END AS share FROM (\n"
    + "\n UNION ALL ".join(
        f"SELECT country, CAST(year(date) AS INTEGER) AS year, '{c}' AS cost_line, "
        f"CAST(sum({c}) AS DECIMAL(38,4)) AS amount, CAST(sum(new_cogs) AS DECIMAL(38,4)) AS cogs "
        f"{_ACT} GROUP BY ALL" for c in COST_LINES)
    + "\n) s")

REVENUE_CONCENTRATION_SQL = with_ledger(f"""
SELECT country, date, count(*) AS n_customers, CAST(sum(revenue) AS DECIMAL(38,4)) AS total,
       arg_min(ship_to_party, (-revenue, ship_to_party)) AS top_customer,
       CASE WHEN sum(revenue) <> 0 THEN CAST(max(revenue) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS top_share,
       CASE WHEN sum(revenue) <> 0 THEN sum(CAST(revenue AS DOUBLE) * CAST(revenue AS DOUBLE))
            / (CAST(sum(revenue) AS DOUBLE) * CAST(sum(revenue) AS DOUBLE)) END AS hhi
FROM (SELECT country, date, ship_to_party, CAST(sum(n3p_net_revenue) AS DECIMAL(38,4)) AS revenue
      {_ACT} AND ship_to_party NOT IN ('#', '0') GROUP BY ALL) s
GROUP BY country, date
""")

PRICE_OUTLIERS_SQL = with_ledger("""
SELECT p.file_id, p.row_no, p.country, p.material, p.year, p.price, m.median_price
FROM priced p JOIN med m USING (country, material, year)
WHERE p.price > 5 * m.median_price OR p.price < m.median_price / 5
""", f"""priced AS (
  SELECT file_id, row_no, country, material, CAST(year(date) AS INTEGER) AS year,
         CAST(gross_revenue_usd AS DOUBLE) / CAST(sales_qty_total_mt AS DOUBLE) AS price
  {_ACT} AND sales_qty_total_mt > 0 AND gross_revenue_usd > 0
),
med AS (SELECT country, material, year, median(price) AS median_price FROM priced
        GROUP BY ALL HAVING count(*) >= 5)""")

SERIES_COVERAGE_SQL = with_ledger("""
SELECT country, ship_to_party, material, min(date) AS first_month, max(date) AS last_month,
       CAST(count(*) AS INTEGER) AS n_months,
       CAST(datediff('month', min(date), max(date)) + 1 AS INTEGER) AS span_months,
       CAST(datediff('month', min(date), max(date)) + 1 - count(*) AS INTEGER) AS n_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap,
       count(*) >= 13 AS full_year_lag
FROM (SELECT *, datediff('month', lag(date) OVER (PARTITION BY country, ship_to_party, material ORDER BY date), date) - 1 AS gap
      FROM panel) s
GROUP BY country, ship_to_party, material
""", panel_cte("Actuals"))

ROLLING_12M_TOTALS_SQL = with_ledger("""
SELECT p.country, p.date, p.ship_to_party, p.material,
       CAST(sum(q.new_net_revenue) AS DECIMAL(38,4)) AS revenue_12m,
       CAST(sum(q.new_cogs) AS DECIMAL(38,4)) AS cogs_12m,
       CAST(sum(q.sales_qty_total_mt) AS DECIMAL(38,4)) AS quantity_12m,
       CAST(count(*) AS INTEGER) AS months_in_window
FROM panel p JOIN panel q
  ON p.country = q.country AND p.ship_to_party = q.ship_to_party AND p.material = q.material
 AND q.date <= p.date AND q.date >= p.date - INTERVAL 11 MONTH
GROUP BY p.country, p.date, p.ship_to_party, p.material
""", panel_cte("Actuals"))

YEAR_OVER_YEAR_GROWTH_SQL = with_ledger(
    """SELECT t.country, t.date, t.component, t.total, p.total AS prior,
       CASE WHEN p.total <> 0 THEN CAST(t.total AS DOUBLE) / CAST(p.total AS DOUBLE) - 1 END AS growth
FROM totals t LEFT JOIN totals p
  ON p.country = t.country AND p.component = t.component AND p.date = t.date - INTERVAL 12 MONTH""",
    "totals AS (\n" + "\n UNION ALL ".join(
        f"SELECT country, date, '{c}' AS component, CAST(sum({c}) AS DECIMAL(38,4)) AS total "
        f"{_ACT} GROUP BY ALL" for c in COMPONENTS) + "\n)")

KEPT_LEVEL_COVERAGE_SQL = with_ledger("""
SELECT p.country, k.level_kind, count(*) AS n_rows,
       count(*) FILTER (WHERE kl.level_value IS NOT NULL) AS n_covered,
       count(*) FILTER (WHERE kl.level_value IS NOT NULL) / count(*) AS row_share,
       CASE WHEN sum(p.n3p_net_revenue) <> 0 THEN
         CAST(coalesce(sum(p.n3p_net_revenue) FILTER (WHERE kl.level_value IS NOT NULL), 0) AS DOUBLE)
         / CAST(sum(p.n3p_net_revenue) AS DOUBLE) END AS revenue_share,
       CAST(count(DISTINCT kl.level_value) AS INTEGER) AS n_levels_seen
FROM panel p
CROSS JOIN (VALUES ('material'), ('customer')) k(level_kind)
LEFT JOIN (SELECT DISTINCT country, level_kind, level_value FROM kept_levels) kl
  ON kl.country = p.country AND kl.level_kind = k.level_kind
 AND kl.level_value = CASE WHEN k.level_kind = 'material' THEN p.material ELSE p.ship_to_party END
GROUP BY p.country, k.level_kind
""", panel_cte("Actuals"))

FIT_INDICATOR_LEVELS_SQL = with_ledger("""
SELECT variable, level, prefix || level AS column_name, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY level) AS r FROM (
    SELECT 'material' AS variable, 'c_commercial_name_' AS prefix,
           CASE WHEN material IN (SELECT level_value FROM kept_levels WHERE country = 'US' AND level_kind = 'material')
                THEN material ELSE 'other' END AS level, count(*) AS n_rows
    FROM panel WHERE country = 'US' GROUP BY ALL
    UNION ALL
    SELECT 'customer', 'c_ship_',
           CASE WHEN ship_to_party IN (SELECT level_value FROM kept_levels WHERE country = 'US' AND level_kind = 'customer')
                THEN ship_to_party ELSE 'other' END, count(*)
    FROM panel WHERE country = 'US' GROUP BY ALL
    UNION ALL
    SELECT 'month', 'c_month_', strftime(date, '%m'), count(*) FROM panel WHERE country = 'US' GROUP BY ALL
  ) s
) t WHERE r > 1
""", panel_cte("Actuals"))

PRICE_VOLUME_MIX_SQL = with_ledger("""
SELECT country, year, n_months, prior_revenue, revenue, gained, lost, other,
       round(CASE WHEN q0 > 0 THEN r0 * (q1 / q0 - 1) ELSE 0 END, 2) AS volume,
       round(CASE WHEN q0 > 0 THEN a - r0 * q1 / q0 ELSE 0 END, 2) AS mix, round(r1 - a, 2) AS price
FROM (
  SELECT country, year, CAST(any_value(n_months) AS INTEGER) AS n_months,
         CAST(sum(r0) AS DECIMAL(38,4)) AS prior_revenue, CAST(sum(r1) AS DECIMAL(38,4)) AS revenue,
         CAST(coalesce(sum(r1 - r0) FILTER (WHERE q0 <= 0 AND q1 > 0), 0) AS DECIMAL(38,4)) AS gained,
         CAST(coalesce(sum(r1 - r0) FILTER (WHERE q0 > 0 AND q1 <= 0), 0) AS DECIMAL(38,4)) AS lost,
         CAST(coalesce(sum(r1 - r0) FILTER (WHERE q0 <= 0 AND q1 <= 0), 0) AS DECIMAL(38,4)) AS other,
         coalesce(sum(CAST(s.r0 AS DOUBLE)) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS r0,
         coalesce(sum(CAST(s.r1 AS DOUBLE)) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS r1,
         coalesce(sum(CAST(s.q0 AS DOUBLE)) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS q0,
         coalesce(sum(CAST(s.q1 AS DOUBLE)) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS q1,
         coalesce(sum(CAST(s.q1 AS DOUBLE) * CAST(s.r0 AS DOUBLE) / CAST(s.q0 AS DOUBLE)) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS a
  FROM (
    SELECT m.country, m.year, p.ship_to_party, p.material, any_value(m.n_months) AS n_months,
           coalesce(sum(p.new_net_revenue) FILTER (WHERE year(p.date) = m.year - 1), 0) AS r0,
           coalesce(sum(p.new_net_revenue) FILTER (WHERE year(p.date) = m.year), 0) AS r1,
           coalesce(sum(p.sales_qty_total_mt) FILTER (WHERE year(p.date) = m.year - 1), 0) AS q0,
           coalesce(sum(p.sales_qty_total_mt) FILTER (WHERE year(p.date) = m.year), 0) AS q1
    FROM common m JOIN panel p ON p.country = m.country AND month(p.date) = m.month AND year(p.date) IN (m.year, m.year - 1)
    GROUP BY m.country, m.year, p.ship_to_party, p.material
  ) s GROUP BY country, year
) t""", panel_cte("Actuals") + """,
common AS (
  SELECT country, CAST(year(date) AS INTEGER) AS year, month(date) AS month, count(*) OVER (PARTITION BY country, year(date)) AS n_months
  FROM (SELECT DISTINCT country, date FROM panel) d
  WHERE EXISTS (SELECT 1 FROM panel b WHERE b.country = d.country AND b.date = d.date - INTERVAL 12 MONTH)
)""")
