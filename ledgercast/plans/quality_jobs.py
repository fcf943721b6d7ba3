"""Data-quality jobs over uploads, raw report rows and the clean ledger.

Each job takes a session and the folder of stored tables and returns a lazy
DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import quality
from ledgercast.operators.ledger import clean_ledger, of_scenario
from ledgercast.plans.ledger_sql import with_ledger
from ledgercast.schema import COMPONENTS, COST_LINES, MEASURES
from ledgercast.sources.tables import Tables


def parse_fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw period text with its parsed month and row count."""
    return quality.parse_fiscal_periods(Tables(spark, root).report_lines)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing values per raw column with the sparse-column keep flag."""
    return quality.null_profile(Tables(spark, root).report_lines)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose sheet rows were written more than once."""
    t = Tables(spark, root)
    return quality.duplicate_line_report(t.report_files, t.report_lines)


def customer_id_repair(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes that lost their leading zeros, with their ten-digit form."""
    return quality.customer_id_repair(Tables(spark, root).report_lines)


def validate_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of raw detail rows that break the ledger's shape rules."""
    t = Tables(spark, root)
    return quality.validate_report_lines(t.report_files, t.report_lines)


def reconcile_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's subtotal row against its detail rows, per measure."""
    return quality.reconcile_subtotals(Tables(spark, root).report_lines)


def ledger_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines whose P&L totals disagree with their parts."""
    t = Tables(spark, root)
    return quality.ledger_identity_check(clean_ledger(t.report_files, t.report_lines))


def missing_reports(spark: SparkSession, root: str) -> DataFrame:
    """Months for which a company's Actuals or LE0 workbook never arrived."""
    return quality.missing_reports(Tables(spark, root).report_files)


def upload_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay after month close and re-upload counts per report."""
    return quality.upload_latency(Tables(spark, root).report_files)


def late_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Actuals lines restating months before their workbook's report month."""
    t = Tables(spark, root)
    return quality.late_restatements(clean_ledger(t.report_files, t.report_lines, of_scenario("Actuals")))


def reupload_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each corrected re-upload changed against the previous upload."""
    t = Tables(spark, root)
    return quality.reupload_changes(t.report_files, t.report_lines)


def row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each step from raw rows to the actuals panel."""
    t = Tables(spark, root)
    return quality.row_audit(t.report_files, t.report_lines)


_PERIOD_OK = """(regexp_full_match(trim({c}), '[0-9]+[.][0-9]+')
      AND TRY_CAST(split_part(trim({c}), '.', 1) AS INTEGER) BETWEEN 1 AND 12
      AND length(split_part(trim({c}), '.', 2)) <= 4
      AND CAST(rpad(split_part(trim({c}), '.', 2), 4, '0') AS INTEGER) >= 1)"""

PARSE_FISCAL_PERIODS_SQL = f"""
SELECT raw_period,
       CASE WHEN ok THEN make_date(CAST(rpad(split_part(trim(raw_period), '.', 2), 4, '0') AS INTEGER),
                                   CAST(split_part(trim(raw_period), '.', 1) AS INTEGER), 1) END AS period_date,
       ok AS valid, n_rows
FROM (
  SELECT fiscal_year_period AS raw_period, count(*) AS n_rows,
         coalesce({_PERIOD_OK.format(c='fiscal_year_period')}, false) AS ok
  FROM report_lines WHERE fiscal_year_period IS NOT NULL GROUP BY fiscal_year_period
) s
"""

_NULL_COUNTS = ",\n  ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, count(*) AS n FROM report_lines"
    for c in ["file_id", "row_no", "fiscal_year_period",
              *["company_name", "company_code_id", "commercial_name", "bpc_customer",
                "bpc_product", "ship_to_party", "material"], *MEASURES]
).replace(",\n  SELECT", "\n  UNION ALL SELECT")

NULL_PROFILE_SQL = f"""
SELECT column_name, n_null, n_null / n AS null_share, n_null / n <= 0.3 AS kept
FROM (
  {_NULL_COUNTS}
) s
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT f.file_id, rf.path, f.n_rows, f.n_distinct, f.n_rows - f.n_distinct AS n_repeated
FROM (
  SELECT file_id, sum(c) AS n_rows, count(*) AS n_distinct
  FROM (SELECT file_id, row_no, count(*) AS c FROM report_lines GROUP BY file_id, row_no) g
  GROUP BY file_id HAVING sum(c) > count(*)
) f LEFT JOIN report_files rf USING (file_id)
"""

CUSTOMER_ID_REPAIR_SQL = """
WITH counts AS (
  SELECT ship_to_party, count(*) AS n_rows FROM report_lines
  WHERE company_name IS DISTINCT FROM 'Result' AND ship_to_party IS NOT NULL
  GROUP BY ship_to_party
)
SELECT s.ship_to_party, lpad(s.ship_to_party, 10, '0') AS repaired, s.n_rows,
       EXISTS (SELECT 1 FROM counts c WHERE c.ship_to_party = lpad(s.ship_to_party, 10, '0')) AS repaired_seen
FROM counts s WHERE regexp_full_match(s.ship_to_party, '[0-9]{1,9}')
"""

VALIDATE_REPORT_LINES_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, row_no) AS dup FROM report_lines
    WHERE company_name IS DISTINCT FROM 'Result') WHERE dup = 1
)
SELECT file_id, row_no, 'bad_period' AS reason, fiscal_year_period AS value FROM d
 WHERE NOT coalesce({_PERIOD_OK.format(c='fiscal_year_period')}, false)
UNION ALL
SELECT file_id, row_no, 'bad_customer', ship_to_party FROM d
 WHERE ship_to_party IS NULL OR NOT (ship_to_party = '#' OR regexp_full_match(ship_to_party, '[0-9]{{10}}'))
UNION ALL
SELECT file_id, row_no, 'bad_material', material FROM d
 WHERE material IS NULL OR NOT regexp_full_match(material, '[0-9A-Z-]{{10}}')
UNION ALL
SELECT file_id, row_no, 'null_component', NULL FROM d
 WHERE {' OR '.join(f'{c} IS NULL' for c in COMPONENTS)}
UNION ALL
SELECT file_id, row_no, 'orphan_file', NULL FROM d
 WHERE file_id NOT IN (SELECT file_id FROM report_files)
"""

_SUBTOTAL_PARTS = "\n  UNION ALL ".join(
    f"SELECT file_id, '{m}' AS measure, "
    f"CAST(coalesce(sum(coalesce({m}, 0)) FILTER (WHERE company_name IS DISTINCT FROM 'Result'), 0) AS DECIMAL(38,4)) AS detail_total, "
    f"CAST(sum(coalesce({m}, 0)) FILTER (WHERE company_name = 'Result') AS DECIMAL(38,4)) AS subtotal, "
    f"CAST(count(*) FILTER (WHERE company_name = 'Result') AS INTEGER) AS n_subtotals FROM d GROUP BY file_id"
    for m in MEASURES)

RECONCILE_SUBTOTALS_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, row_no) AS dup FROM report_lines) WHERE dup = 1
)
SELECT file_id, measure, detail_total, subtotal, n_subtotals,
       coalesce(subtotal = detail_total, false) AS matches
FROM (
  {_SUBTOTAL_PARTS}
) s
"""

_COST_SUM = " + ".join(COST_LINES)
LEDGER_IDENTITY_CHECK_SQL = with_ledger(f"""
SELECT file_id, row_no, 'cost_lines' AS rule, CAST(new_cogs AS DECIMAL(38,4)) AS actual,
       CAST({_COST_SUM} AS DECIMAL(38,4)) AS expected FROM clean_ledger
 WHERE new_cogs <> {_COST_SUM}
UNION ALL
SELECT file_id, row_no, 'net_revenue', new_net_revenue, gross_revenue_usd - discounts_usd FROM clean_ledger
 WHERE new_net_revenue <> gross_revenue_usd - discounts_usd
UNION ALL
SELECT file_id, row_no, 'gross_profit', gross_profit, new_net_revenue - new_cogs FROM clean_ledger
 WHERE gross_profit <> new_net_revenue - new_cogs
UNION ALL
SELECT file_id, row_no, 'operating_income', operating_income,
       gross_profit - sga_total + other_income_expense FROM clean_ledger
 WHERE operating_income <> gross_profit - sga_total + other_income_expense
""")

# Path parts of every upload, as the file listing reports them.
LISTED_FILES_CTE = """listed AS (
  SELECT file_id, split_part(path, '/', 1) AS country, split_part(path, '/', 2) AS scenario,
         regexp_extract(path, '^[^/]*/[^/]*/(.*)$', 1) AS file_name, uploaded_at, sheet_names
  FROM report_files
),
listed_parts AS (
  SELECT *,
    CASE WHEN regexp_matches(file_name, '[(][^()]*[)]')
         THEN regexp_extract(file_name, '[(]([^()]*)[)][^()]*$', 1) END AS company_code,
    CASE WHEN TRY_CAST(regexp_extract(file_name, '^([0-9]{2})-([0-9]{4})', 1) AS INTEGER) BETWEEN 1 AND 12
         THEN make_date(CAST(regexp_extract(file_name, '^([0-9]{2})-([0-9]{4})', 2) AS INTEGER),
                        CAST(regexp_extract(file_name, '^([0-9]{2})-([0-9]{4})', 1) AS INTEGER), 1) END AS report_month
  FROM listed
)"""

MISSING_REPORTS_SQL = f"""
WITH {LISTED_FILES_CTE},
k AS (
  SELECT DISTINCT country, company_code, scenario, report_month FROM listed_parts
  WHERE scenario IN ('Actuals', 'LE0') AND company_code IS NOT NULL AND report_month IS NOT NULL
),
b AS (
  SELECT country, company_code, scenario, min(report_month) AS first_month, max(report_month) AS last_month
  FROM k GROUP BY ALL
),
m AS (
  SELECT b.*, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM b
)
SELECT country, company_code, scenario, missing_month, first_month, last_month FROM m
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.country = m.country AND k.company_code = m.company_code
                  AND k.scenario = m.scenario AND k.report_month = m.missing_month)
"""

UPLOAD_LATENCY_SQL = f"""
WITH {LISTED_FILES_CTE}
SELECT country, scenario, company_code, report_month, count(*) AS n_uploads,
       min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload,
       CAST(floor((epoch(min(uploaded_at)) - epoch(CAST(report_month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400) AS INTEGER) AS days_after_close
FROM listed_parts WHERE report_month IS NOT NULL
GROUP BY country, scenario, company_code, report_month
"""

_COMP_SUMS = ", ".join(f"CAST(sum({c}) AS DECIMAL(38,4)) AS {c}" for c in COMPONENTS)
LATE_RESTATEMENTS_SQL = with_ledger(f"""
SELECT country, report_month, date,
       CAST(datediff('month', date, report_month) AS INTEGER) AS months_back,
       count(*) AS n_lines, {_COMP_SUMS}
FROM (
  SELECT *, CASE WHEN TRY_CAST(regexp_extract(file_name, '^([0-9]{{2}})-([0-9]{{4}})', 1) AS INTEGER) BETWEEN 1 AND 12
       THEN make_date(CAST(regexp_extract(file_name, '^([0-9]{{2}})-([0-9]{{4}})', 2) AS INTEGER),
                      CAST(regexp_extract(file_name, '^([0-9]{{2}})-([0-9]{{4}})', 1) AS INTEGER), 1) END AS report_month
  FROM clean_ledger WHERE scenario = 'Actuals'
) s
WHERE report_month IS NOT NULL AND date < report_month
GROUP BY country, report_month, date
""")

_DIMS_FILLED = ", ".join(f"coalesce({c}, 0) AS {c}" for c in COMPONENTS)
REUPLOAD_CHANGES_SQL = f"""
WITH ranked AS (
  SELECT file_id, path,
         row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) AS r,
         count(*) OVER (PARTITION BY path) AS n
  FROM report_files WHERE list_contains(sheet_names, 'Data')
),
pair AS (SELECT * FROM ranked WHERE n >= 2 AND r <= 2),
d AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT l.*, p.path, p.r, row_number() OVER (PARTITION BY l.file_id, l.row_no) AS dup
    FROM report_lines l JOIN pair p USING (file_id)
    WHERE l.company_name IS DISTINCT FROM 'Result') WHERE dup = 1
  AND coalesce({_PERIOD_OK.format(c='fiscal_year_period')}, false)
),
c AS (
  SELECT path, r, coalesce(ship_to_party, '0') AS ship_to_party, coalesce(material, '0') AS material,
         make_date(CAST(rpad(split_part(trim(fiscal_year_period), '.', 2), 4, '0') AS INTEGER),
                   CAST(split_part(trim(fiscal_year_period), '.', 1) AS INTEGER), 1) AS date,
         {_DIMS_FILLED}
  FROM d
),
s AS (
  SELECT path, r, ship_to_party, material, date, {_COMP_SUMS} FROM c GROUP BY ALL
)
SELECT coalesce(n.path, o.path) AS path, coalesce(n.ship_to_party, o.ship_to_party) AS ship_to_party,
       coalesce(n.material, o.material) AS material, coalesce(n.date, o.date) AS date,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {", ".join(f"o.{c} AS old_{c}" for c in COMPONENTS)},
       {", ".join(f"n.{c} AS new_{c}" for c in COMPONENTS)}
FROM (SELECT * FROM s WHERE r = 1) n FULL OUTER JOIN (SELECT * FROM s WHERE r = 2) o
  ON n.path = o.path AND n.ship_to_party = o.ship_to_party AND n.material = o.material AND n.date = o.date
WHERE o.path IS NULL OR n.path IS NULL OR {" OR ".join(f"n.{c} <> o.{c}" for c in COMPONENTS)}
"""

ROW_AUDIT_SQL = with_ledger("""
SELECT 'raw' AS step, 1 AS step_order, (SELECT count(*) FROM report_lines) AS n_rows
UNION ALL SELECT 'distinct_rows', 2, (SELECT count(*) FROM distinct_lines)
UNION ALL SELECT 'detail', 3, (SELECT count(*) FROM distinct_lines WHERE company_name IS DISTINCT FROM 'Result')
UNION ALL SELECT 'current_upload', 4, (SELECT count(*) FROM current_details)
UNION ALL SELECT 'period_ok', 5, (SELECT count(*) FROM clean_ledger)
UNION ALL SELECT 'actuals', 6, (SELECT count(*) FROM clean_ledger WHERE scenario = 'Actuals')
UNION ALL SELECT 'panel', 7, (SELECT count(*) FROM (SELECT DISTINCT country, date, ship_to_party, material
                                                   FROM clean_ledger WHERE scenario = 'Actuals'))
""")
