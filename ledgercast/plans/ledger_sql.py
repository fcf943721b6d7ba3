"""SQL statements (DuckDB dialect) of the clean ledger, used to test the Spark jobs.

The fragments are common table expressions over the stored tables
``report_files`` and ``report_lines``; the statements of single jobs build on
them with :func:`with_ledger`.
"""

from __future__ import annotations

from ledgercast.schema import DIMENSIONS, MEASURES

_DIMS = ",\n    ".join(f"coalesce({d}, '0') AS {d}" for d in DIMENSIONS)
_MEAS = ",\n    ".join(f"CAST(coalesce({m}, 0) AS DECIMAL(24,4)) AS {m}" for m in MEASURES)

# Current upload per path, copies of raw rows removed, and period parts.
CLEAN_LEDGER_CTES = f"""
current_uploads AS (
  SELECT file_id, path FROM (
    SELECT file_id, path,
           row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM report_files WHERE list_contains(sheet_names, 'Data')
  ) WHERE rn = 1
),
distinct_lines AS (
  SELECT * EXCLUDE (dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, row_no) AS dup FROM report_lines
  ) WHERE dup = 1
),
current_details AS (
  SELECT l.*, u.path, trim(l.fiscal_year_period) AS period_text
  FROM distinct_lines l JOIN current_uploads u USING (file_id)
  WHERE l.company_name IS DISTINCT FROM 'Result'
),
period_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(period_text, '[0-9]+[.][0-9]+')
         THEN TRY_CAST(split_part(period_text, '.', 1) AS INTEGER) END AS period_month,
    CASE WHEN regexp_full_match(period_text, '[0-9]+[.][0-9]+')
              AND length(split_part(period_text, '.', 2)) <= 4
         THEN CAST(rpad(split_part(period_text, '.', 2), 4, '0') AS INTEGER) END AS period_year
  FROM current_details
),
clean_ledger AS (
  SELECT file_id, row_no,
    regexp_extract(path, '^[^/]*/[^/]*/(.*)$', 1) AS file_name,
    split_part(path, '/', 2) AS scenario,
    split_part(path, '/', 1) AS country,
    make_date(period_year, period_month, 1) AS date,
    {_DIMS},
    {_MEAS}
  FROM period_parts
  WHERE period_month BETWEEN 1 AND 12 AND period_year >= 1
)"""


def with_ledger(body: str, extra_ctes: str = "") -> str:
    """A statement that can refer to ``clean_ledger`` and ``current_uploads``."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_LEDGER_CTES}{extra}\n{body}"


CLEAN_LEDGER_SQL = with_ledger("SELECT * FROM clean_ledger")


def panel_cte(scenario: str = "Actuals", name: str = "panel") -> str:
    """A CTE with the monthly panel of one scenario, every measure summed."""
    sums = ",\n    ".join(f"CAST(sum({m}) AS DECIMAL(38,4)) AS {m}" for m in MEASURES)
    return f"""{name} AS (
  SELECT country, date, ship_to_party, material,
    {sums}
  FROM clean_ledger WHERE scenario = '{scenario}'
  GROUP BY country, date, ship_to_party, material
)"""
