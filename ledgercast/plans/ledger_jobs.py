"""Jobs that list uploads, build the clean ledger and the monthly panels.

Each job takes a session and the folder of stored tables and returns a lazy
DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgercast.operators import panel, uploads
from ledgercast.operators.ledger import clean_ledger as build_clean_ledger
from ledgercast.operators.ledger import of_scenario
from ledgercast.plans.ledger_sql import CLEAN_LEDGER_SQL as _CLEAN_LEDGER_SQL
from ledgercast.plans.ledger_sql import panel_cte, with_ledger
from ledgercast.schema import COMPONENTS
from ledgercast.sources.tables import Tables


def clean_ledger(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Detail rows of current uploads, dated, with provenance and blanks filled; all, or those that ``where`` selects."""
    t = Tables(spark, root)
    return build_clean_ledger(t.report_files, t.report_lines, where)


def list_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Every upload with country, scenario, report month, file name and current flag."""
    return uploads.list_report_files(Tables(spark, root).report_files)


def select_report_files(spark: SparkSession, root: str, country: str = "US",
                        scenario: str | None = None, file_name: str | None = None,
                        offset: int = 0, limit: int | None = None) -> DataFrame:
    """Uploads of one country (optionally scenario and file), sorted and sliced."""
    return uploads.select_report_files(Tables(spark, root).report_files, country, scenario,
                                       file_name, offset, limit)


def prepare_panel(spark: SparkSession, root: str, scenario: str = "Actuals") -> DataFrame:
    """Every measure summed per country, month, customer and material of one scenario."""
    return panel.monthly_panel(clean_ledger(spark, root, of_scenario(scenario)), scenario)


def scenario_panel(spark: SparkSession, root: str) -> DataFrame:
    """The four components summed per scenario, country, month, customer and material."""
    return panel.scenario_panel(clean_ledger(spark, root))


CLEAN_LEDGER_SQL = _CLEAN_LEDGER_SQL

LIST_REPORT_FILES_SQL = with_ledger("""
SELECT f.file_id, split_part(f.path, '/', 1) AS country, split_part(f.path, '/', 2) AS scenario,
       regexp_extract(f.path, '^[^/]*/[^/]*/(.*)$', 1) AS file_name,
       CASE WHEN regexp_matches(regexp_extract(f.path, '^[^/]*/[^/]*/(.*)$', 1), '[(][^()]*[)]')
            THEN regexp_extract(regexp_extract(f.path, '^[^/]*/[^/]*/(.*)$', 1), '[(]([^()]*)[)][^()]*$', 1) END AS company_code,
       CASE WHEN TRY_CAST(regexp_extract(regexp_extract(f.path, '^[^/]*/[^/]*/(.*)$', 1), '^([0-9]{2})-([0-9]{4})', 1) AS INTEGER) BETWEEN 1 AND 12
            THEN make_date(CAST(regexp_extract(regexp_extract(f.path, '^[^/]*/[^/]*/(.*)$', 1), '^([0-9]{2})-([0-9]{4})', 2) AS INTEGER),
                           CAST(regexp_extract(regexp_extract(f.path, '^[^/]*/[^/]*/(.*)$', 1), '^([0-9]{2})-([0-9]{4})', 1) AS INTEGER), 1) END AS report_month,
       f.uploaded_at,
       coalesce(list_contains(f.sheet_names, 'Data'), false) AS has_data,
       f.file_id IN (SELECT file_id FROM current_uploads) AS is_current
FROM report_files f
""")

SELECT_REPORT_FILES_SQL = """
SELECT file_id, path, uploaded_at, CAST(row_number() OVER (ORDER BY path, file_id) AS INTEGER) AS position
FROM report_files WHERE split_part(path, '/', 1) = 'US'
"""

PREPARE_PANEL_SQL = with_ledger("SELECT * FROM panel", panel_cte("Actuals"))

_COMP_SUMS = ", ".join(f"CAST(sum({c}) AS DECIMAL(38,4)) AS {c}" for c in COMPONENTS)
SCENARIO_PANEL_SQL = with_ledger(f"""
SELECT scenario, country, date, ship_to_party, material, {_COMP_SUMS}
FROM clean_ledger GROUP BY scenario, country, date, ship_to_party, material
""")
