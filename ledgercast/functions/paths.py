"""Column expressions that read provenance out of report and forecast paths.

Report paths look like ``COUNTRY/SCENARIO/MM-YYYY COUNTRY SCENARIO Profit &
Loss detail (CODE).xlsm``. Path segments are taken positionally, never by
searching for a country name anywhere in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment(path: Column, n: int) -> Column:
    """The n-th '/'-separated segment (1-based)."""
    return F.split_part(path, F.lit("/"), F.lit(n))


def path_country(path: Column) -> Column:
    return path_segment(path, 1)


def path_scenario(path: Column) -> Column:
    return path_segment(path, 2)


def path_file_name(path: Column) -> Column:
    """Everything after the second '/', which may itself hold spaces, '&' and brackets."""
    return F.regexp_extract(path, r"^[^/]*/[^/]*/(.*)$", 1)


def file_stem(file_name: Column) -> Column:
    """File name without its final extension."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def report_month(file_name: Column) -> Column:
    """First day of the month written as the leading ``MM-YYYY`` of a file name."""
    month = F.regexp_extract(file_name, r"^([0-9]{2})-([0-9]{4})", 1).try_cast("int")
    year = F.regexp_extract(file_name, r"^([0-9]{2})-([0-9]{4})", 2).try_cast("int")
    return F.when(month.between(1, 12) & (year >= 1), F.make_date(year, month, F.lit(1)))


def company_code(file_name: Column) -> Column:
    """Text inside the last pair of round brackets, NULL when there is none."""
    code = F.regexp_extract(file_name, r"\(([^()]*)\)[^()]*$", 1)
    return F.when(file_name.rlike(r"\([^()]*\)"), code)


def forecast_country(run_file: Column) -> Column:
    """Country segment of ``forecasts/COUNTRY/YYMMDD_forecast_CODE_FAMILY.parquet``."""
    return F.regexp_extract(run_file, r"forecasts/([^/]*)", 1)


def forecast_source(run_file: Column) -> Column:
    """Run file without the ``YYMMDD_`` run-date prefix of its file name."""
    return F.regexp_replace(run_file, r"(^|/)[0-9]{6}_([^/]*)$", "$1$2")
