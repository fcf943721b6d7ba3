"""Column expressions for fiscal periods and report months.

A fiscal period is written ``M.YYYY``. Workbooks read as numbers lose the
trailing zero of the year (``1.2020`` becomes ``1.202``), so the year text is
right-padded with zeros to four characters. All functions return Spark Column
expressions and run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^[0-9]+\.[0-9]+\z"
#: Month 1 to 12, and a year of up to four digits that are not all zero.
VALID_PERIOD = r"^0*(1[0-2]|[1-9])\.(?!0+\z)[0-9]{1,4}\z"
WHITE_SPACE = " \t\n\v\f\r"


def _period_parts(period: Column) -> tuple[Column, Column, Column]:
    text = F.trim(period, F.lit(WHITE_SPACE))
    shaped = text.rlike(PERIOD_PATTERN)
    month_text = F.split_part(text, F.lit("."), F.lit(1))
    year_text = F.split_part(text, F.lit("."), F.lit(2))
    return shaped, month_text, year_text


def period_month(period: Column) -> Column:
    """Month number of a fiscal period text, NULL when it does not parse."""
    shaped, month_text, _ = _period_parts(period)
    month = month_text.try_cast("int")
    return F.when(shaped & month.between(1, 12), month)


def period_year(period: Column) -> Column:
    """Repaired four-digit year of a fiscal period text, NULL when invalid."""
    shaped, _, year_text = _period_parts(period)
    return F.when(shaped & (F.length(year_text) <= 4),
                  F.rpad(year_text, 4, "0").try_cast("int"))


def is_fiscal_period(period: Column) -> Column:
    """Whether a text is a fiscal period; a single match, cheap enough for every raw row."""
    return F.trim(period, F.lit(WHITE_SPACE)).rlike(VALID_PERIOD)


def parse_fiscal_period(period: Column) -> Column:
    """First day of the month of a ``M.YYYY`` fiscal period, NULL when invalid.

    The text is trimmed; it must be digits, one dot, digits; the month must be
    1..12 and the year text at most four characters, right-padded with '0'.
    A year that pads to 0 is no calendar date and counts as not parseable.
    """
    _, month_text, year_text = _period_parts(period)
    return F.when(is_fiscal_period(period),
                  F.make_date(F.rpad(year_text, 4, "0").try_cast("int"), month_text.try_cast("int"), F.lit(1)))


def format_fiscal_period(date: Column) -> Column:
    """Render a month as ``M.YYYY`` with no zero padding of the month."""
    return F.concat_ws(".", F.month(date).cast("string"), F.year(date).cast("string"))


def month_index(date: Column) -> Column:
    """Months since year 0, so calendar month distances are differences."""
    return F.year(date) * 12 + F.month(date) - 1


def two_digit_month(date: Column) -> Column:
    """Month of a date as '01'..'12'."""
    return F.date_format(date, "MM")
