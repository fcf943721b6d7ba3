"""Date helpers used by exports and date-keyed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date key formats used by the ledger tables and exports.
DATE_KEY = "yyyyMMdd"
MONTH_KEY = "yyyyMM"
ISO_DATE = "yyyy-MM-dd"


def format_date_key(date: Column, pattern: str = DATE_KEY) -> Column:
    """Render a date as ``yyyyMMdd`` (first of month for month dates), ``yyyyMM`` or ISO text."""
    return F.date_format(date, pattern)


def parse_date(text: Column, pattern: str = DATE_KEY, to_month: bool = False) -> Column:
    """Parse date text in a fixed pattern, NULL when it does not parse; optionally the month start."""
    d = F.try_to_date(text, pattern)
    return F.trunc(d, "month") if to_month else d


def add_days(text: Column, days: int, pattern_in: str = ISO_DATE, pattern_out: str = ISO_DATE) -> Column:
    """Parse, add a signed number of days, and format again."""
    return F.date_format(F.date_add(F.try_to_date(text, pattern_in), days), pattern_out)
