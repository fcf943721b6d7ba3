"""From raw `Data` sheet rows to the clean ledger.

The clean ledger holds the detail rows of the current upload of every report
path, with provenance from the path, the fiscal period parsed to a month,
NULL dimensions as '0' and blank measures as 0. Rows repeated with the same
``file_id`` and ``row_no`` are copies and count once.

Plan shape: the raw rows are filtered (subtotals out) and joined in place to
the current uploads, which are broadcast after a size check; invalid periods
are dropped; one shuffle on (file_id, row_no) removes copies. No other
exchange is needed before downstream aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgercast.functions.periods import is_fiscal_period, parse_fiscal_period
from ledgercast.operators.joins import broadcast_within
from ledgercast.operators.uploads import current_uploads
from ledgercast.schema import DIMENSIONS, MEASURES, SHEET_COLUMNS

LEDGER_COLUMNS = ["file_id", "row_no", "file_name", "scenario", "country", "date",
                  *DIMENSIONS, *MEASURES]


def detail_rows(lines: DataFrame) -> DataFrame:
    """Rows that are not subtotals: company_name other than 'Result', NULL included."""
    return lines.where(~F.col("company_name").eqNullSafe("Result"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Raw rows with copies (same file_id and row_no) counted once.

    Copies are numbered within their (file_id, row_no) key and the first is
    kept. The window sorts only by the two integer keys and computes one
    row number, where a grouped "first of every column" would evaluate one
    aggregate per column in a sort-based aggregation; columns that later
    steps do not use are pruned below the window. Spark can't move later
    filters below it, so callers filter the rows first.
    """
    w = Window.partitionBy("file_id", "row_no").orderBy(F.lit(1))
    return lines.withColumn("__copy", F.row_number().over(w)).where(F.col("__copy") == 1).drop("__copy")


def of_scenario(*names: str) -> Column:
    """Selects ledger rows of some scenarios."""
    return F.col("scenario").isin(*names)


def fill_blanks(df: DataFrame) -> DataFrame:
    """NULL dimensions become '0' and NULL measures 0, types unchanged."""
    return df.withColumns({
        **{d: F.coalesce(F.col(d), F.lit("0")) for d in DIMENSIONS},
        **{m: F.coalesce(F.col(m), F.lit(0).cast("decimal(24,4)")) for m in MEASURES},
    })


def current_detail_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Detail rows of current uploads with provenance, before period parsing."""
    current = broadcast_within(current_uploads(files), files)
    return detail_rows(lines).join(current.drop("path"), "file_id")


def clean_lines(rows: DataFrame, extra: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Parse periods, drop the unparseable ones, fill blanks and remove copies.

    ``extra`` names further columns of ``rows`` to carry along (such as the path).
    ``where`` selects clean rows before copies are removed, so that only selected
    rows are shuffled; copies are alike in every column.
    """
    period = F.col("fiscal_year_period")
    kept = fill_blanks(rows.where(is_fiscal_period(period)).withColumn("date", parse_fiscal_period(period)))
    if where is not None:
        kept = kept.where(where)
    return distinct_lines(kept).select(*LEDGER_COLUMNS, *(extra or []))


def clean_ledger(files: DataFrame, lines: DataFrame, where: Column | None = None) -> DataFrame:
    """The clean ledger, or the rows of it that ``where`` selects: one per (file_id, row_no) of current detail rows."""
    return clean_lines(current_detail_rows(files, lines), where=where)


def period_quarantine(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Current detail rows left out of the ledger because their period does not parse."""
    rows = current_detail_rows(files, lines)
    bad = rows.where(parse_fiscal_period(F.col("fiscal_year_period")).isNull())
    return (bad.select("file_id", "row_no", "file_name", "country", "scenario",
                       F.col("fiscal_year_period").alias("raw_period"))
            .dropDuplicates(["file_id", "row_no"]))


def staged_rows(files: DataFrame, lines: DataFrame, country: str = "US") -> DataFrame:
    """Raw detail rows of every upload of a country that has a `Data` sheet.

    Re-uploads are included; values stay exactly as stored. ``file_stem`` is
    the file name without its final extension.
    """
    from ledgercast.functions.paths import file_stem
    from ledgercast.operators.uploads import has_data_sheet, with_path_parts

    chosen = (with_path_parts(files)
              .where((F.col("country") == F.lit(country)) & has_data_sheet())
              .select("file_id", "country", file_stem(F.col("file_name")).alias("file_stem")))
    rows = detail_rows(lines).join(broadcast_within(chosen, files), "file_id")
    return distinct_lines(rows).select("file_id", "country", "file_stem", "row_no",
                                       *SHEET_COLUMNS)
