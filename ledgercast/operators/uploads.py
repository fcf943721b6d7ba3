"""Workbook uploads: listing, selection and the current upload of each path.

A report path can be uploaded more than once (a corrected re-upload). The
current upload of a path is, among its uploads whose workbook lists a ``Data``
sheet, the one with the greatest ``uploaded_at``, then the greatest
``file_id``. report_files has one row per workbook, so these are small
aggregations; the large report_lines table is only ever joined to their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions import paths
from ledgercast.operators.stats import global_row_number


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add country, scenario and file_name taken from the path segments."""
    return files.withColumns({
        "country": paths.path_country(F.col("path")),
        "scenario": paths.path_scenario(F.col("path")),
        "file_name": paths.path_file_name(F.col("path")),
    })


def has_data_sheet(sheet_names: str = "sheet_names"):
    return F.coalesce(F.array_contains(F.col(sheet_names), "Data"), F.lit(False))


def current_uploads(files: DataFrame) -> DataFrame:
    """One row per path: the current upload's file_id with its path parts.

    Expressed as a grouped ``max_by`` rather than a ranking window, so Spark
    runs a partial aggregation before the shuffle on path.
    """
    latest = (files.where(has_data_sheet())
              .groupBy("path")
              .agg(F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id")))
    return with_path_parts(latest).select("file_id", "path", "country", "scenario", "file_name")


def list_report_files(files: DataFrame) -> DataFrame:
    """Every upload with the provenance in its path and its current-upload flag."""
    current = current_uploads(files).select("file_id", F.lit(True).alias("is_current"))
    parts = with_path_parts(files)
    return (parts.join(current, "file_id", "left")
            .select(
                "file_id", "country", "scenario", "file_name",
                paths.company_code(F.col("file_name")).alias("company_code"),
                paths.report_month(F.col("file_name")).alias("report_month"),
                "uploaded_at",
                has_data_sheet().alias("has_data"),
                F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
            ))


def select_report_files(files: DataFrame, country: str = "US", scenario: str | None = None,
                        file_name: str | None = None, offset: int = 0,
                        limit: int | None = None) -> DataFrame:
    """Select uploads by exact path segments and take a slice of the sorted selection.

    The position is a global rank over (path, file_id), numbered per range of
    the sort order and offset by the sizes of the earlier ranges; the slice is
    the feature, used to resume a hand-restarted run. A selection with no
    match is an empty result.
    """
    parts = with_path_parts(files)
    cond = F.col("country") == F.lit(country)
    if scenario is not None:
        cond = cond & (F.col("scenario") == F.lit(scenario))
    if file_name is not None:
        cond = cond & (F.col("file_name") == F.lit(file_name))
    chosen = parts.where(cond).select("file_id", "path", "uploaded_at")
    ranked = global_row_number(chosen, ["path", "file_id"])
    out = ranked.where(F.col("position") > offset)
    if limit is not None:
        out = out.where(F.col("position") <= offset + limit)
    return out
