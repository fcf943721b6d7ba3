"""Data-quality checks over raw report rows, uploads and the clean ledger.

Every check is a grouped aggregation or a row filter that Spark runs
partially before its shuffle; checks that emit one row per broken rule stack
the rules into rows with a generator rather than joining per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions import paths
from ledgercast.functions.periods import parse_fiscal_period
from ledgercast.operators.joins import broadcast_within
from ledgercast.operators.ledger import clean_lines, detail_rows, distinct_lines
from ledgercast.operators.uploads import current_uploads, has_data_sheet, list_report_files
from ledgercast.schema import COMPONENTS, COST_LINES, MEASURES, SUM_TYPE

NULL_SHARE_LIMIT = 0.3


def parse_fiscal_periods(lines: DataFrame) -> DataFrame:
    """Each distinct raw period text with its month, validity and row count.

    Rows are counted per text first, so parsing runs once per distinct text.
    """
    counts = (lines.where(F.col("fiscal_year_period").isNotNull())
              .groupBy(F.col("fiscal_year_period").alias("raw_period"))
              .agg(F.count("*").alias("n_rows")))
    date = parse_fiscal_period(F.col("raw_period"))
    return counts.select("raw_period", date.alias("period_date"),
                         date.isNotNull().alias("valid"), "n_rows")


def null_profile(lines: DataFrame, limit: float = NULL_SHARE_LIMIT) -> DataFrame:
    """Share of NULL cells in every column, with the sparse-column keep flag."""
    cols = lines.columns
    counts = lines.agg(F.count("*").alias("__n"),
                       *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}")
                         for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', __null_{i}" for i, c in enumerate(cols))
    long = counts.select("__n", F.expr(f"stack({len(cols)}, {pairs}) as (column_name, n_null)"))
    share = F.col("n_null") / F.col("__n")
    return long.select("column_name", "n_null", share.alias("null_share"),
                       (share <= F.lit(limit)).alias("kept"))


def duplicate_line_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload with repeated sheet rows: all rows, distinct rows and repeats."""
    per_row = lines.groupBy("file_id", "row_no").agg(F.count("*").alias("copies"))
    per_file = (per_row.groupBy("file_id")
                .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_distinct"))
                .where(F.col("n_rows") > F.col("n_distinct")))
    return (per_file.join(files.select("file_id", "path"), "file_id", "left")
            .select("file_id", "path", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))


def customer_id_repair(lines: DataFrame) -> DataFrame:
    """Customer codes that lost their leading zeros, with the ten-digit repair.

    Rows are counted per customer code first; the short codes are then matched
    to the counted codes, a join of two aggregated tables.
    """
    counts = (detail_rows(lines).where(F.col("ship_to_party").isNotNull())
              .groupBy("ship_to_party").agg(F.count("*").alias("n_rows")))
    short = (counts.where(F.col("ship_to_party").rlike(r"^[0-9]{1,9}\z"))
             .withColumn("repaired", F.lpad("ship_to_party", 10, "0")))
    seen = counts.select(F.col("ship_to_party").alias("repaired"), F.lit(True).alias("seen"))
    return (short.join(seen, "repaired", "left")
            .select("ship_to_party", "repaired", "n_rows",
                    F.coalesce("seen", F.lit(False)).alias("repaired_seen")))


def validate_report_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct detail row and broken shape rule, with the offending text."""
    known = broadcast_within(files.select("file_id", F.lit(True).alias("__known")), files)
    rows = distinct_lines(detail_rows(lines)).join(known, "file_id", "left")
    period_ok = parse_fiscal_period(F.col("fiscal_year_period")).isNotNull()
    customer_ok = (F.col("ship_to_party") == "#") | F.col("ship_to_party").rlike(r"^[0-9]{10}\z")
    material_ok = F.col("material").rlike(r"^[0-9A-Z-]{10}\z")
    any_null = F.lit(False)
    for c in COMPONENTS:
        any_null = any_null | F.col(c).isNull()
    checks = F.array(
        F.struct(F.lit("bad_period").alias("reason"),
                 (~F.coalesce(period_ok, F.lit(False))).alias("broken"),
                 F.col("fiscal_year_period").alias("value")),
        F.struct(F.lit("bad_customer").alias("reason"),
                 (~F.coalesce(customer_ok, F.lit(False))).alias("broken"),
                 F.col("ship_to_party").alias("value")),
        F.struct(F.lit("bad_material").alias("reason"),
                 (~F.coalesce(material_ok, F.lit(False))).alias("broken"),
                 F.col("material").alias("value")),
        F.struct(F.lit("null_component").alias("reason"), any_null.alias("broken"),
                 F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("orphan_file").alias("reason"), F.col("__known").isNull().alias("broken"),
                 F.lit(None).cast("string").alias("value")),
    )
    flagged = rows.select("file_id", "row_no", F.explode(F.filter(checks, lambda c: c["broken"]))
                          .alias("check"))
    return flagged.select("file_id", "row_no", F.col("check.reason").alias("reason"),
                          F.col("check.value").alias("value"))


def passing_report_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct detail rows that break none of the shape rules, unchanged."""
    broken = validate_report_lines(files, lines).select("file_id", "row_no").distinct()
    return distinct_lines(detail_rows(lines)).join(broken, ["file_id", "row_no"], "left_anti")


def reconcile_subtotals(lines: DataFrame) -> DataFrame:
    """Each workbook's subtotal row against the total of its detail rows, per measure."""
    rows = distinct_lines(lines)
    is_sub = F.col("company_name").eqNullSafe("Result")
    zero = F.lit(0).cast("decimal(24,4)")
    aggs = [F.count_if(is_sub).cast("int").alias("n_subtotals")]
    for i, m in enumerate(MEASURES):
        aggs.append(F.coalesce(F.sum(F.when(~is_sub, F.coalesce(F.col(m), zero))),
                               zero).cast(SUM_TYPE).alias(f"__d{i}"))
        aggs.append(F.sum(F.when(is_sub, F.coalesce(F.col(m), zero))).cast(SUM_TYPE)
                    .alias(f"__s{i}"))
    per_file = rows.groupBy("file_id").agg(*aggs)
    triples = ", ".join(f"'{m}', __d{i}, __s{i}" for i, m in enumerate(MEASURES))
    long = per_file.select("file_id", "n_subtotals", F.expr(
        f"stack({len(MEASURES)}, {triples}) as (measure, detail_total, subtotal)"))
    return long.select("file_id", "measure", "detail_total", "subtotal", "n_subtotals",
                       F.coalesce(F.col("subtotal") == F.col("detail_total"), F.lit(False))
                       .alias("matches"))


def ledger_identity_check(ledger: DataFrame) -> DataFrame:
    """Ledger lines whose P&L totals disagree with their parts, one row per failed rule."""
    cost_sum = F.col(COST_LINES[0])
    for c in COST_LINES[1:]:
        cost_sum = cost_sum + F.col(c)
    rules = [
        ("cost_lines", F.col("new_cogs"), cost_sum),
        ("net_revenue", F.col("new_net_revenue"), F.col("gross_revenue_usd") - F.col("discounts_usd")),
        ("gross_profit", F.col("gross_profit"), F.col("new_net_revenue") - F.col("new_cogs")),
        ("operating_income", F.col("operating_income"),
         F.col("gross_profit") - F.col("sga_total") + F.col("other_income_expense")),
    ]
    checks = F.array(*[F.struct(F.lit(name).alias("rule"),
                                actual.cast(SUM_TYPE).alias("actual"),
                                expected.cast(SUM_TYPE).alias("expected"))
                       for name, actual, expected in rules])
    flagged = ledger.select("file_id", "row_no", F.explode(
        F.filter(checks, lambda r: r["actual"] != r["expected"])).alias("r"))
    return flagged.select("file_id", "row_no", "r.rule", "r.actual", "r.expected")


def missing_reports(files: DataFrame, scenarios: tuple[str, ...] = ("Actuals", "LE0")) -> DataFrame:
    """Months without an upload between a company's first and last delivered month."""
    listed = (list_report_files(files)
              .where(F.col("scenario").isin(*scenarios) & F.col("company_code").isNotNull()
                     & F.col("report_month").isNotNull())
              .select("country", "company_code", "scenario", "report_month"))
    keys = ["country", "company_code", "scenario"]
    bounds = listed.groupBy(*keys).agg(F.min("report_month").alias("first_month"),
                                       F.max("report_month").alias("last_month"))
    months = bounds.select(*keys, "first_month", "last_month", F.explode(
        F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("missing_month"))
    present = listed.select(*keys, F.col("report_month").alias("missing_month")).distinct()
    return (months.join(present, [*keys, "missing_month"], "left_anti")
            .select(*keys, "missing_month", "first_month", "last_month"))


def upload_latency(files: DataFrame) -> DataFrame:
    """Days from month close to the first delivery of each report, and upload counts."""
    listed = list_report_files(files).where(F.col("report_month").isNotNull())
    per_report = (listed.groupBy("country", "scenario", "company_code", "report_month")
                  .agg(F.count("*").alias("n_uploads"),
                       F.min("uploaded_at").alias("first_upload"),
                       F.max("uploaded_at").alias("last_upload")))
    close_seconds = F.unix_date(F.add_months("report_month", 1)).cast("bigint") * 86400
    days = F.floor((F.unix_seconds("first_upload") - close_seconds) / 86400).cast("int")
    return per_report.withColumn("days_after_close", days)


def late_restatements(ledger: DataFrame) -> DataFrame:
    """Actuals lines dated before the month their workbook reports, totalled per month."""
    rm = paths.report_month(F.col("file_name"))
    rows = (ledger.where(F.col("scenario") == "Actuals")
            .withColumn("report_month", rm)
            .where(F.col("report_month").isNotNull() & (F.col("date") < F.col("report_month"))))
    return (rows.groupBy("country", "report_month", "date")
            .agg(F.count("*").alias("n_lines"),
                 *[F.sum(c).cast(SUM_TYPE).alias(c) for c in COMPONENTS])
            .select("country", "report_month", "date",
                    F.months_between("report_month", "date").cast("int").alias("months_back"),
                    "n_lines", *COMPONENTS))


def reupload_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What the current upload of a path changed against the upload just before it.

    Both uploads are cleaned by the ledger rules and summed per (customer,
    material, month) in one aggregation with a conditional sum per side; a
    side's sums are NULL exactly when the key is absent on that side.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy("path").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    ranked = (files.where(has_data_sheet())
              .withColumn("upload_rank", F.row_number().over(w))
              .withColumn("n_uploads", F.count("*").over(Window.partitionBy("path")))
              .where((F.col("n_uploads") >= 2) & (F.col("upload_rank") <= 2)))
    pair = broadcast_within(ranked.select(
        "file_id", "path", "upload_rank",
        paths.path_country(F.col("path")).alias("country"),
        paths.path_scenario(F.col("path")).alias("scenario"),
        paths.path_file_name(F.col("path")).alias("file_name")), files)
    rows = clean_lines(detail_rows(lines).join(pair, "file_id"), extra=["path", "upload_rank"])
    sides = {"new": 1, "old": 2}
    aggs = [F.sum(F.when(F.col("upload_rank") == rank, F.col(c))).cast(SUM_TYPE)
            .alias(f"{side}_{c}") for side, rank in sides.items() for c in COMPONENTS]
    sums = rows.groupBy("path", "ship_to_party", "material", "date").agg(*aggs)
    old_absent = F.col(f"old_{COMPONENTS[0]}").isNull()
    new_absent = F.col(f"new_{COMPONENTS[0]}").isNull()
    differs = F.lit(False)
    for c in COMPONENTS:
        differs = differs | (F.col(f"old_{c}") != F.col(f"new_{c}"))
    change = (F.when(old_absent, "added").when(new_absent, "removed")
              .when(differs, "changed"))
    return (sums.withColumn("change", change).where(F.col("change").isNotNull())
            .select("path", "ship_to_party", "material", "date", "change",
                    *[f"old_{c}" for c in COMPONENTS], *[f"new_{c}" for c in COMPONENTS]))


def row_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Row counts at each step from raw sheet rows to the actuals panel.

    The first six counts come from one aggregation over the distinct rows
    joined to the current uploads; the panel count is a grouped count.
    """
    from ledgercast.operators.ledger import clean_ledger, of_scenario
    from ledgercast.operators.panel import monthly_panel

    raw = lines.agg(F.count("*").alias("n")).select(F.lit("raw").alias("step"),
                                                    F.lit(1).alias("step_order"), "n")
    current = broadcast_within(current_uploads(files).select("file_id", "scenario"), files)
    flagged = (distinct_lines(lines.select("file_id", "row_no", "company_name",
                                           "fiscal_year_period"))
               .join(current.withColumn("__cur", F.lit(True)), "file_id", "left"))
    detail = ~F.col("company_name").eqNullSafe("Result")
    cur = detail & F.col("__cur").isNotNull()
    ok = cur & parse_fiscal_period(F.col("fiscal_year_period")).isNotNull()
    counts = flagged.agg(
        F.count("*").alias("distinct_rows"), F.count_if(detail).alias("detail"),
        F.count_if(cur).alias("current_upload"), F.count_if(ok).alias("period_ok"),
        F.count_if(ok & (F.col("scenario") == "Actuals")).alias("actuals"))
    middle = counts.select(F.expr(
        "stack(5, 'distinct_rows', 2, distinct_rows, 'detail', 3, detail, "
        "'current_upload', 4, current_upload, 'period_ok', 5, period_ok, "
        "'actuals', 6, actuals) as (step, step_order, n)"))
    panel = monthly_panel(clean_ledger(files, lines, of_scenario("Actuals")), measures=["new_cogs"]).agg(
        F.count("*").alias("n")).select(F.lit("panel").alias("step"), F.lit(7).alias("step_order"), "n")
    return (raw.unionByName(middle).unionByName(panel)
            .select("step", F.col("step_order").cast("int").alias("step_order"),
                    F.col("n").cast("bigint").alias("n_rows")))
