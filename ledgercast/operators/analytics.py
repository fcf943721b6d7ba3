"""Management reports over the clean ledger and the actuals panel.

All reports are grouped aggregations (partial before the shuffle) followed by
per-series or per-country windows over already aggregated rows, whose
partitions hold at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgercast.functions.periods import month_index, two_digit_month
from ledgercast.operators.joins import broadcast_within, checked_broadcast
from ledgercast.operators.stats import exact_group_median, top_k_per_group
from ledgercast.schema import COMPONENTS, COST_LINES, MEASURES, SERIES_KEYS, SUM_TYPE


def _actuals(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("scenario") == "Actuals")


def _share(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def top_materials(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k materials with the highest third-party net revenue per country and year."""
    per = (_actuals(ledger).groupBy("country", F.year("date").alias("year"), "material")
           .agg(F.sum("n3p_net_revenue").cast(SUM_TYPE).alias("revenue")))
    totals = per.groupBy("country", "year").agg(F.sum("revenue").alias("__total"))
    order = [F.col("revenue").desc(), F.col("material").asc()]
    ranked = top_k_per_group(per, ["country", "year"], order, k, bucket_keys=["material"])
    return (ranked.join(totals, ["country", "year"])
            .select("country", F.col("year").cast("int").alias("year"), "rank", "material",
                    "revenue", _share(F.col("revenue"), F.col("__total")).alias("share")))


def country_monthly_pnl(ledger: DataFrame) -> DataFrame:
    """Monthly P&L statement per country and company, every measure summed."""
    return (_actuals(ledger).groupBy("country", "company_code_id", "date")
            .agg(F.count("*").alias("n_lines"),
                 F.countDistinct("ship_to_party").alias("n_customers"),
                 *[F.sum(m).cast(SUM_TYPE).alias(m) for m in MEASURES]))


def margin_by_material(ledger: DataFrame) -> DataFrame:
    """Yearly quantity, revenue, cost and reported gross margin per country and material."""
    per = (_actuals(ledger).groupBy("country", "material", F.year("date").cast("int").alias("year"))
           .agg(F.sum("sales_qty_total_mt").cast(SUM_TYPE).alias("quantity"),
                F.sum("new_net_revenue").cast(SUM_TYPE).alias("revenue"),
                F.sum("new_cogs").cast(SUM_TYPE).alias("cogs"),
                F.sum("gross_profit").cast(SUM_TYPE).alias("gross_profit")))
    return per.withColumn("margin", _share(F.col("gross_profit"), F.col("revenue")))


def cost_structure(ledger: DataFrame) -> DataFrame:
    """Cost of goods sold broken into its thirteen cost lines per country and year."""
    per = (_actuals(ledger).groupBy("country", F.year("date").cast("int").alias("year"))
           .agg(F.sum("new_cogs").cast(SUM_TYPE).alias("cogs"),
                *[F.sum(c).cast(SUM_TYPE).alias(c) for c in COST_LINES]))
    pairs = ", ".join(f"'{c}', {c}" for c in COST_LINES)
    long = per.select("country", "year", "cogs",
                      F.expr(f"stack({len(COST_LINES)}, {pairs}) as (cost_line, amount)"))
    return long.select("country", "year", "cost_line", "amount", "cogs",
                       _share(F.col("amount"), F.col("cogs")).alias("share"))


def revenue_concentration(ledger: DataFrame) -> DataFrame:
    """Customer count, largest customer and concentration of 3P net revenue per country and month."""
    per_customer = (_actuals(ledger).where(~F.col("ship_to_party").isin("#", "0"))
                    .groupBy("country", "date", "ship_to_party")
                    .agg(F.sum("n3p_net_revenue").cast(SUM_TYPE).alias("revenue")))
    per_month = per_customer.groupBy("country", "date").agg(
        F.count("*").alias("n_customers"),
        F.sum("revenue").cast(SUM_TYPE).alias("total"),
        F.min_by("ship_to_party", F.struct((-F.col("revenue")).alias("r"),
                                           F.col("ship_to_party").alias("s"))).alias("top_customer"),
        F.max("revenue").alias("__top"),
        F.sum(F.col("revenue").cast("double") * F.col("revenue").cast("double")).alias("__sq"))
    total = F.col("total").cast("double")
    return per_month.select(
        "country", "date", "n_customers", "total", "top_customer",
        _share(F.col("__top"), F.col("total")).alias("top_share"),
        F.when(F.col("total") != 0, F.col("__sq") / (total * total)).alias("hhi"))


def approx_series_per_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (customer, material) series per scenario, country and month.

    A HyperLogLog++ sketch per group (relative standard error ``rsd``) keeps
    the aggregation state fixed in size however many lines a month holds.
    """
    return (ledger.groupBy("scenario", "country", "date")
            .agg(F.approx_count_distinct(F.struct("ship_to_party", "material"), rsd)
                 .cast("bigint").alias("n_series_approx"),
                 F.count("*").alias("n_lines")))


def _priced_actuals(ledger: DataFrame) -> DataFrame:
    return (_actuals(ledger)
            .where((F.col("sales_qty_total_mt") > 0) & (F.col("gross_revenue_usd") > 0))
            .withColumn("price", F.col("gross_revenue_usd").cast("double")
                        / F.col("sales_qty_total_mt").cast("double")))


def approx_price_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of price per ton per country and material."""
    return (_priced_actuals(ledger).groupBy("country", "material")
            .agg(F.count("*").alias("n_rows"),
                 F.percentile_approx("price", [0.5, 0.9], accuracy).alias("__q"))
            .select("country", "material", "n_rows",
                    F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def price_outliers(ledger: DataFrame, factor: float = 5.0, min_lines: int = 5) -> DataFrame:
    """Lines priced more than ``factor`` times away from their group's exact median price."""
    keys = ["country", "material", "year"]
    priced = _priced_actuals(ledger).withColumn("year", F.year("date").cast("int"))
    medians = exact_group_median(priced, keys, "price").where(F.col("n") >= min_lines)
    joined = priced.join(checked_broadcast(medians.select(*keys, F.col("median").alias("median_price"))),
                         keys)
    return (joined.where((F.col("price") > F.lit(factor) * F.col("median_price"))
                         | (F.col("price") < F.col("median_price") / F.lit(factor)))
            .select("file_id", "row_no", "country", "material", "year", "price", "median_price"))


def series_coverage(panel: DataFrame) -> DataFrame:
    """First and last month, months present and gaps of every actuals series."""
    idx = month_index(F.col("date"))
    prev = F.lag(idx, 1).over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    gaps = panel.select(*SERIES_KEYS, "date", (idx - prev - 1).alias("__gap"))
    per = gaps.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("first_month"), F.max("date").alias("last_month"),
        F.count("*").cast("int").alias("n_months"),
        F.coalesce(F.max("__gap"), F.lit(0)).cast("int").alias("longest_gap"))
    span = (month_index(F.col("last_month")) - month_index(F.col("first_month")) + 1).cast("int")
    return per.select(*SERIES_KEYS, "first_month", "last_month", "n_months",
                      span.alias("span_months"), (span - F.col("n_months")).alias("n_missing"),
                      "longest_gap", (F.col("n_months") >= 13).alias("full_year_lag"))


def rolling_12m_totals(panel: DataFrame) -> DataFrame:
    """Trailing twelve calendar month totals per series, for every month it has a row."""
    w = (Window.partitionBy(*SERIES_KEYS).orderBy(month_index(F.col("date")))
         .rangeBetween(-11, 0))
    return panel.select(
        "country", "date", "ship_to_party", "material",
        F.sum("new_net_revenue").over(w).cast(SUM_TYPE).alias("revenue_12m"),
        F.sum("new_cogs").over(w).cast(SUM_TYPE).alias("cogs_12m"),
        F.sum("sales_qty_total_mt").over(w).cast(SUM_TYPE).alias("quantity_12m"),
        F.count("*").over(w).cast("int").alias("months_in_window"))


def year_over_year_growth(ledger: DataFrame) -> DataFrame:
    """Growth of each component against the same calendar month a year before."""
    totals = (_actuals(ledger).groupBy("country", "date")
              .agg(*[F.sum(c).cast(SUM_TYPE).alias(c) for c in COMPONENTS]))
    pairs = ", ".join(f"'{c}', {c}" for c in COMPONENTS)
    long = totals.select("country", "date",
                         F.expr(f"stack({len(COMPONENTS)}, {pairs}) as (component, total)"))
    w = (Window.partitionBy("country", "component").orderBy(month_index(F.col("date")))
         .rangeBetween(-12, -12))
    prior = F.first("total").over(w)
    return (long.withColumn("prior", prior.cast(SUM_TYPE))
            .select("country", "date", "component", "total", "prior",
                    F.when(F.col("prior") != 0,
                           F.col("total").cast("double") / F.col("prior").cast("double") - 1)
                    .alias("growth")))


def _kept(kept_levels: DataFrame) -> DataFrame:
    return kept_levels.select("country", "level_kind", "level_value").distinct()


def kept_level_coverage(panel: DataFrame, kept_levels: DataFrame) -> DataFrame:
    """Share of panel rows and revenue covered by each country's kept materials and customers."""
    kinds = panel.select("country", "n3p_net_revenue", F.explode(F.array(
        F.struct(F.lit("material").alias("level_kind"), F.col("material").alias("level_value")),
        F.struct(F.lit("customer").alias("level_kind"), F.col("ship_to_party").alias("level_value")),
    )).alias("k")).select("country", "n3p_net_revenue", "k.level_kind", "k.level_value")
    kept = broadcast_within(_kept(kept_levels).withColumn("__kept", F.lit(True)), kept_levels)
    flagged = kinds.join(kept, ["country", "level_kind", "level_value"], "left")
    covered = F.col("__kept").isNotNull()
    per = flagged.groupBy("country", "level_kind").agg(
        F.count("*").alias("n_rows"), F.count_if(covered).alias("n_covered"),
        F.sum(F.when(covered, F.col("n3p_net_revenue"))).alias("__rev_cov"),
        F.sum("n3p_net_revenue").alias("__rev"),
        F.countDistinct(F.when(covered, F.col("level_value"))).cast("int").alias("n_levels_seen"))
    return per.select(
        "country", "level_kind", "n_rows", "n_covered",
        (F.col("n_covered") / F.col("n_rows")).alias("row_share"),
        _share(F.coalesce(F.col("__rev_cov"), F.lit(0)), F.col("__rev")).alias("revenue_share"),
        "n_levels_seen")


def bucket_levels(panel: DataFrame, kept_levels: DataFrame) -> DataFrame:
    """Replace materials and customers outside the kept lists by 'other'; add the month text."""
    kept = _kept(kept_levels)
    mats = broadcast_within(kept.where(F.col("level_kind") == "material")
                             .select("country", F.col("level_value").alias("material"),
                                     F.lit(True).alias("__km")), kept_levels)
    custs = broadcast_within(kept.where(F.col("level_kind") == "customer")
                              .select("country", F.col("level_value").alias("ship_to_party"),
                                      F.lit(True).alias("__kc")), kept_levels)
    joined = panel.join(mats, ["country", "material"], "left").join(
        custs, ["country", "ship_to_party"], "left")
    return joined.withColumns({
        "material_level": F.when(F.col("__km").isNotNull(), F.col("material")).otherwise("other"),
        "customer_level": F.when(F.col("__kc").isNotNull(), F.col("ship_to_party")).otherwise("other"),
        "month_level": two_digit_month(F.col("date")),
    }).drop("__km", "__kc")


INDICATOR_PREFIXES = {
    "material": "c_commercial_name_",
    "customer": "c_ship_",
    "month": "c_month_",
}


def fit_indicator_levels(panel: DataFrame, kept_levels: DataFrame) -> DataFrame:
    """Indicator levels of material, customer and month, the first sorted level dropped.

    Levels are counted per variable with one aggregation; the ranking window
    runs over distinct levels (at most eleven materials, five customers and
    twelve months per country), never over panel rows.
    """
    b = bucket_levels(panel, kept_levels)
    levels = b.select(F.explode(F.array(
        F.struct(F.lit("material").alias("variable"), F.col("material_level").alias("level")),
        F.struct(F.lit("customer").alias("variable"), F.col("customer_level").alias("level")),
        F.struct(F.lit("month").alias("variable"), F.col("month_level").alias("level")),
    )).alias("v")).groupBy("v.variable", "v.level").agg(F.count("*").alias("n_rows"))
    first = F.row_number().over(Window.partitionBy("variable").orderBy("level"))
    prefix = (F.when(F.col("variable") == "material", INDICATOR_PREFIXES["material"])
              .when(F.col("variable") == "customer", INDICATOR_PREFIXES["customer"])
              .otherwise(INDICATOR_PREFIXES["month"]))
    return (levels.withColumn("__r", first).where(F.col("__r") > 1)
            .select("variable", "level", F.concat(prefix, F.col("level")).alias("column_name"),
                    "n_rows"))


def price_volume_mix(panel: DataFrame) -> DataFrame:
    """Each country's yearly change in net revenue, split by its causes.

    A year is compared with the one before over the calendar months in which the
    country has rows in both. Series sold in one of the years only are business
    gained or lost, those sold in neither are other. For the rest, volume is the
    change if every series had grown alike, mix what the shift between series adds
    at old prices, and price the remainder.
    """
    months = panel.select("country", F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    common = months.join(months.withColumn("year", F.col("year") + 1), ["country", "year", "month"])
    # each row stands for its own year and, as the year before, for the next one
    sides = panel.select(*SERIES_KEYS, F.month("date").alias("month"), "new_net_revenue", "sales_qty_total_mt", F.explode(F.array(
        F.struct(F.year("date").alias("year"), F.lit(True).alias("now")),
        F.struct((F.year("date") + 1).alias("year"), F.lit(False).alias("now")))).alias("side")).select("*", "side.*")

    def total(column: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), F.lit(0)).cast(SUM_TYPE)

    series = (sides.join(common, ["country", "year", "month"]).groupBy(*SERIES_KEYS, "year")
              .agg(total("new_net_revenue", False).alias("r0"), total("new_net_revenue", True).alias("r1"),
                   total("sales_qty_total_mt", False).alias("q0"), total("sales_qty_total_mt", True).alias("q1")))
    sold_before, sold_now = F.col("q0") > 0, F.col("q1") > 0

    def change(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("r1") - F.col("r0"))), F.lit(0)).cast(SUM_TYPE)

    def of_both(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(sold_before & sold_now, value.cast("double"))), F.lit(0.0))

    at_old_prices = F.col("q1").cast("double") * F.col("r0").cast("double") / F.col("q0").cast("double")
    totals = series.groupBy("country", "year").agg(
        F.sum("r0").cast(SUM_TYPE).alias("prior_revenue"), F.sum("r1").cast(SUM_TYPE).alias("revenue"),
        change(~sold_before & sold_now).alias("gained"), change(sold_before & ~sold_now).alias("lost"),
        change(~sold_before & ~sold_now).alias("other"),
        *[of_both(F.col(c)).alias(c) for c in ("r0", "r1", "q0", "q1")], of_both(at_old_prices).alias("a"))
    alike = F.when(F.col("q0") > 0, F.col("r0") * F.col("q1") / F.col("q0")).otherwise(0.0)
    counted = common.groupBy("country", "year").agg(F.count("*").cast("int").alias("n_months"))
    return totals.join(counted, ["country", "year"]).select(
        "country", "year", "n_months", "prior_revenue", "revenue", "gained", "lost", "other",
        F.round(alike - F.col("r0"), 2).alias("volume"), F.round(F.col("a") - alike, 2).alias("mix"),
        F.round(F.col("r1") - F.col("a"), 2).alias("price"))
