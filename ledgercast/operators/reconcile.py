"""Actuals against management estimates.

The reconciliation matches actuals with an estimate per (country, date,
customer, material, component) and keeps keys found on only one side. Rather
than a full outer join of two aggregated sides, both scenarios are summed in
one grouped aggregation with one conditional sum per side: a side's sum is
NULL exactly when it has no line for the key (ledger measures are never NULL).
That reads the ledger once and needs one shuffle, with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgercast.operators.stats import top_k_per_group
from ledgercast.schema import COMPONENT_LABELS, COMPONENTS, ESTIMATES, PANEL_KEYS, SUM_TYPE


def _side_sum(scenario: str, component: str, alias: str):
    return (F.sum(F.when(F.col("scenario") == F.lit(scenario), F.col(component)))
            .cast(SUM_TYPE).alias(alias))


def actuals_vs_estimate(ledger: DataFrame, estimate: str = "LE0",
                        since: str = "2018-01-01") -> DataFrame:
    """One row per key on either side with date >= since; NULL on the side lacking it."""
    est_col = estimate.lower()
    rows = ledger.where(F.col("scenario").isin("Actuals", estimate)
                        & (F.col("date") >= F.lit(since).cast("date")))
    sums = rows.groupBy(*PANEL_KEYS).agg(
        *[_side_sum("Actuals", c, f"a_{c}") for c in COMPONENTS],
        *[_side_sum(estimate, c, f"e_{c}") for c in COMPONENTS],
    )
    pairs = ", ".join(f"'{COMPONENT_LABELS[c]}', a_{c}, e_{c}" for c in COMPONENTS)
    return sums.select(
        *PANEL_KEYS,
        F.expr(f"stack({len(COMPONENTS)}, {pairs}) as (component, actuals, {est_col})"),
    )


def estimate_only_rows(reconciled: DataFrame, estimate: str = "LE0") -> DataFrame:
    """Keys present in the estimate only: the unmatched side of the reconciliation."""
    return (reconciled.where(F.col("actuals").isNull())
            .select(*PANEL_KEYS, "component", estimate.lower()))


def largest_estimate_misses(reconciled: DataFrame, year: int = 2021, k: int = 20) -> DataFrame:
    """The k series per (country, component) whose yearly estimate missed actuals most.

    The per-series totals are an aggregation; the top-k runs in two ranking
    stages (per hash bucket of series, then per group), so no task ranks all
    series of a large country.
    """
    zero = F.lit(0).cast(SUM_TYPE)
    yearly = (reconciled.where(F.year("date") == F.lit(year))
              .groupBy("country", "component", "ship_to_party", "material")
              .agg(F.sum(F.coalesce("actuals", zero)).cast(SUM_TYPE).alias("actual"),
                   F.sum(F.coalesce("le0", zero)).cast(SUM_TYPE).alias("estimate"))
              .withColumn("miss", (F.col("estimate") - F.col("actual")).cast(SUM_TYPE)))
    order = [F.abs(F.col("miss")).desc(), F.col("ship_to_party").asc(), F.col("material").asc()]
    ranked = top_k_per_group(yearly, ["country", "component"], order, k,
                             bucket_keys=["ship_to_party", "material"])
    return ranked.select("country", "component", "rank", "ship_to_party", "material",
                         "actual", "estimate", "miss")


def estimate_bias(ledger: DataFrame) -> DataFrame:
    """Bias and absolute percentage error of each estimate against actuals.

    Totals per (scenario, country, date) come from one aggregation; the actual
    totals are then joined to the estimate totals on (country, date). Both
    sides hold one row per country and month, so the join is small.
    """
    totals = (ledger.groupBy("scenario", "country", "date")
              .agg(*[F.sum(c).cast(SUM_TYPE).alias(c) for c in COMPONENTS]))
    stack = ", ".join(f"'{c}', {c}" for c in COMPONENTS)
    long = totals.select("scenario", "country", "date",
                         F.expr(f"stack({len(COMPONENTS)}, {stack}) as (component, total)"))
    actual = (long.where(F.col("scenario") == "Actuals")
              .select("country", "date", "component", F.col("total").alias("actual_total")))
    est = (long.where(F.col("scenario").isin(ESTIMATES))
           .select("country", F.col("scenario").alias("estimate"), "date", "component",
                   F.col("total").alias("estimate_total")))
    joined = est.join(actual, ["country", "date", "component"])
    bias = (F.col("estimate_total") - F.col("actual_total")).cast(SUM_TYPE)
    return joined.select(
        "country", "estimate", "date", "component", "actual_total", "estimate_total",
        bias.alias("bias"),
        F.when(F.col("actual_total") != 0,
               F.abs(bias).cast("double") / F.abs(F.col("actual_total")).cast("double"))
        .alias("ape"),
    )


def estimate_revision_path(ledger: DataFrame) -> DataFrame:
    """Each estimate's total per company, month and component, against the nearest earlier estimate there is."""
    keys = ["country", "company_code_id", "date"]
    totals = (ledger.where(F.col("scenario").isin(ESTIMATES)).groupBy(*keys, F.col("scenario").alias("estimate"))
              .agg(*[F.sum(c).cast(SUM_TYPE).alias(c) for c in COMPONENTS]))
    stack = ", ".join(f"'{c}', {c}" for c in COMPONENTS)
    long = totals.select(*keys, "estimate", F.expr(f"stack({len(COMPONENTS)}, {stack}) as (component, total)"))
    earlier = Window.partitionBy(*keys, "component").orderBy("estimate")  # LE0, LE2, LE3 follow each other
    return long.select(*keys, "component", "estimate", "total", F.lag("estimate").over(earlier).alias("previous_estimate"),
                       F.lag("total").over(earlier).alias("previous_total"),
                       (F.col("total") - F.lag("total").over(earlier)).cast(SUM_TYPE).alias("revision"))
