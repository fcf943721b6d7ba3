"""Forecast files written by scoring runs: cleaning, layouts and evaluation.

A forecast row is keyed by (source, origin_date, ship_to_party, material,
model_type, feature_forecasted, window_prediction), where the source is the
run file without its run-date prefix, so reruns of one country, company and
family share a source. Cleaning keeps the latest run's value per key with a
grouped ``max_by`` (partial aggregation, NULL keys grouped together), never a
sort of whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions import paths
from ledgercast.schema import COMPONENTS, HORIZONS, PANEL_KEYS, SERIES_KEYS

FORECAST_KEYS = ["source", "origin_date", "ship_to_party", "material", "model_type",
                 "feature_forecasted", "window_prediction"]


def with_forecast_keys(points: DataFrame) -> DataFrame:
    """Add country, source and origin_date to raw forecast rows."""
    return points.withColumns({
        "country": paths.forecast_country(F.col("run_file")),
        "source": paths.forecast_source(F.col("run_file")),
        "origin_date": F.date_from_unix_date(F.col("date").cast("int")),
        "window_prediction": F.col("window_prediction").cast("int"),
    })


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per forecast key: the value of the greatest scored_at.

    Exact repeats collapse in the same aggregation, so no separate distinct
    is needed.
    """
    return (rows.groupBy(*FORECAST_KEYS)
            .agg(F.max_by(F.struct("country", "forecast"), "scored_at").alias("__v"),
                 F.max("scored_at").alias("scored_at"))
            .select("__v.country", *FORECAST_KEYS, "__v.forecast", "scored_at"))


def clean_forecasts(points: DataFrame) -> DataFrame:
    """The latest run's forecast per key, origin dates restored, repeats dropped."""
    return latest_per_key(with_forecast_keys(points))


def _known_series(df: DataFrame) -> DataFrame:
    return df.where(F.col("ship_to_party").isNotNull() & F.col("material").isNotNull())


def forecast_wide(clean: DataFrame) -> DataFrame:
    """One row per origin, series, family and component with forecast_1..forecast_12."""
    keys = ["source", "country", "origin_date", "ship_to_party", "material", "model_type",
            "feature_forecasted"]
    return clean.groupBy(*keys).agg(
        *[F.max(F.when(F.col("window_prediction") == h, F.col("forecast"))).alias(f"forecast_{h}")
          for h in HORIZONS])


def publish_layout(clean: DataFrame) -> DataFrame:
    """One row per country, origin, series, family and window with a column per component."""
    rows = _known_series(clean)
    return (rows.groupBy("country",
                         F.date_format("origin_date", "yyyy-MM-dd").alias("file_date"),
                         "ship_to_party", "material", "model_type",
                         F.col("window_prediction").alias("forecast_window"))
            .agg(*[F.sum(F.when(F.col("feature_forecasted") == c, F.col("forecast"))).alias(c)
                   for c in COMPONENTS]))


def forecast_scenario(clean: DataFrame,
                      origins: tuple[str, ...] = ("2019-12-01", "2020-12-01")) -> DataFrame:
    """Forecasts made at the given origins as dated scenario rows per family and series."""
    rows = _known_series(clean).where(
        F.col("origin_date").isin(*[F.lit(o).cast("date") for o in origins]))
    dated = rows.withColumn("date", F.add_months("origin_date", F.col("window_prediction")))
    return (dated.groupBy("country", F.col("model_type").alias("type"), "date",
                          "ship_to_party", "material")
            .agg(*[F.sum(F.when(F.col("feature_forecasted") == c,
                                F.coalesce(F.col("forecast"), F.lit(0.0))).otherwise(0.0))
                   .alias(c) for c in COMPONENTS]))


def actual_components(panel: DataFrame) -> DataFrame:
    """The actuals panel's four components as (component, actual) rows."""
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in COMPONENTS)
    return panel.select("country", "date", "ship_to_party", "material",
                        F.expr(f"stack({len(COMPONENTS)}, {pairs}) as (component, actual)"))


def forecast_errors(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """Each forecast against the realised actual of its component in the month it targets."""
    rows = (_known_series(clean).where(F.col("forecast").isNotNull())
            .withColumn("target_month", F.add_months("origin_date", F.col("window_prediction"))))
    actual = actual_components(panel).select(
        "country", F.col("date").alias("target_month"), "ship_to_party", "material",
        F.col("component").alias("feature_forecasted"), "actual")
    joined = rows.join(actual, ["country", "target_month", "ship_to_party", "material",
                                "feature_forecasted"])
    return joined.select("source", "country", "origin_date", "ship_to_party", "material",
                         "model_type", "feature_forecasted", "window_prediction", "target_month",
                         "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error"))


def forecast_accuracy(errors: DataFrame) -> DataFrame:
    """RMSE, MAE, bias and R2 per country, family, component and horizon."""
    sq = F.col("error") * F.col("error")
    per = errors.groupBy("country", "model_type", "feature_forecasted", "window_prediction").agg(
        F.count("*").alias("n"), F.avg(sq).alias("__mse"), F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"), F.var_pop("actual").alias("__var"))
    return per.select(
        "country", "model_type", "feature_forecasted", "window_prediction", "n",
        F.sqrt("__mse").alias("rmse"), "mae", "bias",
        F.when(F.col("__var") != 0, 1 - F.col("__mse") / F.col("__var")).alias("r2"))


def accuracy_by_origin(errors: DataFrame) -> DataFrame:
    """RMSE, MAE, bias and weighted percentage error per country, family, component and origin month.

    Only finite errors count. ``n_horizons`` tells how many horizons have been
    realised; late origins have few.
    """
    finite = F.col("error").isNotNull() & ~F.isnan("error") & (F.abs("error") < float("inf"))
    per = errors.where(finite).groupBy("country", "model_type", "feature_forecasted", "origin_date").agg(
        F.count("*").alias("n"), F.countDistinct("window_prediction").cast("int").alias("n_horizons"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"), F.sum(F.abs("error")).alias("__off"), F.sum(F.abs("actual")).alias("__size"))
    return per.withColumn("wape", F.when(F.col("__size") != 0, F.col("__off") / F.col("__size"))).drop("__off", "__size")


def _family_values(clean: DataFrame) -> DataFrame:
    return (_known_series(clean)
            .groupBy("country", "origin_date", "ship_to_party", "material", "feature_forecasted",
                     "window_prediction", "model_type")
            .agg(F.sum("forecast").alias("value")))


def forecast_ensemble(clean: DataFrame) -> DataFrame:
    """Mean and spread of the families' forecasts per series, origin, component and horizon."""
    fam = _family_values(clean)
    return (fam.groupBy("country", "origin_date", "ship_to_party", "material", "feature_forecasted",
                        "window_prediction")
            .agg(F.count("value").cast("int").alias("n_families"),
                 F.avg("value").alias("ensemble"),
                 (F.max("value") - F.min("value")).alias("spread")))


def forecast_revision(clean: DataFrame) -> DataFrame:
    """How forecasts for one target month moved across origins, per series, family and component."""
    rows = (_known_series(clean).where(F.col("forecast").isNotNull())
            .groupBy("country", "origin_date", "ship_to_party", "material", "model_type",
                     "feature_forecasted", "window_prediction")
            .agg(F.sum("forecast").alias("value"))
            .withColumn("target_month", F.add_months("origin_date", F.col("window_prediction"))))
    per = rows.groupBy("country", "ship_to_party", "material", "model_type", "feature_forecasted",
                       "target_month").agg(
        F.count("*").cast("int").alias("n_origins"),
        F.min_by("value", "origin_date").alias("first_forecast"),
        F.max_by("value", "origin_date").alias("last_forecast"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    return per.select("country", "ship_to_party", "material", "model_type", "feature_forecasted",
                      "target_month", "n_origins", "first_forecast", "last_forecast",
                      (F.col("last_forecast") - F.col("first_forecast")).alias("revision"),
                      "low", "high")


def forecast_completeness(clean: DataFrame) -> DataFrame:
    """Series scored and series with all twelve horizons per source, origin, family and component."""
    group = ["source", "country", "origin_date", "model_type", "feature_forecasted"]
    filled = F.col("forecast").isNotNull() & F.col("window_prediction").between(1, 12)
    per_series = clean.groupBy(*group, "ship_to_party", "material").agg(
        F.countDistinct(F.when(filled, F.col("window_prediction"))).alias("__filled"),
        F.count_if(F.col("forecast").isNull()).alias("__nulls"),
        F.max("window_prediction").alias("__maxw"))
    return per_series.groupBy(*group).agg(
        F.count("*").alias("n_series"),
        F.count_if(F.col("__filled") == len(HORIZONS)).alias("n_complete"),
        F.sum("__nulls").alias("n_null_forecasts"),
        F.max("__maxw").cast("int").alias("max_window"))


def component_rows(panel: DataFrame) -> DataFrame:
    """The panel's components as rows: series, date, feature_forecasted and amount."""
    stack = ", ".join(f"'{c}', {c}" for c in COMPONENTS)
    return panel.select(*PANEL_KEYS, F.expr(f"stack({len(COMPONENTS)}, {stack}) as (feature_forecasted, amount)"))


def forecast_skill(errors: DataFrame, panel: DataFrame) -> DataFrame:
    """RMSE against that of repeating last year's value of the same month; positive skill means the models are better.

    Forecasts of months without a value a year before are left out of both.
    """
    rows = errors.where(F.col("window_prediction").between(1, 12) & (F.abs("error") < float("inf")))
    last_year = component_rows(panel).select(*SERIES_KEYS, "feature_forecasted", F.add_months("date", 12).alias("target_month"),
                                             F.col("amount").cast("double").alias("naive"))
    both = rows.join(last_year, [*SERIES_KEYS, "feature_forecasted", "target_month"])
    naive_error = F.col("naive") - F.col("actual")
    return (both.groupBy("country", "model_type", "feature_forecasted", "window_prediction")
            .agg(F.count("*").alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
                 F.sqrt(F.avg(naive_error * naive_error)).alias("naive_rmse"))
            .withColumn("skill", F.when(F.col("naive_rmse") != 0, 1 - F.col("rmse") / F.col("naive_rmse"))))


def year_end_outlook(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """Full-year results: actuals up to the origin and forecasts for every month after it.

    The outlook year is that of the month after the origin. A series counts once
    it has a forecast for each of the year's open months; those of several sources add up.
    """
    keys = [*SERIES_KEYS, "origin_date", "model_type", "feature_forecasted"]
    first_open = F.add_months("origin_date", 1)
    is_open = F.col("window_prediction").between(1, 13 - F.month(first_open))
    rows = _known_series(clean).where(F.col("feature_forecasted").isin(COMPONENTS) & (F.abs("forecast") < float("inf")) & is_open)
    rest = (rows.groupBy(*keys).agg(F.sum("forecast").alias("forecast_rest"), F.countDistinct("window_prediction").alias("months"))
            .where(F.col("months") == 13 - F.month(first_open)).withColumn("outlook_year", F.year(first_open)))
    # every panel row counts for the outlook of its own year, up to the origin, and as prior year of the next
    amounts = component_rows(panel).select(
        *SERIES_KEYS, "feature_forecasted", "date", "amount",
        F.explode(F.array(F.year("date"), F.year("date") + 1)).alias("outlook_year"))
    joined = rest.join(amounts, [*SERIES_KEYS, "feature_forecasted", "outlook_year"], "left")
    same_year = F.year("date") == F.col("outlook_year")
    found = joined.groupBy(*keys, "outlook_year", "forecast_rest").agg(
        F.coalesce(F.sum(F.when(same_year & (F.col("date") <= F.col("origin_date")), F.col("amount"))).cast("double"),
                   F.lit(0.0)).alias("actual_to_date"),
        F.sum(F.when(~same_year, F.col("amount"))).cast("double").alias("prior_year"))
    return found.select("country", "origin_date", "ship_to_party", "material", "model_type", "feature_forecasted", "outlook_year",
                        "actual_to_date", "forecast_rest", (F.col("actual_to_date") + F.col("forecast_rest")).alias("outlook"),
                        "prior_year")


def long_forecasts(wide: DataFrame) -> DataFrame:
    """Wide forecast rows, given as a map from column name to text, as one row per horizon."""
    keys = ["source", "country", "origin_date", "ship_to_party", "material", "model_type", "feature_forecasted"]
    horizons = F.map_filter("cells", lambda name, _: name.rlike("^forecast_[0-9]+$"))
    return (wide.select("cells", F.explode(horizons).alias("name", "value"))
            .select(*[F.col("cells")[k].cast("date" if k == "origin_date" else "string").alias(k) for k in keys],
                    F.regexp_extract("name", "[0-9]+$", 0).cast("int").alias("window_prediction"),
                    F.col("value").cast("double").alias("forecast")))
