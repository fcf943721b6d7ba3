"""Jobs over the forecast files of scoring runs and the model registry.

Each job takes a session and the folder of stored tables and returns a lazy
DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import forecasts as fc
from ledgercast.operators import registry
from ledgercast.operators.panel import monthly_panel
from ledgercast.operators.ledger import of_scenario
from ledgercast.plans.ledger_jobs import clean_ledger
from ledgercast.plans.ledger_sql import panel_cte, with_ledger
from ledgercast.schema import COMPONENTS, HORIZONS
from ledgercast.session import store_path
from ledgercast.sources.files import read_named_csv, write_exact_csv
from ledgercast.sources.tables import Tables


def clean_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Latest run's forecast per key with origin dates restored."""
    return fc.clean_forecasts(Tables(spark, root).forecast_points)


def forecast_wide(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts laid out wide with forecast_1..forecast_12."""
    return fc.forecast_wide(clean_forecasts(spark, root))


def publish_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts pivoted to one column per component, as published."""
    return fc.publish_layout(clean_forecasts(spark, root))


def forecast_scenario(spark: SparkSession, root: str) -> DataFrame:
    """December 2019 and 2020 forecasts as dated scenario rows."""
    return fc.forecast_scenario(clean_forecasts(spark, root))


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each forecast against the realised actual of the month it targets."""
    panel = monthly_panel(clean_ledger(spark, root, of_scenario("Actuals")), "Actuals", measures=COMPONENTS)
    return fc.forecast_errors(clean_forecasts(spark, root), panel)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE, bias and R2 per family, component and horizon."""
    return fc.forecast_accuracy(forecast_errors(spark, root))


def forecast_vs_actual_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each family per origin month, to see whether model quality drifts."""
    return fc.accuracy_by_origin(forecast_errors(spark, root))


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Whether the models beat last year's value of the same month."""
    panel = monthly_panel(clean_ledger(spark, root, of_scenario("Actuals")), "Actuals", measures=COMPONENTS)
    return fc.forecast_skill(fc.forecast_errors(clean_forecasts(spark, root), panel), panel)


def year_end_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Expected full-year result per series: actuals so far and forecasts for the open months."""
    panel = monthly_panel(clean_ledger(spark, root, of_scenario("Actuals")), "Actuals", measures=COMPONENTS)
    return fc.year_end_outlook(clean_forecasts(spark, root), panel)


def read_wide_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The wide CSV export of the forecasts, written and read back as long rows."""
    path = store_path(spark, root, "forecasts_wide_csv")
    wide = forecast_wide(spark, root)
    write_exact_csv(wide, path)
    return fc.long_forecasts(read_named_csv(spark, path, wide.columns))


def forecast_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of the families' forecasts."""
    return fc.forecast_ensemble(clean_forecasts(spark, root))


def forecast_revision(spark: SparkSession, root: str) -> DataFrame:
    """How forecasts of one target month moved across origins."""
    return fc.forecast_revision(clean_forecasts(spark, root))


def forecast_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Scored and complete series per run source, origin, family and component."""
    return fc.forecast_completeness(clean_forecasts(spark, root))


def latest_models(spark: SparkSession, root: str) -> DataFrame:
    """Latest registered version of every model with tags and RMSE parsed."""
    return registry.latest_models(Tables(spark, root).model_registry)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Best family per scope, target and horizon by test RMSE."""
    return registry.model_leaderboard(latest_models(spark, root))


def rmse_history(spark: SparkSession, root: str) -> DataFrame:
    """Registered test RMSE from version to version."""
    return registry.rmse_history(Tables(spark, root).model_registry)


CLEAN_FORECASTS_CTE = """clean_forecasts AS (
  SELECT country, source, origin_date, ship_to_party, material, model_type, feature_forecasted,
         window_prediction, forecast, scored_at
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY source, origin_date, ship_to_party, material, model_type,
                          feature_forecasted, window_prediction
             ORDER BY scored_at DESC) AS rn
    FROM (
      SELECT DISTINCT regexp_extract(run_file, 'forecasts/([^/]*)', 1) AS country,
             regexp_replace(run_file, '(^|/)[0-9]{6}_([^/]*)$', '\\1\\2') AS source,
             CAST(DATE '1970-01-01' + CAST(date AS INTEGER) AS DATE) AS origin_date,
             ship_to_party, material, model_type, feature_forecasted,
             CAST(window_prediction AS INTEGER) AS window_prediction, forecast, scored_at
      FROM forecast_points) d
  ) r WHERE rn = 1
)"""


def _with_forecasts(body: str, extra: str = "") -> str:
    more = f",\n{extra}" if extra else ""
    return f"WITH {CLEAN_FORECASTS_CTE}{more}\n{body}"


CLEAN_FORECASTS_SQL = _with_forecasts("SELECT * FROM clean_forecasts")

FORECAST_WIDE_SQL = _with_forecasts(
    "SELECT source, country, origin_date, ship_to_party, material, model_type, feature_forecasted, "
    + ", ".join(f"max(forecast) FILTER (WHERE window_prediction = {h}) AS forecast_{h}" for h in HORIZONS)
    + " FROM clean_forecasts GROUP BY ALL")

PUBLISH_FORECASTS_SQL = _with_forecasts(
    "SELECT country, strftime(origin_date, '%Y-%m-%d') AS file_date, ship_to_party, material, model_type, "
    "window_prediction AS forecast_window, "
    + ", ".join(f"sum(forecast) FILTER (WHERE feature_forecasted = '{c}') AS {c}" for c in COMPONENTS)
    + " FROM clean_forecasts WHERE ship_to_party IS NOT NULL AND material IS NOT NULL GROUP BY ALL")

FORECAST_SCENARIO_CTE = ("forecast_scenario AS (\n  SELECT country, model_type AS type, "
                         "CAST(origin_date + to_months(window_prediction) AS DATE) AS date, ship_to_party, material, "
                         + ", ".join(f"CAST(coalesce(sum(coalesce(forecast, 0)) FILTER (WHERE feature_forecasted = '{c}'), 0) AS DOUBLE) AS {c}"
                                     for c in COMPONENTS)
                         + " FROM clean_forecasts WHERE ship_to_party IS NOT NULL AND material IS NOT NULL "
                           "AND origin_date IN (DATE '2019-12-01', DATE '2020-12-01') GROUP BY ALL\n)")

FORECAST_SCENARIO_SQL = _with_forecasts("SELECT * FROM forecast_scenario", FORECAST_SCENARIO_CTE)

_ACTUAL_LONG = "actual_long AS (\n  " + "\n  UNION ALL ".join(
    f"SELECT country, date, ship_to_party, material, '{c}' AS component, CAST({c} AS DOUBLE) AS actual FROM panel"
    for c in COMPONENTS) + "\n)"

_ERRORS_BODY = """SELECT f.source, f.country, f.origin_date, f.ship_to_party, f.material, f.model_type,
       f.feature_forecasted, f.window_prediction,
       CAST(f.origin_date + to_months(f.window_prediction) AS DATE) AS target_month,
       f.forecast, a.actual, f.forecast - a.actual AS error
FROM clean_forecasts f JOIN actual_long a
  ON a.country = f.country AND a.ship_to_party = f.ship_to_party AND a.material = f.material
 AND a.component = f.feature_forecasted AND a.date = f.origin_date + to_months(f.window_prediction)
WHERE f.forecast IS NOT NULL"""

FORECAST_ERRORS_SQL = with_ledger(_ERRORS_BODY, CLEAN_FORECASTS_CTE + ",\n" + panel_cte() + ",\n" + _ACTUAL_LONG)

FORECAST_ACCURACY_SQL = with_ledger(
    """SELECT country, model_type, feature_forecasted, window_prediction, count(*) AS n,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias,
       CASE WHEN var_pop(actual) <> 0 THEN 1 - avg(error * error) / var_pop(actual) END AS r2
FROM errors GROUP BY ALL""",
    CLEAN_FORECASTS_CTE + ",\n" + panel_cte() + ",\n" + _ACTUAL_LONG + f",\nerrors AS (\n{_ERRORS_BODY}\n)")

FORECAST_VS_ACTUAL_BY_ORIGIN_SQL = with_ledger(
    """SELECT country, model_type, feature_forecasted, origin_date, count(*) AS n,
       CAST(count(DISTINCT window_prediction) AS INTEGER) AS n_horizons,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias,
       CASE WHEN sum(abs(actual)) <> 0 THEN sum(abs(error)) / sum(abs(actual)) END AS wape
FROM errors WHERE isfinite(error) GROUP BY ALL""",
    CLEAN_FORECASTS_CTE + ",\n" + panel_cte() + ",\n" + _ACTUAL_LONG + f",\nerrors AS (\n{_ERRORS_BODY}\n)")

FORECAST_SKILL_SQL = with_ledger(
    """SELECT country, model_type, feature_forecasted, window_prediction, count(*) AS n, sqrt(avg(error * error)) AS rmse,
       sqrt(avg((naive - actual) * (naive - actual))) AS naive_rmse,
       CASE WHEN sqrt(avg((naive - actual) * (naive - actual))) <> 0
            THEN 1 - sqrt(avg(error * error)) / sqrt(avg((naive - actual) * (naive - actual))) END AS skill
FROM (SELECT e.*, a.actual AS naive FROM errors e JOIN actual_long a
        ON a.country = e.country AND a.ship_to_party = e.ship_to_party AND a.material = e.material
       AND a.component = e.feature_forecasted AND a.date = e.target_month - INTERVAL 12 MONTH
      WHERE isfinite(e.error) AND e.window_prediction BETWEEN 1 AND 12) s GROUP BY ALL""",
    CLEAN_FORECASTS_CTE + ",\n" + panel_cte() + ",\n" + _ACTUAL_LONG + f",\nerrors AS (\n{_ERRORS_BODY}\n)")

YEAR_END_OUTLOOK_SQL = with_ledger(
    """SELECT country, origin_date, ship_to_party, material, model_type, feature_forecasted, outlook_year, actual_to_date,
       forecast_rest, actual_to_date + forecast_rest AS outlook, prior_year
FROM (SELECT r.*,
        coalesce((SELECT sum(a.actual) FROM actual_long a WHERE a.country = r.country AND a.ship_to_party = r.ship_to_party
          AND a.material = r.material AND a.component = r.feature_forecasted
          AND year(a.date) = r.outlook_year AND a.date <= r.origin_date), 0) AS actual_to_date,
        (SELECT sum(a.actual) FROM actual_long a WHERE a.country = r.country AND a.ship_to_party = r.ship_to_party
          AND a.material = r.material AND a.component = r.feature_forecasted AND year(a.date) = r.outlook_year - 1) AS prior_year
      FROM rest r) s""",
    CLEAN_FORECASTS_CTE + ",\n" + panel_cte() + ",\n" + _ACTUAL_LONG + """,
rest AS (
  SELECT country, origin_date, ship_to_party, material, model_type, feature_forecasted,
         CAST(year(origin_date + INTERVAL 1 MONTH) AS INTEGER) AS outlook_year, sum(forecast) AS forecast_rest
  FROM clean_forecasts
  WHERE isfinite(forecast) AND ship_to_party IS NOT NULL AND material IS NOT NULL AND feature_forecasted IN ("""
    + ", ".join(f"'{c}'" for c in COMPONENTS) + """)
    AND window_prediction BETWEEN 1 AND 13 - month(origin_date + INTERVAL 1 MONTH)
  GROUP BY ALL HAVING count(DISTINCT window_prediction) = 13 - month(origin_date + INTERVAL 1 MONTH)
)""")

READ_WIDE_FORECASTS_SQL = (
    "SELECT source, country, origin_date, ship_to_party, material, model_type, feature_forecasted, "
    "CAST(h.n AS INTEGER) AS window_prediction, CASE h.n " + " ".join(f"WHEN {h} THEN forecast_{h}" for h in HORIZONS)
    + f" END AS forecast FROM ({FORECAST_WIDE_SQL}) w CROSS JOIN range(1, 13) h(n)")

FORECAST_ENSEMBLE_SQL = _with_forecasts("""
SELECT country, origin_date, ship_to_party, material, feature_forecasted, window_prediction,
       CAST(count(value) AS INTEGER) AS n_families, avg(value) AS ensemble, max(value) - min(value) AS spread
FROM (SELECT country, origin_date, ship_to_party, material, feature_forecasted, window_prediction, model_type,
             sum(forecast) AS value
      FROM clean_forecasts WHERE ship_to_party IS NOT NULL AND material IS NOT NULL GROUP BY ALL) s
GROUP BY ALL""")

FORECAST_REVISION_SQL = _with_forecasts("""
SELECT country, ship_to_party, material, model_type, feature_forecasted, target_month,
       CAST(count(*) AS INTEGER) AS n_origins, arg_min(value, origin_date) AS first_forecast,
       arg_max(value, origin_date) AS last_forecast,
       arg_max(value, origin_date) - arg_min(value, origin_date) AS revision,
       min(value) AS low, max(value) AS high
FROM (SELECT country, origin_date, ship_to_party, material, model_type, feature_forecasted,
             CAST(origin_date + to_months(window_prediction) AS DATE) AS target_month, sum(forecast) AS value
      FROM clean_forecasts WHERE forecast IS NOT NULL AND ship_to_party IS NOT NULL AND material IS NOT NULL
      GROUP BY country, origin_date, ship_to_party, material, model_type, feature_forecasted, window_prediction) s
GROUP BY ALL""")

FORECAST_COMPLETENESS_SQL = _with_forecasts("""
SELECT source, country, origin_date, model_type, feature_forecasted, count(*) AS n_series,
       count(*) FILTER (WHERE filled = 12) AS n_complete, sum(nulls) AS n_null_forecasts,
       CAST(max(maxw) AS INTEGER) AS max_window
FROM (SELECT source, country, origin_date, model_type, feature_forecasted, ship_to_party, material,
             count(DISTINCT window_prediction) FILTER (WHERE forecast IS NOT NULL AND window_prediction BETWEEN 1 AND 12) AS filled,
             count(*) FILTER (WHERE forecast IS NULL) AS nulls, max(window_prediction) AS maxw
      FROM clean_forecasts GROUP BY ALL) s
GROUP BY ALL""")

_RMSE = ("CASE WHEN isnan(TRY_CAST(trim(rmse) AS DOUBLE)) THEN NULL "
         "ELSE TRY_CAST(trim(rmse) AS DOUBLE) END")


def _tag(key: str) -> str:
    return (f"substr(list_filter(tags, lambda t: starts_with(t, '{key}='))[1], {len(key) + 2})")


LATEST_MODELS_CTE = f"""latest_models AS (
  SELECT model_name, model_id, version, registered_at, path,
         {_tag('type')} AS family, {_tag('target')} AS target,
         TRY_CAST({_tag('horizon')} AS INTEGER) AS horizon, {_tag('country')} AS country,
         {_RMSE} AS rmse_value, n_versions
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC, registered_at DESC, model_id DESC) AS rn,
               count(*) OVER (PARTITION BY model_name) AS n_versions FROM model_registry) r
  WHERE rn = 1
)"""

LATEST_MODELS_SQL = f"WITH {LATEST_MODELS_CTE}\nSELECT * FROM latest_models"

MODEL_LEADERBOARD_SQL = f"""WITH {LATEST_MODELS_CTE},
fam AS (
  SELECT regexp_extract(model_name, '_month_(.*)$', 1) AS scope, target, horizon, family, min(rmse_value) AS rmse
  FROM latest_models WHERE rmse_value IS NOT NULL AND family IS NOT NULL AND target IS NOT NULL AND horizon IS NOT NULL
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope, target, horizon ORDER BY rmse, family) AS r FROM fam)
SELECT scope, target, horizon, max(family) FILTER (WHERE r = 1) AS best_family,
       max(rmse) FILTER (WHERE r = 1) AS best_rmse, max(rmse) FILTER (WHERE r = 2) AS runner_up_rmse,
       CAST(count(*) AS INTEGER) AS n_families
FROM ranked GROUP BY ALL
"""

RMSE_HISTORY_SQL = f"""WITH {LATEST_MODELS_CTE},
v AS (SELECT model_id, model_name, version, {_RMSE} AS rmse_value FROM model_registry)
SELECT v.model_id, v.model_name, v.version, v.rmse_value, p.rmse_value AS previous_rmse,
       v.rmse_value - p.rmse_value AS change,
       v.model_id IN (SELECT model_id FROM latest_models) AS is_latest
FROM v LEFT JOIN v p ON p.model_name = v.model_name
 AND p.version = (SELECT max(version) FROM v q WHERE q.model_name = v.model_name AND q.version < v.version)
"""


def write_forecast_wide_csv(wide: DataFrame, path: str) -> None:
    """The wide forecast layout as CSV with a header and no index column, one folder per family."""
    from ledgercast.sources.sinks import write_csv_per_value

    write_csv_per_value(wide, path, "model_type")


PUBLISHED_KEYS = ["country", "file_date", "ship_to_party", "material", "model_type",
                  "forecast_window"]


def publish_forecasts_to(spark: SparkSession, root: str, table_path: str) -> int:
    """Append the published layout to the table at ``table_path``; returns rows added.

    Files hold at most 10,000 rows; keys already published are skipped, so
    publishing the same runs again adds nothing.
    """
    from ledgercast.sources.sinks import append_new_rows

    return append_new_rows(publish_forecasts(spark, root), table_path, PUBLISHED_KEYS)
