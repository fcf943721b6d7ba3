"""Feature jobs on the actuals panel: labels, lags, training rows and splits.

Each job takes a session and the folder of stored tables and returns a lazy
DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL where
the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.operators import features
from ledgercast.operators.panel import monthly_panel
from ledgercast.operators.ledger import of_scenario
from ledgercast.plans.ledger_jobs import clean_ledger
from ledgercast.plans.ledger_sql import panel_cte, with_ledger
from ledgercast.schema import COMPONENTS, HORIZONS, TREND_MEASURES
from ledgercast.session import cut_lineage
from ledgercast.sources.tables import Tables


def actuals_panel(spark: SparkSession, root: str, country: str | None = None) -> DataFrame:
    """The actuals panel of every country or a given one."""
    rows = of_scenario("Actuals")
    if country is not None:
        rows &= F.col("country") == country
    return monthly_panel(clean_ledger(spark, root, rows), "Actuals")


def horizon_labels(spark: SparkSession, root: str, target: str = "new_cogs") -> DataFrame:
    """The target one to twelve rows later in each actuals series."""
    return features.horizon_labels(actuals_panel(spark, root), target)


def calendar_horizon_labels(spark: SparkSession, root: str, target: str = "new_cogs") -> DataFrame:
    """The target exactly one to twelve calendar months later in each actuals series."""
    return features.calendar_horizon_labels(actuals_panel(spark, root), target)


def seasonal_lags(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-row seasonal lags and trend ratios of the trend measures."""
    return features.seasonal_lags(actuals_panel(spark, root))


def training_rows(spark: SparkSession, root: str, today: str = "2020-01-01") -> DataFrame:
    """Rows per country, target and horizon a model may train on."""
    return features.training_rows(actuals_panel(spark, root), today)


def split_labelled_rows(spark: SparkSession, root: str, target: str = "new_cogs",
                        seed: int = 123) -> DataFrame:
    """Seeded, partitioning-independent 80/20 split of each horizon's labelled rows."""
    return features.split_labelled_rows(horizon_labels(spark, root, target), seed)


def build_features(spark: SparkSession, root: str, target: str = "new_cogs",
                   country: str | None = None) -> DataFrame:
    """The full training and scoring feature table of one target, for every country or a given one."""
    panel = cut_lineage(actuals_panel(spark, root, country))
    table, _ = features.build_features(panel, Tables(spark, root).kept_levels, target)
    return table


_PANEL = panel_cte("Actuals")
_SERIES = "PARTITION BY country, ship_to_party, material ORDER BY date"

HORIZON_LABELS_SQL = with_ledger(
    "SELECT country, date, ship_to_party, material, "
    + ", ".join(f"lead(new_cogs, {h}) OVER ({_SERIES}) AS target_{h}_month" for h in HORIZONS)
    + " FROM panel", _PANEL)

CALENDAR_HORIZON_LABELS_SQL = with_ledger(
    "SELECT p.country, p.date, p.ship_to_party, p.material, "
    + ", ".join(f"(SELECT q.new_cogs FROM panel q WHERE q.country = p.country AND q.ship_to_party = p.ship_to_party "
                f"AND q.material = p.material AND q.date = p.date + INTERVAL {h} MONTH) AS cal_target_{h}_month"
                for h in HORIZONS)
    + " FROM panel p", _PANEL)

_LAGS = ", ".join(f"CAST(coalesce(lag({m}, 12) OVER ({_SERIES}), 0) AS DECIMAL(38,4)) AS {m}_12"
                  for m in TREND_MEASURES)
SEASONAL_LAGS_SQL = with_ledger(
    "SELECT country, date, ship_to_party, material, strftime(date, '%m') AS month, "
    + ", ".join(f"{m}_12" for m in TREND_MEASURES) + ", "
    + ", ".join(f"CASE WHEN {m}_12 + 0.001 <> 0 THEN CAST({m} AS DOUBLE) / CAST({m}_12 + 0.001 AS DOUBLE) "
                f"ELSE 0 END AS ratio_{m}" for m in TREND_MEASURES)
    + f" FROM (SELECT *, {_LAGS} FROM panel) s", _PANEL)

TRAINING_ROWS_SQL = with_ledger(
    "SELECT c.country, t.target, CAST(h.horizon AS INTEGER) AS horizon, "
    "count(l.date) AS n_rows, max(l.date) AS last_date FROM (SELECT DISTINCT country FROM panel) c "
    "CROSS JOIN (VALUES " + ", ".join(f"('{t}')" for t in COMPONENTS) + ") t(target) "
    "CROSS JOIN range(1, 13) h(horizon) "
    "LEFT JOIN labels l ON l.country = c.country AND l.target = t.target AND l.horizon = h.horizon "
    "AND l.date < DATE '2020-01-01' + INTERVAL 365 DAY AND l.label IS NOT NULL "
    "GROUP BY ALL",
    _PANEL + ",\nlabels AS (\n  " + "\n  UNION ALL ".join(
        f"SELECT country, date, '{t}' AS target, {h} AS horizon, lead({t}, {h}) OVER ({_SERIES}) AS label FROM panel"
        for t in COMPONENTS for h in HORIZONS) + "\n)")
