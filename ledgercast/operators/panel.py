"""Monthly panels: measures summed per country, month, customer and material.

A panel row is one (country, date, ship_to_party, material); a series is
(country, ship_to_party, material). Keys compare as stored, so '#', '0',
short customer codes and materials with trailing spaces are their own keys.
Sums are decimal(38,4). The aggregation is partial before its shuffle, so a
hot customer is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.schema import COMPONENTS, MEASURES, PANEL_KEYS, SUM_TYPE


def decimal_sum(name: str, alias: str | None = None):
    return F.sum(name).cast(SUM_TYPE).alias(alias or name)


def monthly_panel(ledger: DataFrame, scenario: str = "Actuals",
                  measures: list[str] | None = None) -> DataFrame:
    """Every measure summed per (country, date, ship_to_party, material) of one scenario."""
    measures = measures or MEASURES
    return (ledger.where(F.col("scenario") == F.lit(scenario))
            .groupBy(*PANEL_KEYS)
            .agg(*[decimal_sum(m) for m in measures]))


def scenario_panel(ledger: DataFrame, scenarios: list[str] | None = None) -> DataFrame:
    """The four components summed per (scenario, country, date, customer, material)."""
    rows = ledger if scenarios is None else ledger.where(F.col("scenario").isin(scenarios))
    return (rows.groupBy("scenario", *PANEL_KEYS)
            .agg(*[decimal_sum(c) for c in COMPONENTS]))
