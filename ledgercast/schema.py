"""Column vocabulary of the monthly profit-and-loss (P&L) report.

The report's `Data` sheet holds a fiscal period, seven dimensions and 41
measures, always in this order. Everything else in the package refers to
columns through these lists so that the order of the P&L statement is kept.
"""

from __future__ import annotations

# Dimensions of a report line, in sheet order.
DIMENSIONS = [
    "company_name",
    "company_code_id",
    "commercial_name",
    "bpc_customer",
    "bpc_product",
    "ship_to_party",
    "material",
]

# The 41 measures of a report line, in sheet (P&L statement) order.
MEASURES = [
    "sales_qty_total_mt",
    "sales_qty_3p_total_mt",
    "gross_revenue_usd",
    "discounts_usd",
    "new_net_revenue",
    "n3p_net_revenue",
    "net_corn",
    "raw_material_other",
    "utilities",
    "waste",
    "repair",
    "labor",
    "ohmfg",
    "supplies_and_packaging",
    "supplies_indirect",
    "depreciation",
    "freight_3p_usd",
    "logistics",
    "cos_other",
    "new_cogs",
    "freight_usd",
    "intercompany_cost_elimination",
    "gross_profit",
    "sga_total",
    "other_income_expense",
    "operating_income",
    "other_non_operating_income_loss",
    "special_items",
    "interco_dividends",
    "charge_back",
    "exchange_gain_loss",
    "intercompany_financing_cost",
    "financing_costs",
    "fees_and_royalties",
    "pbt",
    "taxes_on_income",
    "net_income",
    "minority_income",
    "adj_minority_income",
    "total_net_income",
    "group_net_income",
]

# Columns of the raw `Data` sheet (G:BC) as stored in report_lines.
SHEET_COLUMNS = ["fiscal_year_period", *DIMENSIONS, *MEASURES]

# The four components that are forecast and compared across scenarios.
COMPONENTS = [
    "sales_qty_3p_total_mt",
    "n3p_net_revenue",
    "new_cogs",
    "operating_income",
]

# Display names of the components in the reconciliation report, same order.
COMPONENT_LABELS = {
    "sales_qty_3p_total_mt": "3P Sales Qty Total MT",
    "n3p_net_revenue": "N3P Net Revenue",
    "new_cogs": "New COGS",
    "operating_income": "Operating Income",
}

# The thirteen cost lines that make up cost of goods sold, in report order.
COST_LINES = [
    "net_corn",
    "raw_material_other",
    "utilities",
    "waste",
    "repair",
    "labor",
    "ohmfg",
    "supplies_and_packaging",
    "supplies_indirect",
    "depreciation",
    "freight_3p_usd",
    "logistics",
    "cos_other",
]

# Cost inputs of the models: the cost lines and their total.
COSTS = [*COST_LINES, "new_cogs"]

# Quantity inputs of the models.
QUANTITIES = ["sales_qty_total_mt", "sales_qty_3p_total_mt"]

# Measures whose seasonal lag and trend ratio feed the models.
TREND_MEASURES = [
    "new_cogs",
    "raw_material_other",
    "net_corn",
    "labor",
    "depreciation",
    "gross_profit",
    "new_net_revenue",
    "n3p_net_revenue",
]

# Scenarios a workbook can report: actuals and the management estimates.
SCENARIOS = ["Actuals", "LE0", "LE2", "LE3"]
ESTIMATES = ["LE0", "LE2", "LE3"]

# Model families, in the order reports list them.
FAMILIES = ["lasso", "gbm", "xgboost"]

# Comparison types of the scenario comparison, in report order.
COMPARISON_TYPES = ["Actuals", "LE0", "LE3", *FAMILIES]

# Forecast horizons in months.
HORIZONS = list(range(1, 13))

# Keys of a monthly panel row and of a series.
PANEL_KEYS = ["country", "date", "ship_to_party", "material"]
SERIES_KEYS = ["country", "ship_to_party", "material"]

# Sums of decimal(24,4) measures are reported with this type.
SUM_TYPE = "decimal(38,4)"
