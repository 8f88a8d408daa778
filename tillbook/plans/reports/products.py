"""Product sales, margin and buying group reports."""

from pyspark.sql import DataFrame

from tillbook.operators.series import fill_gaps
from tillbook.plans.model.star import SalesModel
from tillbook.plans.reports.trends import monthly_series, with_month_start


def aggregate_by_product(model: SalesModel, *measures: str) -> DataFrame:
    """Aggregate `measures` for each product sold. Products that share a name are not merged."""
    product_totals = model.totals(["StockItemKey"], *measures)
    return model.label(product_totals, "Product").select(
        "StockItemKey", "Product", *measures
    )


def product_margin(model: SalesModel) -> DataFrame:
    """Return revenue, profit and margin (a ratio of sums, not a mean of line margins) per product."""
    return aggregate_by_product(model, "Revenue", "Profit", "MarginPct")


def volume_vs_revenue(model: SalesModel) -> DataFrame:
    """Return units (total, chilled and dry) and revenue per product, both net of credit notes."""
    return aggregate_by_product(
        model, "Quantity", "ChillerItems", "DryItems", "Revenue"
    )


def buying_group_trend(model: SalesModel, metric: str = "Profit") -> DataFrame:
    """Return profit or revenue per buying group for every month from the first sale to the last."""
    series, axis = monthly_series(model, ["BuyingGroup"], metric)
    filled_series = fill_gaps(
        series, ["BuyingGroup"], axis.first, axis.last, zero=[metric]
    )
    return with_month_start(filled_series).select("BuyingGroup", "MonthStart", metric)
