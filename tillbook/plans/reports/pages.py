"""Report page datasets: all visuals for every value of the page filter, computed in one scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_from_number, month_label
from tillbook.functions.money import subtract_money
from tillbook.functions.status import attainment_status
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.rows import union_by_name
from tillbook.operators.series import PERIOD, fill_gaps, add_running_totals
from tillbook.plans.model.measures import (
    METRICS,
    unpivot_metrics,
    totals,
    aggregate_by_grains,
)
from tillbook.plans.model.star import SalesModel


def _union_visuals(**visuals: DataFrame) -> DataFrame:
    return union_by_name(
        df.withColumn("Visual", F.lit(name)) for name, df in visuals.items()
    )


def _fill_year_months(cells: DataFrame, *measures: str) -> DataFrame:
    monthly_totals = totals(cells, ["Year", PERIOD], *measures)
    return fill_gaps(
        monthly_totals, ["Year"], "Year * 12", "Year * 12 + 11", zero=METRICS
    )


def executive_summary(model: SalesModel, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the KPI card, twelve-month trend and territory totals for each year and metric."""
    cells = model.totals(["Year", PERIOD, "Territory"], *METRICS, dated=True)
    annual_targets = totals(model.target_lines(), ["Year"], "Target")
    territory_totals = totals(cells, ["Year", "Territory"], *METRICS)
    page = _union_visuals(
        card=totals(cells, ["Year"], *METRICS).join(annual_targets, "Year", "left"),
        trend=_fill_year_months(cells, *METRICS).withColumn(
            "Label", month_label(month_from_number(PERIOD))
        ),
        territory=territory_totals.withColumnRenamed("Territory", "Label"),
    )
    revenue_target = F.expr("if(Metric = 'Revenue', Target, NULL) AS Target")
    unpivoted = unpivot_metrics(page, metrics).select(
        "Year", "Metric", "Visual", "Label", "Value", revenue_target
    )
    return unpivoted.withColumn("Status", attainment_status("Value", "Target"))


def sales_performance(model: SalesModel) -> DataFrame:
    """Return each year's revenue against target by salesperson, by month and YTD at quarter end."""
    measures = ("Revenue", "Target")
    cells = totals(model.ledger(), ["Year", PERIOD, "SalespersonKey"], *measures)
    monthly_totals = _fill_year_months(cells, *measures).withColumn(
        PERIOD, F.expr(f"{PERIOD} % 12 + 1")
    )
    ytd_totals = add_running_totals(
        monthly_totals, ["Year"], Revenue="Revenue", Target="Target"
    )
    page = _union_visuals(
        salesperson=totals(cells, ["Year", "SalespersonKey"], *measures),
        month=monthly_totals,
        quarter_ytd=ytd_totals.filter(f"{PERIOD} IN (3, 6, 9, 12)").withColumn(
            PERIOD, F.expr(f"cast({PERIOD} div 3 AS int)")
        ),
    )
    variance = subtract_money("Revenue", "Target").alias("Variance")
    return page.select("Year", "Visual", "SalespersonKey", PERIOD, *measures, variance)


def product_intelligence(model: SalesModel) -> DataFrame:
    """Return volume, revenue, profit and margin per buying group: overall, by product and by month."""
    visual_grains = {
        "card": ["BuyingGroup"],
        "product": ["BuyingGroup", "StockItemKey"],
        "month": ["BuyingGroup", "MonthStart"],
    }
    measures = ("Quantity", *METRICS, "MarginPct")
    page = aggregate_by_grains(
        model.lines("BuyingGroup"), "Visual", visual_grains, *measures
    )
    return page.selectExpr(
        "BuyingGroup", "Visual", "StockItemKey", "MonthStart", *measures
    )


def territory_customers(model: SalesModel, top_n: int = 20) -> DataFrame:
    """Return revenue and shipping days per territory: overall, by city and for top customers."""
    visual_grains = {
        "territory": ["Territory"],
        "city": ["Territory", "CityKey"],
        "top_customer": ["Territory", "CustomerKey"],
    }
    page = aggregate_by_grains(
        model.lines("Territory"), "Visual", visual_grains, "Revenue", "AvgShippingDays"
    )
    page = page.filter("Visual != 'top_customer' OR CustomerKey IS NOT NULL")
    # Territory and city rows form single-row groups, so the top-N limit only drops customers.
    ranked = top_n_per_group(
        page, ["Territory", "Visual", "CityKey"], "CustomerKey", "Revenue", top_n
    )
    return ranked.selectExpr(
        "Territory",
        "Visual",
        "CityKey",
        "CustomerKey",
        "if(Visual = 'top_customer', Position, NULL) AS Position",
        "Revenue",
        "AvgShippingDays",
    )
