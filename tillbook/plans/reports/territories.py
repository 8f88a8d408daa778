"""Sales and delivery time reports by territory, state and city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import percent, total
from tillbook.functions.sketches import distinct_sketch, estimate_distinct_count
from tillbook.operators.series import PERIOD, Axis, fill_gaps
from tillbook.plans.model.measures import (
    METRICS,
    unpivot_metrics,
    totals,
    aggregate_by_grains,
)
from tillbook.plans.model.star import DATE_ROLES, SalesModel
from tillbook.plans.reports.trends import with_month_start
from tillbook.sources.scratch import materialize


def territory_share(model: SalesModel, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return each territory's value and share of the total for the selected metrics."""
    unpivoted = unpivot_metrics(model.totals(["Territory"], *METRICS), metrics)
    share = percent("Value", "sum(Value) OVER (PARTITION BY Metric)")
    return unpivoted.select("Metric", "Territory", "Value", share.alias("SharePct"))


def city_sales(model: SalesModel) -> DataFrame:
    """Return transactions, revenue, profit and geographic attributes for each city with sales."""
    geo_cols = ("City", "State", "Territory", "Latitude", "Longitude")
    city_totals = model.totals(["CityKey"], "Transactions", *METRICS)
    return model.label(city_totals, *geo_cols).selectExpr(
        "CityKey", *geo_cols, "Transactions", *METRICS
    )


def city_detail(
    model: SalesModel, territory: str | None = None, state: str | None = None
) -> DataFrame:
    """Return city totals with state and territory subtotals, optionally filtered by either."""
    filters = {"Territory": territory, "State": state}
    model = model.select(
        **{name: value for name, value in filters.items() if value is not None}
    )
    city_totals = model.totals(["CityKey"], "Transactions", *METRICS)
    levels = {
        "city": ["Territory", "State", "CityKey", "City"],
        "state": ["Territory", "State"],
        "territory": ["Territory"],
    }
    measures = ("Transactions", *METRICS, "MarginPct")
    detail = aggregate_by_grains(
        model.label(city_totals, "Territory", "State", "City"),
        "Level",
        levels,
        *measures,
    )
    return detail.selectExpr("Level", *levels["city"], *measures)


def drill_through(
    model: SalesModel, territory: str, state: str | None = None
) -> DataFrame:
    """Return city rows, state subtotals and a grand total for a territory or one of its states."""
    detail = city_detail(model, territory.strip(" "), state and state.strip(" "))
    return detail.drop("Territory", "MarginPct").replace("territory", "total", "Level")


def shipping_days_by_territory(model: SalesModel) -> DataFrame:
    """Return average invoice-to-delivery days per territory, over lines that have both dates."""
    measures = ("Transactions", "DeliveredRows", "AvgShippingDays")
    shipping_stats = model.totals(["Territory"], *measures)
    return shipping_stats.withColumnRenamed("Transactions", "SaleRows")


def shipping_percentiles(
    model: SalesModel, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of shipping days for each territory.

    Shipping days are low-cardinality integers, so an exact histogram is smaller than a sketch.
    """
    delivered = model.lines("Territory").filter("ShippingDays IS NOT NULL")
    histogram = delivered.groupBy("Territory", "ShippingDays").count()
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY Territory ORDER BY ShippingDays) AS Arrived",
        "sum(count) OVER (PARTITION BY Territory) AS DeliveredRows",
    )
    percentile_sql = (
        "min(if(Arrived * 100 >= {0} * DeliveredRows, ShippingDays, NULL)) AS P{0}"
    )
    return cumulative_counts.groupBy("Territory", "DeliveredRows").agg(
        *(F.expr(percentile_sql.format(percentile)) for percentile in percentiles)
    )


def invoiced_vs_delivered(model: SalesModel) -> DataFrame:
    """Return monthly row counts and revenue per territory, by invoice date and by delivery date.

    Sales are pre-aggregated by invoice and delivery month, so only the aggregates are unpivoted
    into the two date roles.
    """
    month_cols = {role: month_start(date_col) for role, date_col in DATE_ROLES.items()}
    lines = model.lines("Territory").withColumns(month_cols)
    monthly_totals = totals(
        lines, ["Territory", *DATE_ROLES], "Transactions", "Revenue"
    )
    unpivoted = monthly_totals.unpivot(
        ["Territory", "Transactions", "Revenue"], [*month_cols], "Role", "MonthStart"
    )
    agg_exprs = []
    for role in DATE_ROLES:
        agg_exprs.append(
            F.expr(f"sum(if(Role = '{role}', Transactions, 0)) AS {role}Rows")
        )
        agg_exprs.append(
            total(f"if(Role = '{role}', Revenue, NULL)").alias(f"{role}Revenue")
        )
    return (
        unpivoted.filter("MonthStart IS NOT NULL")
        .groupBy("Territory", "MonthStart")
        .agg(*agg_exprs)
    )


def rolling_customers(model: SalesModel) -> DataFrame:
    """Estimate monthly, year-to-date and trailing 12-month distinct customers per territory.

    One HLL sketch is built per territory and month. Longer windows merge those sketches instead
    of rescanning sales.
    """
    sketches = materialize(
        model.dated_lines("Territory")
        .groupBy("Territory", PERIOD)
        .agg(distinct_sketch("CustomerKey").alias("Sketch"))
    )
    axis = Axis.of(sketches)
    monthly = with_month_start(
        fill_gaps(sketches, ["Territory"], axis.first, axis.last)
    )
    ytd_window = Window.partitionBy("Territory", F.year("MonthStart")).orderBy(PERIOD)
    trailing_window = (
        Window.partitionBy("Territory").orderBy(PERIOD).rangeBetween(-11, 0)
    )
    return monthly.select(
        "Territory",
        "MonthStart",
        estimate_distinct_count(F.col("Sketch")).alias("CustomersMonth"),
        estimate_distinct_count(F.hll_union_agg("Sketch").over(ytd_window)).alias(
            "CustomersYTD"
        ),
        estimate_distinct_count(F.hll_union_agg("Sketch").over(trailing_window)).alias(
            "Customers12M"
        ),
    )
