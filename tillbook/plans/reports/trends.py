"""Time intelligence reports. Sales are aggregated before gap filling and window functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_from_number, month_label
from tillbook.functions.money import percent
from tillbook.operators.series import (
    PERIOD,
    Axis,
    add_lagged_values,
    fill_gaps,
    add_running_totals,
    add_trailing_totals,
)
from tillbook.plans.model.measures import METRICS, unpivot_metrics, totals
from tillbook.plans.model.star import RELATIONSHIPS, SalesModel
from tillbook.sources.scratch import materialize


def monthly_series(
    model: SalesModel, by: Sequence[str], *measures: str
) -> tuple[DataFrame, Axis]:
    """Return the measures grouped by month and `by`, and the range of months with sales.

    Grouping by a foreign key can yield nearly as many rows as the fact table, so the range is then
    read from the date column. Aggregates by dimension attribute are small, so they are
    materialized and the fact table is scanned once.
    """
    series = model.totals([*by, PERIOD], *measures, dated=True)
    if model.whole or set(by) & set(RELATIONSHIPS):
        return series, model.loaded_months()
    series = materialize(series)
    return series, Axis.of(series)


def with_month_start(series: DataFrame) -> DataFrame:
    """Add the `MonthStart` of each period."""
    return series.withColumn("MonthStart", month_from_number(PERIOD))


def monthly_trend(model: SalesModel, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the selected metrics for every month from the first sale to the last."""
    series, axis = monthly_series(model, [], *METRICS)
    filled = fill_gaps(
        unpivot_metrics(series, metrics), ["Metric"], axis.first, axis.last, ["Value"]
    )
    return with_month_start(filled).select(
        "Metric", "MonthStart", month_label("MonthStart").alias("MonthLabel"), "Value"
    )


def year_to_date(model: SalesModel, by: str = "SalespersonKey") -> DataFrame:
    """Return monthly and year-to-date revenue and profit for each year a group has sales."""
    series, axis = monthly_series(model, [by, "Year"], *METRICS)
    start_period = "Year * 12"
    end_period = f"least(Year * 12 + 11, {axis.last})"
    filled = fill_gaps(series, [by, "Year"], start_period, end_period, zero=METRICS)
    ytd_totals = add_running_totals(
        filled, [by, "Year"], RevenueYTD="Revenue", ProfitYTD="Profit"
    )
    return with_month_start(ytd_totals).select(
        by, "MonthStart", *METRICS, "RevenueYTD", "ProfitYTD"
    )


def rolling_year_totals(model: SalesModel, by: str = "CustomerKey") -> DataFrame:
    """Return trailing 12-month revenue and profit from each group's first month onwards."""
    series, axis = monthly_series(model, [by], *METRICS)
    filled = fill_gaps(series, [by], PERIOD, axis.last, zero=METRICS)
    trailing = add_trailing_totals(
        filled, [by], 12, Revenue12M="Revenue", Profit12M="Profit"
    )
    return with_month_start(trailing).select(
        by, "MonthStart", "Revenue", "Revenue12M", "Profit12M"
    )


def period_change(
    model: SalesModel, by: str = "StockItemKey", metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return monthly metrics per group with month-over-month and year-over-year comparisons."""
    series, axis = monthly_series(model, [by], *METRICS)
    filled = fill_gaps(series, [by], axis.first, axis.last, zero=METRICS)
    unpivoted = unpivot_metrics(filled, metrics)
    unpivoted = add_lagged_values(unpivoted, [by, "Metric"], 1, PriorMonth="Value")
    unpivoted = add_lagged_values(unpivoted, [by, "Metric"], 12, PriorYear="Value")
    return with_month_start(unpivoted).select(
        by,
        "Metric",
        "MonthStart",
        "Value",
        "PriorMonth",
        "PriorYear",
        percent("Value - PriorMonth", "PriorMonth").alias("MoMPct"),
        percent("Value - PriorYear", "PriorYear").alias("YoYPct"),
    )


def daily_ytd_vs_prior_year(model: SalesModel, by: str = "Territory") -> DataFrame:
    """Compare daily year-to-date revenue and profit with the same day of the prior year.

    The window orders dates as YYYYMMDD integers and takes the last row at least 10000 lower,
    which also maps 29 February to 28 February.
    """
    day_number = F.unix_date("Date")
    lines = model.dated_lines(by).withColumn(PERIOD, day_number)
    daily = materialize(totals(lines, [by, PERIOD], *METRICS))
    axis = Axis.of(
        model.whole.lines().withColumn(PERIOD, day_number) if model.whole else daily
    )
    filled = fill_gaps(daily, [by], axis.first, axis.last, zero=METRICS).withColumn(
        "Date", F.date_from_unix_date(PERIOD)
    )
    ytd_totals = add_running_totals(
        filled, [by, "year(Date)"], RevenueYTD="Revenue", ProfitYTD="Profit"
    )
    prior_year_window = f"""OVER (PARTITION BY {by}
                         ORDER BY year(Date) * 10000 + month(Date) * 100 + day(Date)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 10000 PRECEDING)"""
    return ytd_totals.selectExpr(
        by,
        "Date",
        *(f"{metric}YTD" for metric in METRICS),
        *(
            f"last({metric}YTD) {prior_year_window} AS Prior{metric}YTD"
            for metric in METRICS
        ),
    )
