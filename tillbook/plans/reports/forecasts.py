"""Revenue forecasts.

Models are fitted on the months loaded in production, excluding the first and last, which may be
partial. Months that were never loaded are ignored rather than treated as zero sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import percent, total, sum_money_or_null
from tillbook.operators.forecast import (
    NULL_DOUBLE_SQL,
    Trend,
    extend_with_trend,
    harmonic_forecast,
    seasonal_forecast,
)
from tillbook.operators.series import (
    PERIOD,
    fill_gaps,
    series_window_sql,
    add_trailing_totals,
)
from tillbook.plans.model.star import SalesModel
from tillbook.plans.reports.trends import monthly_series, with_month_start

# A backtest needs at least one full seasonal cycle of training data.
MIN_TRAINING_MONTHS = 12


def revenue_forecast(model: SalesModel, horizon: int = 12) -> DataFrame:
    """Return monthly revenue, followed by a linear trend forecast for `horizon` months."""
    series, axis = monthly_series(model, [], "Revenue")
    return with_month_start(
        extend_with_trend(series, [], "Revenue", axis, horizon)
    ).selectExpr(
        "MonthStart",
        "Kind",
        "if(Kind = 'actual', Revenue, NULL) AS Revenue",
        "Forecast",
    )


def rolling_forecast(
    model: SalesModel, group_col: str = "Territory", horizon: int = 12
) -> DataFrame:
    """Return trailing twelve-month revenue per group, extended with the group's linear trend."""
    series, axis = monthly_series(model, [group_col], "Revenue")
    extended_series = extend_with_trend(
        series, [group_col], "Revenue", axis, horizon
    ).selectExpr("*", "if(Kind = 'actual', cast(Revenue AS double), Forecast) AS Value")
    return with_month_start(
        add_trailing_totals(extended_series, [group_col], 12, Rolling12M="Value")
    ).selectExpr(
        group_col,
        "MonthStart",
        "Kind",
        "Value",
        "if(Value IS NULL, NULL, Rolling12M) AS Rolling12M",
    )


def seasonal_product_forecast(model: SalesModel, horizon: int = 12) -> DataFrame:
    """Forecast each product's revenue from its own trend and month-of-year seasonality."""
    series, axis = monthly_series(model, ["StockItemKey"], "Revenue")
    product_series = series.filter("StockItemKey IS NOT NULL")
    forecast = seasonal_forecast(
        product_series, ["StockItemKey"], "Revenue", axis, horizon
    )
    return with_month_start(forecast).select(
        "StockItemKey", "MonthStart", "Trend", "Forecast"
    )


def backtest(
    model: SalesModel, group_col: str = "Territory", holdout_months: int = 6
) -> DataFrame:
    """Forecast the last `holdout_months` complete months from earlier ones, alongside actuals.

    `Baseline` is the mean of the training months and serves as the benchmark. Returns no rows if
    there is less than a year of training data.
    """
    series, axis = monthly_series(model, [group_col], "Revenue")
    train_periods = axis.complete[:-holdout_months]
    test_periods = axis.complete[-holdout_months:]
    filled_series = fill_gaps(
        series, [group_col], axis.first, axis.last, zero=["Revenue"]
    )
    if len(train_periods) < MIN_TRAINING_MONTHS:
        null_cols = dict.fromkeys(
            ("Level", "Forecast", "Lower", "Upper"), F.expr(NULL_DOUBLE_SQL)
        )
        predictions = filled_series.withColumns(null_cols).filter("false")
    else:
        level, _ = Trend("Revenue", train_periods).coefficients(
            series_window_sql([group_col])
        )
        fitted = harmonic_forecast(
            filled_series.select("*", level), [group_col], "Revenue", train_periods
        )
        predictions = fitted.filter(F.col(PERIOD).isin(*test_periods))
    return with_month_start(predictions).selectExpr(
        group_col,
        "MonthStart",
        "Revenue AS Actual",
        "Level AS Baseline",
        "Forecast",
        "Lower",
        "Upper",
    )


def year_end_outlook(model: SalesModel) -> DataFrame:
    """Project each salesperson's full-year revenue and compare it with their target.

    The projection is revenue to date plus the trend for the remaining months, in the year of the
    latest sale. Trend, revenue and target are computed in a single aggregation.
    """
    axis = model.loaded_months()
    year = axis.last // 12
    remaining_months = year * 12 + 11 - axis.last
    trend = Trend("Revenue", axis.complete)
    salesperson_totals = (
        model.ledger()
        .filter("SalespersonKey IS NOT NULL")
        .groupBy("SalespersonKey")
        .agg(
            F.expr(f"max(if(Year = {year}, Year, NULL)) AS Year"),
            total(f"if(Year = {year}, Revenue, NULL)").alias("RevenueToDate"),
            sum_money_or_null(f"if(Year = {year}, Target, NULL)").alias("Target"),
            *trend.coefficients(),
        )
        .filter("Year IS NOT NULL")
    )
    # The sum of a linear trend over consecutive months is its midpoint value times the month count.
    remaining_revenue = (
        trend.at(f"{axis.last + (remaining_months + 1) / 2}D") * remaining_months
    )
    return salesperson_totals.withColumn(
        "Projected", F.col("RevenueToDate") + remaining_revenue
    ).select(
        "SalespersonKey",
        "Year",
        "RevenueToDate",
        "Projected",
        "Target",
        percent("Projected", "Target").alias("AttainmentPct"),
    )
