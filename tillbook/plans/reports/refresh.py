"""Full report refresh: writes all five pages and 25 measures, per login, to a single table.

Each visual is either a base grain aggregated by `Audiences` or a roll-up of one. Each stored row
is one data point of one visual::

    Login, Visual, Territory, State, MemberKey, Member, PeriodStart, <measures>

Core measures apply to every data point. Targets are populated for the card, salesperson and
calendar visuals; time intelligence and forecasts for calendar visuals; ranks for salespeople and
top customers; and shares for territories. They are null elsewhere.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillbook.functions.dates import month_from_number
from tillbook.functions.money import margin_pct, percent
from tillbook.functions.text import principal
from tillbook.operators.forecast import extend_with_trend
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import rank_within
from tillbook.operators.rows import union_by_name
from tillbook.operators.series import (
    PERIOD,
    Axis,
    add_lagged_values,
    add_running_totals,
    add_trailing_totals,
)
from tillbook.plans.model.measures import (
    METRICS,
    SALES_MEASURES,
    add_target_variance,
    measure_aggregates,
    totals,
)
from tillbook.plans.model.star import SalesModel
from tillbook.plans.reports.audiences import (
    ADDITIVE_MEASURES,
    Audiences,
    filter_to_grains,
    repartition_for_output,
)
from tillbook.sources.scratch import Scratch
from tillbook.sources.stored import PARTITION, StoredTable

PAGES = {
    "executive_summary": ("card", "year", "month", "territory"),
    "sales_performance": ("salesperson", "month", "quarter"),
    "product_intelligence": ("product", "buying_group_month"),
    "territory_customers": ("territory", "month", "city", "top_customer"),
    "city_detail": ("state", "city"),
}
POINT_COLUMNS = (
    "Login",
    "Visual",
    "Territory",
    "State",
    "MemberKey",
    "Member",
    "PeriodStart",
)
REPORT_MEASURES = (
    *(
        "Revenue",
        "Profit",
        "MarginPct",
        "Transactions",
        "Quantity",
        "ChillerItems",
        "DryItems",
    ),
    *("AvgShippingDays", "RevenueRank", "RevenueSharePct"),
    *("Target", "TargetYTD", "Variance", "AttainmentPct", "Status"),
    *("RevenueYTD", "RevenuePriorYear", "RevenueYoYPct", "Revenue12M"),
    *("ProfitYTD", "ProfitPriorYear", "ProfitYoYPct", "Profit12M"),
    *("Forecast", "Forecast12M"),
)
TOP_CUSTOMERS = 20
FORECAST_MONTHS = 12


def _roll_up_cells(cells: DataFrame, visual: str, *group_cols: str) -> DataFrame:
    return totals(cells, ["Audience", *group_cols], *ADDITIVE_MEASURES).withColumn(
        "Visual", F.lit(visual)
    )


def _filter_dated_cells(cells: DataFrame) -> DataFrame:
    return filter_to_grains(cells, "buying_group_month", "target_month").filter(
        F.isnotnull(PERIOD)
    )


def _build_member_visuals(
    model: SalesModel, audiences: Audiences, cells: DataFrame
) -> list[DataFrame]:
    """Build the visuals that have one data point per dimension member.

    Products and cities are already partitioned by their join key, so a plain join adds their
    labels without reshuffling them.
    """

    def add_labels(
        df: DataFrame,
        join_fn: Callable,
        join_key: str,
        label_col: str,
        *extra_cols: str,
    ) -> DataFrame:
        labelled = join_fn(
            df.withColumnRenamed("MemberKey", join_key), label_col, *extra_cols
        )
        return labelled.withColumnsRenamed({join_key: "MemberKey", label_col: "Member"})

    attach = partial(model.attach, spread="Audience")
    salesperson_totals = filter_to_grains(cells, "salesperson")
    ranked_salespeople = rank_within(
        salesperson_totals, ["Audience"], "MemberKey", "Revenue", "RevenueRank"
    )
    top_customers = filter_to_grains(cells, "top_customer").withColumnRenamed(
        "Position", "RevenueRank"
    )
    state_totals = audiences.states()
    revenue_share = percent("Revenue", "sum(Revenue) OVER (PARTITION BY Audience)")
    return [
        add_labels(ranked_salespeople, attach, "SalespersonKey", "Salesperson"),
        add_labels(audiences.products(), model.label, "StockItemKey", "Product"),
        add_labels(top_customers, attach, "CustomerKey", "Customer"),
        filter_to_grains(cells, "buying_group_month").withColumnRenamed(
            "BuyingGroup", "Member"
        ),
        add_labels(
            audiences.cities(), model.label, "CityKey", "City", "State", "Territory"
        ),
        state_totals,
        _roll_up_cells(state_totals, "territory", "Territory").withColumn(
            "RevenueSharePct", revenue_share
        ),
    ]


def _build_monthly_series(
    monthly_totals: DataFrame, axis: Axis, target_axis: Axis
) -> DataFrame:
    """Build a gap-filled monthly series per audience, with time intelligence and a trend forecast.

    The series runs from the first sale or target to a year after the last sale, or to the last
    target if that is later. Future months have targets and forecasts, but null sales measures.
    """
    axis = axis if axis.periods else target_axis
    first_period = min([axis.first, *target_axis.periods])
    horizon = max(FORECAST_MONTHS, target_axis.last - axis.last)
    keys = ["Audience", "Visual"]
    series = extend_with_trend(
        monthly_totals, keys, "Revenue", axis, horizon, SALES_MEASURES, first_period
    )
    series = series.selectExpr(
        "*", "if(Kind = 'actual', Revenue, Forecast) AS Expected"
    )
    series = add_lagged_values(
        series, keys, 12, RevenuePriorYear="Revenue", ProfitPriorYear="Profit"
    )
    series = add_trailing_totals(
        series,
        keys,
        12,
        Revenue12M="Revenue",
        Profit12M="Profit",
        Forecast12M="Expected",
    )
    ytd_keys = [*keys, f"{PERIOD} div 12"]
    series = add_running_totals(
        series, ytd_keys, RevenueYTD="Revenue", ProfitYTD="Profit", TargetYTD="Target"
    )
    actuals_cols = [
        *SALES_MEASURES,
        *(
            f"{metric}{suffix}"
            for metric in METRICS
            for suffix in ("YTD", "PriorYear", "12M")
        ),
    ]
    return series.withColumns(
        {
            **{
                name: F.expr(f"if(Kind = 'actual', {name}, NULL)")
                for name in actuals_cols
            },
            "Forecast12M": F.expr("if(Forecast IS NULL, NULL, Forecast12M)"),
        }
    )


def _roll_up_quarters_and_years(monthly_series: DataFrame) -> DataFrame:
    """Roll up months, summing additive measures and keeping the last non-null cumulative values."""
    additive_cols = [
        *ADDITIVE_MEASURES,
        *(f"{metric}PriorYear" for metric in METRICS),
        "Forecast",
    ]
    cumulative_cols = [
        f"{metric}{suffix}" for metric in METRICS for suffix in ("YTD", "12M")
    ]
    dtypes = dict(monthly_series.dtypes)
    stacked = monthly_series.drop("Visual").selectExpr(
        "*", "stack(2, 'quarter', 3, 'year', 12) AS (Visual, Length)"
    )
    first_month = F.expr(f"{PERIOD} - {PERIOD} % Length AS {PERIOD}")
    return stacked.groupBy("Audience", "Visual", first_month).agg(
        *(
            F.expr(f"cast(sum({name}) AS {dtypes[name]}) AS {name}")
            for name in additive_cols
        ),
        *(
            F.expr(f"max_by({name}, if({name} IS NULL, NULL, {PERIOD})) AS {name}")
            for name in (*cumulative_cols, "TargetYTD", "Forecast12M")
        ),
    )


def _build_period_visuals(
    model: SalesModel, audiences: Audiences, cells: DataFrame
) -> list[DataFrame]:
    """Build the yearly cards and calendar visuals from a single shuffle by audience."""
    sales_axis = model.loaded_months()
    target_axis = Axis.of(filter_to_grains(cells, "target_month"))
    month_count = len({*sales_axis.periods, *target_axis.periods}) + FORECAST_MONTHS
    monthly_cells = repartition_for_output(
        _filter_dated_cells(cells), ["Audience"], audiences.logins.count() * month_count
    )
    cells_by_year = monthly_cells.withColumn(
        PERIOD, F.expr(f"{PERIOD} - {PERIOD} % 12")
    )
    monthly_series = _build_monthly_series(
        _roll_up_cells(monthly_cells, "month", PERIOD), sales_axis, target_axis
    )
    return [
        _roll_up_cells(cells_by_year, "card", PERIOD),
        monthly_series,
        _roll_up_quarters_and_years(monthly_series),
    ]


def build_report_points(model: SalesModel, scratch: Scratch) -> DataFrame:
    """Build the data points of all visuals for each login with access to a sale or target."""
    audiences = Audiences(model, scratch)
    cells = scratch.spill(audiences.cells(TOP_CUSTOMERS), partition_by="Visual")
    visuals = [
        *_build_member_visuals(model, audiences, cells),
        *_build_period_visuals(model, audiences, cells),
    ]
    points = audiences.per_login(union_by_name(visuals))
    derived_cols = {
        "PeriodStart": month_from_number(PERIOD),
        "MarginPct": margin_pct(),
        "AvgShippingDays": F.try_divide("ShippingDays", "DeliveredRows"),
        "RevenueYoYPct": percent("Revenue - RevenuePriorYear", "RevenuePriorYear"),
        "ProfitYoYPct": percent("Profit - ProfitPriorYear", "ProfitPriorYear"),
    }
    return (
        add_target_variance(points)
        .withColumns(derived_cols)
        .selectExpr(*POINT_COLUMNS, *REPORT_MEASURES)
    )


class ReportTable(StoredTable):
    """Stored report data points, sorted by login in each file for data skipping on viewer reads."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(PARTITION, "Login").write.option(
            "compression", "zstd"
        )


def refresh_report(model: SalesModel, location: str) -> StoredTable:
    """Write the report partitioned by visual, publishing all five pages atomically."""
    spark = model.sales.sparkSession
    with Scratch(spark) as scratch:
        points = build_report_points(model, scratch)
        table = ReportTable(spark, location, points.schema, partition_by="Visual")
        table.overwrite(points)
    return table


def read_page(report: StoredTable, page: str, login: str) -> DataFrame:
    """Read the stored data points for the given page and login."""
    return (
        report.snapshot()
        .read(PAGES[page])
        .filter(F.col("Login") == principal(F.lit(login)))
    )


def contents(report: StoredTable) -> DataFrame:
    """Return the stored data point count and measure totals per login, page and visual."""
    visual_totals = (
        report.read()
        .groupBy("Login", "Visual")
        .agg(
            F.count("*").alias("Points"),
            *measure_aggregates("Transactions", *METRICS, "Target"),
        )
    )
    page_exprs = [
        F.when(F.col("Visual").isin(*visuals), page) for page, visuals in PAGES.items()
    ]
    page_col = F.explode(F.array_compact(F.array(*page_exprs))).alias("Page")
    return visual_totals.select("Login", page_col, *visual_totals.columns[1:])
