"""Revenue versus target reports by salesperson, at monthly or coarser grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import subtract_money
from tillbook.functions.status import attainment_status
from tillbook.operators.series import PERIOD, fill_gaps, add_running_totals
from tillbook.plans.model.measures import add_target_variance, totals
from tillbook.plans.model.star import SalesModel

TARGET_GRAINS = ("SalespersonKey", "Year", "Quarter", "MonthStart")


def revenue_vs_target(model: SalesModel, by: Sequence[str]) -> DataFrame:
    """Return revenue, target, variance, attainment and status for groups with a sale or target."""
    if unsupported_grains := set(by) - set(TARGET_GRAINS):
        raise ValueError(
            f"targets are not set by {', '.join(sorted(unsupported_grains))}"
        )
    return add_target_variance(totals(model.ledger(), by, "Revenue", "Target"))


def quarterly_ytd_vs_target(model: SalesModel) -> DataFrame:
    """Return each salesperson's year-to-date revenue and target at all four quarter ends."""
    keys = ["SalespersonKey", "Year"]
    quarterly = revenue_vs_target(model, [*keys, "Quarter"]).selectExpr(
        *keys, f"Quarter AS {PERIOD}", "Revenue", "Target"
    )
    filled = fill_gaps(quarterly, keys, 1, 4, zero=["Revenue"])
    return add_running_totals(
        filled, keys, RevenueYTD="Revenue", TargetYTD="Target"
    ).select(
        *keys,
        F.col(PERIOD).alias("Quarter"),
        "RevenueYTD",
        "TargetYTD",
        subtract_money("RevenueYTD", "TargetYTD").alias("VarianceYTD"),
        attainment_status("RevenueYTD", "TargetYTD").alias("Status"),
    )


def target_rollup(model: SalesModel) -> DataFrame:
    """Roll up targets by month, quarter and year, per salesperson and overall."""
    monthly = totals(
        model.targets, ["SalespersonKey", "MonthStart"], "TargetRows", "Target"
    )
    periods = monthly.selectExpr(
        "*", "explode(array('month', 'quarter', 'year')) AS Grain"
    )
    scoped = periods.selectExpr(
        "stack(2, 'salesperson', SalespersonKey, 'all', NULL) AS (Scope, SalespersonKey)",
        "Grain",
        "trunc(MonthStart, Grain) AS PeriodStart",
        "TargetRows",
        "Target",
    )
    group_cols = ["Scope", "SalespersonKey", "Grain", "PeriodStart"]
    return totals(scoped, group_cols, "TargetRows", "Target")
