"""Salesperson and customer rankings by revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.operators.joins import null_safe_join
from tillbook.operators.ranking import rank_within, top_n_per_group
from tillbook.plans.model.measures import totals
from tillbook.plans.model.star import SalesModel
from tillbook.sources.scratch import materialize


def _ranked(df: DataFrame, partition_cols: Sequence[str], rank_col: str) -> DataFrame:
    return rank_within(df, partition_cols, "SalespersonKey", "Revenue", rank_col)


def revenue_by_salesperson(model: SalesModel) -> DataFrame:
    """Rank all salespeople by revenue, respecting any filters applied with `model.select`."""
    salesperson_totals = materialize(
        model.totals(["SalespersonKey"], "Transactions", "Revenue")
    )
    return model.label(
        _ranked(salesperson_totals, [], "RevenueRank"), "Salesperson"
    ).select("SalespersonKey", "Salesperson", "Transactions", "Revenue", "RevenueRank")


def rank_in_selection(model: SalesModel) -> DataFrame:
    """Return each salesperson's rank within each year and territory, and their overall rank."""
    partition_cols = ["Year", "Territory"]
    cells = materialize(model.totals([*partition_cols, "SalespersonKey"], "Revenue"))
    selection_ranks = _ranked(
        cells.filter("Year IS NOT NULL"), partition_cols, "SelectionRank"
    )
    overall_ranks = _ranked(
        totals(cells, ["SalespersonKey"], "Revenue"), [], "OverallRank"
    )
    return null_safe_join(
        selection_ranks, overall_ranks.drop("Revenue"), ["SalespersonKey"], "inner"
    )


def top_customers(model: SalesModel, top_n: int = 20) -> DataFrame:
    """Return the `top_n` customers by revenue, breaking ties by ascending customer key."""
    customer_totals = model.totals(["CustomerKey"], "Revenue", "Profit").filter(
        "CustomerKey IS NOT NULL"
    )
    ranked = top_n_per_group(customer_totals, [], "CustomerKey", "Revenue", top_n)
    return model.label(ranked, "Customer", "BuyingGroup").select(
        "Position", "CustomerKey", "Customer", "BuyingGroup", "Revenue", "Profit"
    )
