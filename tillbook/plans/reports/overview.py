"""Summary statistics and a cube of the core measures over the main filter dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.sketches import distinct_sketch, estimate_distinct_count
from tillbook.plans.model.measures import measure_aggregates
from tillbook.plans.model.star import SalesModel

_DISTINCT_COUNT_KEYS = {
    "Customers": "CustomerKey",
    "Products": "StockItemKey",
    "Salespeople": "SalespersonKey",
}


def dataset_summary(model: SalesModel) -> DataFrame:
    """Return one row with transactions, date range, revenue, margin and exact distinct counts.

    Each distinct count is a scalar subquery that scans only its own column. In a single
    aggregation, Spark would expand every sales row once per distinct count.
    """
    distinct_counts = {
        name: model.lines(column).select(F.count_distinct(column)).scalar()
        for name, column in {**_DISTINCT_COUNT_KEYS, "Territories": "Territory"}.items()
    }
    summary = model.lines().agg(
        *measure_aggregates("Transactions"),
        F.expr("min(InvoiceDateKey) AS FirstInvoiceDate"),
        F.expr("max(InvoiceDateKey) AS LastInvoiceDate"),
        *measure_aggregates("Revenue", "Profit", "MarginPct"),
    )
    return summary.withColumns(distinct_counts)


def approx_summary(sales: DataFrame) -> DataFrame:
    """Summarise standardised sales: exact row count and revenue, and approximate distinct counts.

    Uses a single scan and does not shuffle keys: each task emits five fixed-size sketches.
    """
    distinct_count_cols = {
        "Transactions": "SaleKey",
        **_DISTINCT_COUNT_KEYS,
        "Cities": "CityKey",
    }
    return sales.agg(
        F.count("*").alias("RowCount"),
        total("TotalExcludingTax").alias("Revenue"),
        *(
            estimate_distinct_count(distinct_sketch(column)).alias(name)
            for name, column in distinct_count_cols.items()
        ),
    )


def measures_cube(model: SalesModel) -> DataFrame:
    """Compute a cube of the core measures over year, territory and buying group.

    Sales are pre-aggregated to the finest grain, so raw rows are not expanded for each of the
    eight grouping sets.
    """
    dimensions = ("Year", "Territory", "BuyingGroup")
    additive_measures = (
        "Transactions",
        "Quantity",
        "ChillerItems",
        "DryItems",
        "Revenue",
        "Profit",
    )
    cells = model.totals(dimensions, *additive_measures)
    cube = cells.cube(*dimensions).agg(
        *(F.expr(f"grouping({dim}) = 0 AS By{dim}") for dim in dimensions),
        *measure_aggregates(*additive_measures, "MarginPct"),
    )
    return cube.selectExpr(
        *(f"By{dim}" for dim in dimensions),
        *dimensions,
        *additive_measures,
        "MarginPct",
    )
