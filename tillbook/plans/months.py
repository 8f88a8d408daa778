"""Find the months present in a tier and those missing from production.

A month is closed once production has any row for it, even if it is incomplete. Month lists are
collected to the driver, since the calendar bounds their size. This snapshots them before a load
changes production, and replaces joins with date filters that are pushed down to the Parquet scan.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    in_months,
    month_label,
    month_start,
    outside_months,
    trading_days,
)
from tillbook.functions.money import total
from tillbook.sources.schemas import INVOICE_DATE, REVENUE


def with_month(sales: DataFrame) -> DataFrame:
    """Add `MonthStart`, the first day of the invoice month."""
    return sales.withColumn("MonthStart", month_start(INVOICE_DATE))


def list_months(sales: DataFrame) -> list[date]:
    """Return the start date of each month with a sale, oldest first."""
    rows = sales.select(month_start(INVOICE_DATE)).distinct().collect()
    return sorted(row[0] for row in rows if row[0] is not None)


def filter_to_months(sales: DataFrame, months: Collection[date]) -> DataFrame:
    """Return the rows invoiced in the given months."""
    return sales.filter(in_months(INVOICE_DATE, months))


def exclude_months(sales: DataFrame, months: Collection[date]) -> DataFrame:
    """Return the rows invoiced outside the given months, dropping undated rows."""
    return sales.filter(outside_months(INVOICE_DATE, months))


def month_totals(sales: DataFrame) -> DataFrame:
    """Aggregate `RowCount`, `Revenue` and `Profit` by `MonthStart` (null for undated rows)."""
    return (
        with_month(sales)
        .groupBy("MonthStart")
        .agg(
            F.count("*").alias("RowCount"),
            total(REVENUE).alias("Revenue"),
            total("profit").alias("Profit"),
        )
    )


@dataclass(frozen=True)
class MissingMonth:
    """Row count and invoice date range of a source month that is missing from production."""

    month: date
    rows: int
    earliest: date
    latest: date

    def is_finished(self, weekdays: Collection[int]) -> bool:
        """Acceptance check: return whether sales span the month's first to last trading day."""
        days = trading_days(self.month, weekdays)
        return all(self.earliest <= day <= self.latest for day in days)


def find_missing_months(
    source: DataFrame, closed_months: Collection[date]
) -> list[MissingMonth]:
    """Return the source months that are not closed, newest first, including historical gaps."""
    by_month = with_month(exclude_months(source, closed_months)).groupBy("MonthStart")
    rows = by_month.agg(
        F.count("*"), F.min(INVOICE_DATE), F.max(INVOICE_DATE)
    ).collect()
    return [MissingMonth(*row) for row in sorted(rows, reverse=True)]


def build_backlog(source: DataFrame, closed_months: Collection[date]) -> DataFrame:
    """Return the source months that are not closed, numbered in load order (newest first)."""
    newest_first = (
        "sort_array(collect_list(struct(MonthStart, RowCount, Revenue)), false)"
    )
    return (
        month_totals(exclude_months(source, closed_months))
        .selectExpr(f"posexplode({newest_first}) AS (place, month)")
        .select(
            "month.MonthStart",
            month_label("month.MonthStart").alias("MonthLabel"),
            F.expr("place + 1 AS LoadOrder"),
            F.expr("month.RowCount AS SourceRows"),
            "month.Revenue",
        )
    )


def find_pending_months(
    staged: DataFrame, closed_months: Collection[date]
) -> DataFrame:
    """Return staged months pending promotion, oldest first. Undated rows appear as a null month."""
    return (
        staged.filter(
            F.isnull(INVOICE_DATE) | outside_months(INVOICE_DATE, closed_months)
        )
        .select(F.year(INVOICE_DATE), F.month(INVOICE_DATE))
        .toDF("InvoiceYear", "InvoiceMonth")
        .distinct()
        .withColumn("Status", F.lit("Pending promotion"))
        .orderBy("InvoiceYear", "InvoiceMonth")
    )
