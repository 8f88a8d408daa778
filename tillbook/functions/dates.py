"""Date expressions. Loads and most reports use a monthly grain."""

from calendar import monthrange
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business trades Monday to Saturday (Monday = 0).
TRADING_WEEKDAYS = (0, 1, 2, 3, 4, 5)


def trading_days(
    month: date, weekdays: Collection[int] = TRADING_WEEKDAYS
) -> list[date]:
    """Return the dates in a month that fall on the given weekdays."""
    days = (
        month.replace(day=day + 1)
        for day in range(monthrange(month.year, month.month)[1])
    )
    return [day for day in days if day.weekday() in weekdays]


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: str) -> Column:
    """Return the number of months since January of year 0; consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_from_number(number_col: str) -> Column:
    """Convert a `month_number` value back to the first day of that month."""
    return F.expr(
        f"make_date(cast({number_col} div 12 AS int), {number_col} % 12 + 1, 1)"
    )


def shipping_days(invoice_date_col: str, delivery_date_col: str) -> Column:
    """Count calendar days from invoice to delivery: null if either is null, negative if reversed."""
    return F.datediff(delivery_date_col, invoice_date_col)


def in_months(date_col: str, months: Iterable[date]) -> Column:
    """Build a predicate matching dates in the given months; null for a null date.

    Adjacent months are merged into date ranges so the predicate can be pushed down to Parquet
    row-group statistics. Filtering on `year(date_col)` and `month(date_col)` would scan every row.
    """
    ranges: list[list[date]] = []
    for start in sorted({month.replace(day=1) for month in months}):
        end = start.replace(day=monthrange(start.year, start.month)[1])
        if ranges and (start - ranges[-1][1]).days == 1:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    predicates = [
        f"({date_col} >= DATE'{start}' AND {date_col} <= DATE'{end}')"
        for start, end in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def in_years(date_col: str, years: Iterable[int]) -> Column:
    """Build an `in_months` predicate covering whole calendar years."""
    return in_months(
        date_col, [date(year, month, 1) for year in years for month in range(1, 13)]
    )


def outside_months(date_col: str, months: Iterable[date]) -> Column:
    """Build a predicate matching non-null dates outside the given months."""
    return F.isnotnull(date_col) & ~in_months(date_col, months)
