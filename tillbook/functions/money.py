"""Exact sums and ratios of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def sum_money_sql(amount_col: str) -> str:
    """Return SQL that sums a money column; null if there are no non-null values.

    Amounts are summed as integer cents. A decimal sum needs a 28-digit buffer, which Spark converts
    to and from a byte array for every row; a bigint has nine times the range of the result type.
    """
    return f"cast(sum(cast({amount_col} * 100 AS bigint)) * 0.01 AS {MONEY_TYPE})"


def sum_money_or_null(amount_col: str) -> Column:
    """Sum a money column, returning null if there are no non-null values."""
    return F.expr(sum_money_sql(amount_col))


def total(amount_col: str) -> Column:
    """Sum a money column, returning zero if there are no non-null values."""
    return F.expr(f"coalesce({sum_money_sql(amount_col)}, 0)")


def margin_sql(profit: str, revenue: str) -> str:
    """Return SQL for the profit margin percentage to two decimals, rounding half away from zero.

    Decimal division rounds its result, so double rounding could turn 1.004999... into 1.01.
    Truncating the quotient to three decimals is exact and never crosses a rounding boundary.
    """
    return f"cast(({profit} * 100000 div nullif({revenue}, 0)) * 0.001 AS {MONEY_TYPE})"


def margin_pct(profit: str = "Profit", revenue: str = "Revenue") -> Column:
    """Return profit as a percentage of revenue, to two decimals; null if revenue is zero."""
    return F.expr(margin_sql(profit, revenue))


def percent(numerator: str, denominator: str) -> Column:
    """Return the floating-point percentage of two SQL expressions; null on division by zero."""
    return F.expr(
        f"try_divide(100 * cast({numerator} AS double), cast({denominator} AS double))"
    )


def subtract_money(amount_col: str, base_col: str) -> Column:
    """Subtract `base_col` from `amount_col` and cast the result to the money type."""
    return F.expr(f"cast({amount_col} - {base_col} AS {MONEY_TYPE})")
