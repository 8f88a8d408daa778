"""Shared measure definitions, usable at any grain.

`build_sale_lines` gives every sale a column for each additive measure. A measure is an aggregate
over those columns and, if additive, yields a column of the same name. The same definition can
therefore aggregate sales and roll existing totals up to a coarser grain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_number, month_start, shipping_days
from tillbook.functions.money import subtract_money, margin_sql, percent, sum_money_sql
from tillbook.functions.status import attainment_status
from tillbook.operators.series import PERIOD

# Options for the reports' metric selector.
METRICS = ("Revenue", "Profit")
COUNTS = (
    "Transactions",
    "Quantity",
    "ChillerItems",
    "DryItems",
    "DeliveredRows",
    "ShippingDays",
)
# The additive base measures from which all sales measures are derived.
SALES_MEASURES = (*COUNTS, *METRICS)

_ADDITIVE_MEASURES_SQL = {
    **{name: f"coalesce(sum({name}), 0)" for name in COUNTS},
    **{name: f"coalesce({sum_money_sql(name)}, 0)" for name in METRICS},
    "TargetRows": "coalesce(sum(TargetRows), 0)",
    "Target": sum_money_sql("Target"),
}
MEASURES = {
    **_ADDITIVE_MEASURES_SQL,
    "MarginPct": margin_sql(
        _ADDITIVE_MEASURES_SQL["Profit"], _ADDITIVE_MEASURES_SQL["Revenue"]
    ),
    "AvgShippingDays": "try_divide(sum(ShippingDays), sum(DeliveredRows))",
}


def calendar_columns(date_column: str) -> dict[str, Column]:
    """Return a date column's calendar attributes; `Period` is a sequential month index."""
    return {
        "Date": F.col(date_column),
        "Year": F.year(date_column),
        "Quarter": F.quarter(date_column),
        "MonthStart": month_start(date_column),
        PERIOD: month_number(date_column),
    }


def build_sale_lines(
    sales_df: DataFrame, date_column: str = "InvoiceDateKey"
) -> DataFrame:
    """Add calendar attributes for `date_column` and additive measures to the standardized fact.

    Production's sale keys are unique, so each line is one transaction.
    """
    days = shipping_days("InvoiceDateKey", "DeliveryDateKey")
    return sales_df.withColumnsRenamed(
        {
            "TotalExcludingTax": "Revenue",
            "TotalChillerItems": "ChillerItems",
            "TotalDryItems": "DryItems",
        }
    ).withColumns(
        {
            **calendar_columns(date_column),
            "Transactions": F.lit(1),
            "ShippingDays": days,
            "DeliveredRows": F.isnotnull(days).cast("int"),
        }
    )


def measure_aggregates(*measures: str) -> list[Column]:
    """Return the aggregate expressions for the named measures."""
    return [F.expr(f"{MEASURES[name]} AS {name}") for name in measures]


def totals(df: DataFrame, group_by: Sequence[str], *measures: str) -> DataFrame:
    """Aggregate the named measures by `group_by`, from sale lines or finer-grained totals."""
    return df.groupBy(*group_by).agg(*measure_aggregates(*measures))


def aggregate_by_grains(
    df: DataFrame,
    label_column: str,
    grains: Mapping[str, Sequence[str]],
    *measures: str,
) -> DataFrame:
    """Compute `totals` at several grains in one pass; `label_column` names each row's grain."""
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    cases = []
    for name, grain in grains.items():
        grouping_bits = "".join("0" if column in grain else "1" for column in columns)
        cases.append(f"WHEN {int(grouping_bits, 2)} THEN '{name}'")
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *columns)
    grain_label = F.expr(f"CASE grouping_id() {' '.join(cases)} END AS {label_column}")
    return grouped.agg(grain_label, *measure_aggregates(*measures))


def unpivot_metrics(df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot the selected metric columns into rows of `Metric` and `Value`."""
    if not metrics or set(metrics) - set(METRICS):
        raise ValueError(f"metrics must be among {METRICS}, not {metrics}")
    id_columns = [name for name in df.columns if name not in METRICS]
    stack_args = ", ".join(f"'{metric}', {metric}" for metric in metrics)
    # Unlike `unpivot`, `stack` preserves partitioning, which avoids a shuffle in later windows.
    return df.selectExpr(
        *id_columns, f"stack({len(metrics)}, {stack_args}) AS (Metric, Value)"
    )


def add_target_variance(df: DataFrame) -> DataFrame:
    """Add variance, attainment and status to rows with `Revenue` and `Target`."""
    return df.withColumns(
        {
            "Variance": subtract_money("Revenue", "Target"),
            "VariancePct": percent("Revenue - Target", "Target"),
            "AttainmentPct": percent("Revenue", "Target"),
            "Status": attainment_status(),
        }
    )
