"""Data quality checks for manually maintained revenue targets, before they drive KPI statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import total, sum_money_or_null
from tillbook.operators.rows import union_by_name
from tillbook.plans.months import filter_to_months, with_month
from tillbook.sources.schemas import REVENUE

# Maps each finding to its SQL predicate, evaluated per salesperson and month.
FINDINGS = {
    "UNDATED": "MonthStart IS NULL",
    "UNKNOWN_SALESPERSON": "TargetRows > 0 AND employee_key IS NULL",
    "NULL_AMOUNT": "HasNullAmount",
    "REPEATED": "HasRepeat",
    "NOT_POSITIVE": "Target <= 0",
    "NO_TARGET": "TargetRows = 0",
}


def review_targets(
    targets: DataFrame, production: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per salesperson, month and finding in `FINDINGS`, with target and revenue.

    Sales without a target are flagged only in months that have at least one target. Targets and
    sales are unioned and aggregated instead of joined, so partial aggregation reduces a skewed
    salesperson key to one row per task and month.
    """
    targets_with_month = targets.withColumn("MonthStart", month_start("target_date"))
    target_months = [
        month
        for (month,) in targets_with_month.select("MonthStart")
        .dropna()
        .distinct()
        .collect()
    ]
    target_counts = targets_with_month.groupBy(*targets_with_month.columns).agg(
        F.count("*").alias("Copies"),
        sum_money_or_null("target_revenue").alias("Target"),
    )
    sales = with_month(filter_to_months(production, target_months)).filter(
        "salesperson_key IS NOT NULL"
    )
    monthly_totals = (
        union_by_name(
            [target_counts, sales.select("salesperson_key", "MonthStart", REVENUE)]
        )
        .groupBy(F.col("salesperson_key").alias("SalespersonKey"), "MonthStart")
        .agg(
            F.expr("coalesce(sum(Copies), 0) AS TargetRows"),
            sum_money_or_null("Target").alias("Target"),
            total(REVENUE).alias("Revenue"),
            F.expr("bool_or(Copies > 0 AND target_revenue IS NULL) AS HasNullAmount"),
            F.expr("bool_or(Copies > 1) AS HasRepeat"),
        )
    )
    findings = F.array(
        *(F.when(F.expr(predicate), finding) for finding, predicate in FINDINGS.items())
    )
    return monthly_totals.join(
        employees, F.expr("SalespersonKey = employee_key"), "left"
    ).select(
        "SalespersonKey",
        "MonthStart",
        F.explode(F.array_compact(findings)).alias("Finding"),
        "TargetRows",
        "Target",
        "Revenue",
    )
