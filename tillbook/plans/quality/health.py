"""Tier health checks: diagnostic metrics and a PASS or FAIL result for each rule."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.dates import TRADING_WEEKDAYS
from tillbook.functions.money import sum_money_or_null
from tillbook.functions.status import pass_fail
from tillbook.operators.rows import create_literal_df
from tillbook.plans.months import with_month
from tillbook.plans.quality.keys import find_duplicate_keys
from tillbook.sources.inputs import read_tier
from tillbook.sources.schemas import INVOICE_DATE, REVENUE, column_types
from tillbook.sources.scratch import Scratch

# Dimension keys that must not be null, mapped to their names in the health check output.
CHECKED_KEYS = {
    "customer_key": "CustomerKey",
    "stock_item_key": "StockItemKey",
    "salesperson_key": "SalespersonKey",
    "city_key": "CityKey",
}
NULL_COUNTS = [f"Null_{name}s" for name in CHECKED_KEYS.values()]


def null_counts() -> list[Column]:
    """Return a null-count aggregate per dimension key. On empty input these are null, not 0."""
    return [
        F.expr(f"sum(cast({key} IS NULL AS bigint)) AS {count_col}")
        for key, count_col in zip(CHECKED_KEYS, NULL_COUNTS)
    ]


def month_verdict() -> Column:
    """Return PASS for a month without null dimension keys or duplicate sale keys, else FAIL."""
    return pass_fail(f"{' + '.join(NULL_COUNTS)} + Duplicate_SaleKeys = 0").alias(
        "Verdict"
    )


def health_profile(sales: DataFrame, name: str, scratch: Scratch) -> DataFrame:
    """Profile a tier in one row: row count, date range, null keys, totals and duplicate sale keys.

    Duplicate detection uses only the key column, so no other column is shuffled.
    """
    metrics = sales.select(
        F.lit(name).alias("Database_Name"),
        F.expr("count(*) AS Row_Count"),
        F.expr(f"min({INVOICE_DATE}) AS Earliest_Date"),
        F.expr(f"max({INVOICE_DATE}) AS Latest_Date"),
        *null_counts(),
        sum_money_or_null(REVENUE).alias("Total_Revenue"),
        sum_money_or_null("profit").alias("Total_Profit"),
    )
    duplicates = find_duplicate_keys(sales, scratch).selectExpr("count(*)")
    return metrics.withColumn("Duplicate_SaleKeys", duplicates.scalar())


def health_verdict(profile: DataFrame) -> DataFrame:
    """Return PASS or FAIL for each rule. An empty tier passes only the duplicate key rule."""
    return profile.select(
        "Database_Name",
        *(
            pass_fail(f"{count_col} = 0").alias(f"{name}_Nulls")
            for name, count_col in zip(CHECKED_KEYS.values(), NULL_COUNTS)
        ),
        pass_fail("Duplicate_SaleKeys = 0").alias("Duplicate_SaleKeys"),
        pass_fail("Row_Count > 0").alias("Has_Rows"),
    )


@dataclass(frozen=True)
class HealthCheck:
    """The profile and verdict from one tier's health check."""

    profile: DataFrame
    verdict: DataFrame

    @property
    def passed(self) -> bool:
        return set(self.verdict.drop("Database_Name").first()) == {"PASS"}


def check_health(spark: SparkSession, location: str, name: str) -> HealthCheck:
    """Check the tier at `location`. It is read once, so the profile and verdict are consistent."""
    with Scratch(spark) as scratch:
        metrics = health_profile(read_tier(spark, location), name, scratch)
        profile = create_literal_df(spark, [metrics.first()], metrics.schema)
    return HealthCheck(profile, health_verdict(profile))


def health_by_month(sales: DataFrame) -> DataFrame:
    """Compute the quality gate metrics and verdict for each month, excluding undated rows."""
    dated = with_month(sales.filter(F.isnotnull(INVOICE_DATE)))
    metrics = dated.groupBy("MonthStart").agg(
        F.expr("count(*) AS Row_Count"), *null_counts()
    )
    duplicates = (
        find_duplicate_keys(dated, Scratch(sales.sparkSession), ["MonthStart"])
        .groupBy("MonthStart")
        .agg(F.expr("count(*) AS Duplicate_SaleKeys"))
    )
    return (
        metrics.join(duplicates, "MonthStart", "left")
        .fillna(0)
        .select("*", month_verdict())
    )


def month_completeness(
    sales: DataFrame, weekdays: Collection[int] = TRADING_WEEKDAYS
) -> DataFrame:
    """Report each month's sales coverage of its trading days, as defined by `weekdays`.

    `Status` is PARTIAL if sales start after the month's first trading day or end before its last,
    GAPS if any trading day in between has no sales, and COMPLETE otherwise.
    """
    daily_counts = sales.filter(F.isnotnull(INVOICE_DATE)).groupBy(INVOICE_DATE).count()
    trading_days = F.filter(
        F.sequence("MonthStart", F.last_day("MonthStart")),
        lambda day: F.weekday(day).isin(*weekdays),
    )
    first_date = F.min(INVOICE_DATE)
    last_date = F.max(INVOICE_DATE)
    missing_days = F.size(trading_days) - F.count_if(
        F.weekday(INVOICE_DATE).isin(*weekdays)
    )
    is_partial = (first_date > F.array_min(trading_days)) | (
        last_date < F.array_max(trading_days)
    )
    status = (
        F.when(is_partial, "PARTIAL")
        .when(missing_days > 0, "GAPS")
        .otherwise("COMPLETE")
    )
    return (
        with_month(daily_counts)
        .groupBy("MonthStart")
        .agg(
            F.sum("count").alias("RowCount"),
            first_date.alias("FirstInvoiceDate"),
            last_date.alias("LastInvoiceDate"),
            missing_days.alias("TradingDaysMissing"),
            status.alias("Status"),
        )
    )


def describe_columns(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    production_schema: StructType,
) -> DataFrame:
    """List each tier's columns in stored order, and whether each name and type match production."""
    expected = column_types(production_schema)
    rows = [
        (
            tier,
            position,
            name,
            data_type.lower().replace(" ", ""),
            expected.get(name) == data_type,
        )
        for tier, schema in schemas.items()
        for position, (name, data_type) in enumerate(
            column_types(schema).items(), start=1
        )
    ]
    return create_literal_df(
        spark,
        rows,
        "Tier string, ORDINAL_POSITION int, COLUMN_NAME string, DATA_TYPE string,"
        " MatchesProd boolean",
    )
