"""Data quality queries over a directory of input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import TRADING_WEEKDAYS
from tillbook.operators.rows import union_by_name
from tillbook.plans.months import list_months, exclude_months
from tillbook.plans.quality import drift, health, keys, targets
from tillbook.sources.inputs import Inputs, read_stored_schema
from tillbook.sources.schemas import TIERS
from tillbook.sources.scratch import Scratch


def health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tier's row count, date range, null keys, totals and duplicate sale keys."""
    tiers = Inputs(spark, data_dir).tiers()
    scratch = Scratch(spark)
    return union_by_name(
        health.health_profile(sales, name, scratch) for name, sales in tiers.items()
    )


def health_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PASS or FAIL for each tier on every health check rule."""
    return health.health_verdict(health_profile(spark, data_dir))


def tier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's stored schema with production's before rows are copied."""
    inputs = Inputs(spark, data_dir)
    schemas = {
        tier: read_stored_schema(spark, inputs.location(name))
        for tier, name in TIERS.items()
    }
    return health.describe_columns(spark, schemas, schemas["prod"])


def gate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source months would fail the quality gate, and why."""
    return health.health_by_month(Inputs(spark, data_dir).table("source_sale"))


def month_completeness(
    spark: SparkSession,
    data_dir: str,
    trading_weekdays: Collection[int] = TRADING_WEEKDAYS,
) -> DataFrame:
    """Report whether each tier's months cover all trading days, since loading a month closes it."""
    return union_by_name(
        health.month_completeness(sales, trading_weekdays).selectExpr(
            f"'{tier}' AS Tier", "*"
        )
        for tier, sales in Inputs(spark, data_dir).tiers().items()
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's sale keys that are null, duplicated or already in production."""
    inputs = Inputs(spark, data_dir)
    production = inputs.table("prod_sale")
    backlog = exclude_months(inputs.table("source_sale"), list_months(production))
    return keys.find_key_violations(backlog, production)


def duplicate_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source's duplicate sale keys, distinguishing replays from conflicting rows."""
    return keys.summarize_duplicate_keys(Inputs(spark, data_dir).table("source_sale"))


def orphan_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production's orphan foreign keys, which pass the gate but show as blanks in reports."""
    table = Inputs(spark, data_dir).table
    dimensions = {
        "customer": ("customer_key", table("dim_customer").select("customer_key")),
        "product": ("stock_item_key", table("dim_stock_item").select("stock_item_key")),
        "city": ("city_key", table("dim_city").select("city_key")),
        "employee": ("salesperson_key", table("dim_employee").select("employee_key")),
    }
    return keys.find_orphan_keys(table("prod_sale"), dimensions)


def reconcile_tiers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source with production to identify missing, partial or drifted months."""
    inputs = Inputs(spark, data_dir)
    return drift.reconcile_by_month(
        inputs.table("source_sale"), inputs.table("prod_sale")
    )


def late_and_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales inserted, updated or deleted in the source after their month closed."""
    inputs = Inputs(spark, data_dir)
    production = inputs.table("prod_sale")
    return drift.find_changed_sales(
        inputs.table("source_sale"), production, list_months(production)
    )


def revenue_target_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid and duplicate revenue targets, and months with sales but no target."""
    table = Inputs(spark, data_dir).table
    return targets.review_targets(
        *map(table, ("revenue_target", "prod_sale", "dim_employee"))
    )
