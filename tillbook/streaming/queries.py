"""Streaming jobs that process all available data in a folder of input tables, then stop.

Each run uses a new workspace and returns the stream's output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.loading.production import ProductionTable, quarantine_table
from tillbook.plans.model.star import SalesModel
from tillbook.plans.model.views import standard_columns
from tillbook.plans.months import month_totals
from tillbook.sources.inputs import Inputs, adopt
from tillbook.sources.schemas import INVOICE_DATE, REVENUE, SALE_SCHEMA, SALE_KEY
from tillbook.sources.scratch import new_workspace
from tillbook.sources.stored import StoredTable
from tillbook.streaming import health, loading, reports
from tillbook.streaming.feed import SaleFeed


def _create_feed(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[SaleFeed, str]:
    workspace = new_workspace(spark, "stream")
    return (
        SaleFeed(
            spark,
            Inputs(spark, data_dir).location(table_name),
            f"{workspace}/checkpoint",
        ),
        workspace,
    )


def stream_load_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream open months into production, deduplicated by key, and return the added sales."""
    feed, workspace = _create_feed(spark, data_dir, "source_sale")
    production = ProductionTable(spark, f"{workspace}/production")
    existing_partitions = (
        adopt(production, Inputs(spark, data_dir).location("prod_sale"))
        .snapshot()
        .partitions
    )
    quarantine = quarantine_table(spark, f"{workspace}/quarantine")
    loading.load_new_months(feed, production, quarantine).awaitTermination()
    snapshot = production.snapshot()
    output_columns = standard_columns(
        [SALE_KEY, INVOICE_DATE, "customer_key", REVENUE, "profit"]
    )
    return snapshot.read(snapshot.partitions - existing_partitions).selectExpr(
        *output_columns
    )


def stream_late_row_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late-arriving sales by closed month, alongside production's row count."""
    feed, workspace = _create_feed(spark, data_dir, "source_sale")
    prod_df = Inputs(spark, data_dir).table("prod_sale")
    late_table = StoredTable(spark, f"{workspace}/late", SALE_SCHEMA)
    loading.monitor_late_rows(feed, prod_df, late_table).awaitTermination()
    late_totals_df = month_totals(late_table.read()).selectExpr(
        "MonthStart", "RowCount AS LateRows", "Revenue AS LateRevenue"
    )
    prod_counts_df = month_totals(prod_df).selectExpr(
        "MonthStart", "RowCount AS ProdRows"
    )
    return late_totals_df.join(prod_counts_df, "MonthStart")


def stream_territory_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend production's territory bridge with new key combinations from the source."""
    feed, workspace = _create_feed(spark, data_dir, "source_sale")
    prod_df = Inputs(spark, data_dir).table("prod_sale")
    bridge = loading.bridge_table(spark, f"{workspace}/bridge")
    loading.extend_bridge(feed, prod_df, bridge).awaitTermination()
    return bridge.read()


def stream_month_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the quality gate metrics and verdict for each source month."""
    feed, workspace = _create_feed(spark, data_dir, "source_sale")
    table = health.month_health_table(spark, f"{workspace}/health")
    health.track_month_health(feed, table).awaitTermination()
    return table.read()


def stream_territory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each territory's monthly revenue, profit and margin."""
    feed, workspace = _create_feed(spark, data_dir, "prod_sale")
    model = SalesModel.over_inputs(spark, data_dir)
    table = reports.territory_totals_table(spark, f"{workspace}/totals")
    reports.track_territory_totals(feed, model, table).awaitTermination()
    return table.read()


def stream_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each salesperson's yearly scorecard of revenue against target."""
    feed, workspace = _create_feed(spark, data_dir, "prod_sale")
    model = SalesModel.over_inputs(spark, data_dir)
    table = reports.target_cards_table(spark, f"{workspace}/cards")
    reports.track_target_attainment(feed, model, table).awaitTermination()
    return table.read()
