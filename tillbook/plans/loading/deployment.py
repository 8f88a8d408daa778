"""Warehouse deployment: create both tiers, publish their catalog views and run the first load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.status import pass_fail
from tillbook.operators.rows import create_literal_df, union_by_name
from tillbook.plans.loading.production import lay_out
from tillbook.plans.loading.warehouse import Cycle, Warehouse
from tillbook.plans.model import views
from tillbook.plans.quality.gate import compute_gate_metrics
from tillbook.sources.inputs import read_tier


@dataclass(frozen=True)
class Deployment:
    """The first load cycle, with view metrics per `Tier` and `Phase` (before and after loading)."""

    cycle: Cycle
    verification: DataFrame


def verify_views(
    spark: SparkSession, views_by_tier: dict[str, dict[str, str]]
) -> DataFrame:
    """Collect each tier's current metrics by querying its views by name from a new session."""
    session = spark.newSession()

    def compute_tier_metrics(tier: str, view_names: dict[str, str]) -> DataFrame:
        def aggregate_view(view: str, *aggregates) -> DataFrame:
            return session.table(view_names[view]).select(*aggregates)

        row_count = F.count("*")
        revenue = total("TotalExcludingTax").alias("Revenue")
        gate_metrics_df = compute_gate_metrics(
            session.table(view_names[views.TABLE_NAME])
        )
        metric_dfs = (
            aggregate_view(views.BASE_VIEW, row_count.alias("BaseRows"), revenue),
            aggregate_view(views.KPI_VIEW, row_count.alias("KpiRows")),
            aggregate_view(views.BRIDGE_VIEW, row_count.alias("BridgeRows")),
            gate_metrics_df.select(pass_fail("Passed").alias("Verdict")),
        )
        return union_by_name(metric_dfs).withColumn("Tier", F.lit(tier))

    metric_cols = ("BaseRows", "KpiRows", "BridgeRows", "Revenue", "Verdict")
    metrics_df = union_by_name(
        compute_tier_metrics(*entry) for entry in views_by_tier.items()
    )
    summary_df = metrics_df.groupBy("Tier").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    return create_literal_df(spark, summary_df.collect(), summary_df.schema)


def deploy(
    warehouse: Warehouse,
    staging_path: str,
    production_path: str,
    database: str = "default",
) -> Deployment:
    """Create both tiers, publish their views in an existing database, load a month, and verify.

    The columns of all three inputs and the production keys are validated before anything is
    published. Existing tiers are not overwritten, so redeploying preserves every month already
    loaded.
    """
    spark = warehouse.spark
    tiers = {"staging": warehouse.staging, "prod": warehouse.production}
    warehouse.read_source()
    staging_df = read_tier(spark, staging_path)
    production_df = read_tier(spark, production_path)
    if not warehouse.production.exists():
        lay_out(warehouse.production, production_df)
    if not warehouse.staging.exists():
        warehouse.staging.overwrite(staging_df)
    views_by_tier = {
        tier: views.publish_views(spark, tier, tiers[tier], database) for tier in tiers
    }

    def verify_phase(phase: str) -> DataFrame:
        return verify_views(spark, views_by_tier).select(
            F.lit(phase).alias("Phase"), "*"
        )

    pre_load_df = verify_phase("DEPLOYED")
    cycle = warehouse.run_cycle()
    return Deployment(cycle, pre_load_df.union(verify_phase("AFTER_LOAD")))
