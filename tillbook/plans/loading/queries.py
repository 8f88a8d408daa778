"""Load jobs over a folder of input tables, each returning a report read back from its output.

The jobs run on a `Warehouse.trial` copy, so the inputs are never modified.
"""

from collections.abc import Collection
from dataclasses import astuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import TRADING_WEEKDAYS, in_months
from tillbook.functions.money import total
from tillbook.operators.keysets import bitmask_sql, key_block
from tillbook.operators.rows import create_literal_df, union_by_name
from tillbook.plans import months
from tillbook.plans.loading import repairs
from tillbook.plans.loading.deployment import deploy
from tillbook.plans.loading.production import (
    ProductionTable,
    initial_load,
    lay_out,
    quarantine_table,
    read_months,
)
from tillbook.plans.loading.promotion import (
    SUCCESS,
    attempt_promotion,
    prepare_promotion,
)
from tillbook.plans.loading.warehouse import Warehouse
from tillbook.plans.model.measures import build_sale_lines, aggregate_by_grains
from tillbook.plans.model.views import standard_columns, standardize_sales
from tillbook.sources.inputs import Inputs
from tillbook.sources.schemas import REVENUE, SALE_KEY
from tillbook.sources.scratch import new_workspace

# Load report messages. Runbooks and monitors depend on the exact wording.
STAGED_MESSAGE = "Run sp_PromoteDEVtoPROD to promote to PROD."
PROMOTED_MESSAGE = "Incremental promotion complete."


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of source months missing from production, in load order."""
    inputs = Inputs(spark, data_dir)
    return months.build_backlog(
        inputs.table("source_sale"), months.list_months(inputs.table("prod_sale"))
    )


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged months awaiting promotion."""
    inputs = Inputs(spark, data_dir)
    closed_months = months.list_months(inputs.table("prod_sale"))
    return months.find_pending_months(inputs.table("staging_sale"), closed_months)


def stage_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest month missing from production and report the staging totals."""
    warehouse = Warehouse.trial(spark, data_dir, staged=True)
    staged = warehouse.stage_latest_month()
    month = F.lit(staged.month and str(staged.month)).cast("date")
    return warehouse.staging.read().select(
        F.lit(staged.status).alias("Status"),
        F.year(month).alias("Staged_Year"),
        F.month(month).alias("Staged_Month"),
        F.expr(f"{staged.rows}L AS Rows_Loaded_To_DEV"),
        F.when(F.isnotnull(month), STAGED_MESSAGE).alias("Next_Step"),
        F.count("*").alias("Staging_Rows"),
        total(REVENUE).alias("Staging_Revenue"),
    )


def promote_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and atomically promote the new staged months, and report the outcome."""
    warehouse = Warehouse.trial(spark, data_dir, staged=True)
    result = attempt_promotion(warehouse.staging.read(), warehouse.production)
    return warehouse.production.read().select(
        F.lit(result.status).alias("Status"),
        F.expr(f"{result.rows_before}L AS PROD_Rows_Before"),
        F.expr(f"{result.rows_inserted}L AS New_Rows_Inserted"),
        F.count("*").alias("PROD_Rows_After"),
        F.expr(f"{result.undated_rows}L AS Undated_Rows"),
        total(REVENUE).alias("PROD_Revenue_After"),
        F.when(F.lit(result.status == SUCCESS), PROMOTED_MESSAGE).alias("Message"),
    )


def monthly_load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and promote one month, then return production's monthly totals."""
    warehouse = Warehouse.trial(spark, data_dir)
    cycle = warehouse.run_cycle()
    loaded_now = F.coalesce(in_months("MonthStart", cycle.loaded_months), F.lit(False))
    return months.month_totals(warehouse.production.read()).withColumns(
        {"LoadedNow": loaded_now, "Status": F.lit(cycle.status)}
    )


def load_finished_month(
    spark: SparkSession,
    data_dir: str,
    trading_weekdays: Collection[int] = TRADING_WEEKDAYS,
) -> DataFrame:
    """Load the latest complete month, deferring incomplete ones; report each missing month."""
    warehouse = Warehouse.trial(spark, data_dir)
    warehouse.trading_weekdays = trading_weekdays
    cycle = warehouse.run_cycle(hold_unfinished=True)
    deferred = cycle.staged.held
    due = cycle.staged.due
    statuses = dict.fromkeys(deferred, "HELD") | dict.fromkeys(due, "WAITING")
    statuses |= dict.fromkeys(due[:1], cycle.status)
    status_df = create_literal_df(
        spark,
        [(*astuple(missing), status) for missing, status in statuses.items()],
        "MonthStart date, SourceRows bigint, Earliest_Date date, Latest_Date date, Status string",
    )
    loaded_df = read_months(
        warehouse.production.snapshot(), [missing.month for missing in statuses]
    )
    return status_df.join(
        months.month_totals(loaded_df), "MonthStart", "left"
    ).selectExpr(*status_df.columns, "coalesce(RowCount, 0) AS RowsInserted")


def deploy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up both tiers with persistent views, load a month, and verify from another session."""
    location = Inputs(spark, data_dir).location
    workspace = new_workspace(spark, "deployment")
    warehouse = Warehouse(
        spark, location("source_sale"), f"{workspace}/staging", f"{workspace}/prod"
    )
    database = f"tillbook_trial_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{workspace}/catalog'")
    try:
        deployment = deploy(
            warehouse, location("staging_sale"), location("prod_sale"), database
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return deployment.verification


def drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monthly cycles until production is up to date or one fails; return a row per cycle."""
    cycles = Warehouse.trial(spark, data_dir).drain_backlog()
    return create_literal_df(
        spark,
        (
            (
                cycle_number,
                cycle.staged.month,
                cycle.status,
                cycle.staged.rows,
                cycle.promotion.rows_inserted,
                cycle.promotion.rows_after,
            )
            for cycle_number, cycle in enumerate(cycles, start=1)
        ),
        "Cycle int, MonthStart date, Status string, RowsStaged bigint, RowsInserted bigint,"
        " ProdRowsAfter bigint",
    )


def resume_interrupted_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop a promotion before it publishes, then rerun it twice.

    Each step reopens the tables by location, as a restarted job would. Each output row summarizes
    what a reader of production sees after that step.
    """
    warehouse = Warehouse.trial(spark, data_dir, staged=True)
    locations = (
        warehouse.source,
        warehouse.staging.root.uri,
        warehouse.production.root.uri,
    )
    steps = {
        "BEFORE": None,
        "STOPPED": prepare_promotion,
        "RESUMED": attempt_promotion,
        "REPEATED": attempt_promotion,
    }
    snapshot_dfs = []
    for phase, step in steps.items():
        restarted = Warehouse(spark, *locations)
        if step:
            step(restarted.staging.read(), restarted.production)
        snapshot_dfs.append(
            restarted.production.read().withColumn("Phase", F.lit(phase))
        )
    block_stats_df = (
        months.with_month(union_by_name(snapshot_dfs))
        .groupBy("Phase", key_block(SALE_KEY))
        .agg(
            F.expr("count(*) AS RowCount"),
            F.expr(f"bit_count(bit_or({bitmask_sql(SALE_KEY)})) AS SaleKeys"),
            F.expr("sort_array(collect_set(MonthStart)) AS Months"),
            total(REVENUE).alias("Revenue"),
        )
    )
    phase_stats_df = block_stats_df.groupBy("Phase").agg(
        F.expr("sum(RowCount) AS RowCount"),
        F.expr("sum(SaleKeys) FILTER (WHERE Block IS NOT NULL) AS SaleKeys"),
        F.expr("bigint(size(array_distinct(flatten(collect_set(Months))))) AS Months"),
        total("Revenue").alias("Revenue"),
    )
    phases_df = create_literal_df(spark, [[phase] for phase in steps], "Phase string")
    metrics = ("RowCount", "SaleKeys", "Months", "Revenue")
    return phases_df.join(phase_stats_df, "Phase", "left").selectExpr(
        "Phase", *(f"coalesce({metric}, 0) AS {metric}" for metric in metrics)
    )


def prepare_production_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write production optimized for lookups; return totals by date, customer and salesperson."""
    production = ProductionTable(spark, new_workspace(spark, "production"))
    lay_out(production, Inputs(spark, data_dir).table("prod_sale"))
    lookups = {
        "invoice_date": ["InvoiceDateKey"],
        "customer": ["CustomerKey"],
        "salesperson": ["SalespersonKey"],
    }
    lines_df = build_sale_lines(standardize_sales(production.read()))
    return aggregate_by_grains(
        lines_df, "Lookup", lookups, "Transactions", "Revenue"
    ).selectExpr(
        "Lookup",
        *(key for (key,) in lookups.values()),
        "Transactions AS RowCount",
        "Revenue",
    )


def initial_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into production and report loaded and quarantined rows by month."""
    workspace = new_workspace(spark, "initial-load")
    production = ProductionTable(spark, f"{workspace}/production")
    quarantine = quarantine_table(spark, f"{workspace}/quarantine")
    initial_load(Inputs(spark, data_dir).table("source_sale"), production, quarantine)
    combined_df = months.with_month(
        union_by_name([production.read(), quarantine.read()])
    )
    return combined_df.groupBy(
        "MonthStart", F.expr("coalesce(reason, 'LOADED') AS Outcome")
    ).agg(F.count("*").alias("RowCount"), total(REVENUE).alias("Revenue"))


def backfill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole backlog in one batch, skipping rejected months; return a row per month."""
    warehouse = Warehouse.trial(spark, data_dir)
    outcomes = repairs.backfill(warehouse.read_source(), warehouse.production)
    status_df = create_literal_df(
        spark,
        [(outcome.month, outcome.status, outcome.source_rows) for outcome in outcomes],
        "MonthStart date, Status string, SourceRows bigint",
    )
    loaded_df = read_months(
        warehouse.production.snapshot(), [outcome.month for outcome in outcomes]
    )
    return status_df.join(
        months.month_totals(loaded_df), "MonthStart", "left"
    ).selectExpr(
        *status_df.columns,
        "coalesce(RowCount, 0) AS RowsInserted",
        "coalesce(Revenue, 0) AS RevenueInserted",
    )


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected sales into closed months; report each production row's action."""
    warehouse = Warehouse.trial(spark, data_dir)
    changes_df = repairs.merge_late_rows(warehouse.read_source(), warehouse.production)
    output_columns = (
        SALE_KEY,
        "customer_key",
        "invoice_date_key",
        "delivery_date_key",
        "quantity",
        REVENUE,
        "profit",
    )
    merged_df = warehouse.production.read().join(changes_df, SALE_KEY, "left")
    return merged_df.selectExpr(
        *standard_columns(output_columns), "coalesce(Action, 'KEPT') AS Action"
    )


def restate_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload closed months that differ from the source; report monthly totals before and after."""
    warehouse = Warehouse.trial(spark, data_dir)

    def read_month_totals(suffix: str) -> DataFrame:
        return months.month_totals(warehouse.production.read()).selectExpr(
            "MonthStart", f"RowCount AS Rows{suffix}", f"Revenue AS Revenue{suffix}"
        )

    before_df = read_month_totals("Before")
    statuses = repairs.restate_months(warehouse.read_source(), warehouse.production)
    return (
        create_literal_df(spark, statuses.items(), "MonthStart date, Status string")
        .join(before_df.join(read_month_totals("After"), "MonthStart"), "MonthStart")
        .select(
            "MonthStart",
            "Status",
            "RowsBefore",
            "RowsAfter",
            "RevenueBefore",
            "RevenueAfter",
        )
    )
