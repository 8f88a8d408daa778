"""Persist the star schema and refresh its stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.loading.production import ProductionTable
from tillbook.plans.model.dimensions import DIMENSIONS, require_unique
from tillbook.plans.model.measures import totals
from tillbook.plans.model.star import SalesModel
from tillbook.plans.model.views import standardize_sales
from tillbook.session import run_concurrently
from tillbook.sources.inputs import Inputs, read_tier
from tillbook.sources.stored import Draft, StoredTable


def draft_fact(spark: SparkSession, production: str, location: str) -> Draft:
    """Write a draft of the standardized fact table, partitioned by month, without a shuffle.

    The fact table's manifest records the production folders each month was copied from. Published
    folders are immutable, so only months loaded, restated or merged since the last refresh are
    rewritten. Plain Parquet has no such guarantee and is copied in full.
    """
    sales = standardize_sales(read_tier(spark, production))
    fact = StoredTable(
        spark, location, sales.schema, "trunc(InvoiceDateKey, 'month')"
    ).snapshot()
    table = ProductionTable(spark, production)
    current = table.snapshot() if table.exists() else None
    if current is None or current.manifest.partition_by != table.partition_by:
        return fact.draft(sales, replacing=fact.partitions)
    origins = current.manifest.contents
    previous_origins = fact.manifest.origins
    months = fact.partitions | current.partitions
    stale = {
        month
        for month in months
        if origins.get(month, []) != previous_origins.get(month)
    }
    return fact.draft(
        standardize_sales(current.read(stale)), replacing=stale, origins=origins
    )


def refresh_model(
    spark: SparkSession, data_dir: str, location: str, production: str | None = None
) -> SalesModel:
    """Build the model's seven tables from the inputs and store them, replacing the last refresh.

    Dimension keys are validated first, and no table is published until all are written.
    """
    production = production or Inputs(spark, data_dir).location("prod_sale")
    model = SalesModel.over_inputs(spark, data_dir, production)
    tables = {name: model.table(name) for name in (*DIMENSIONS, "dim_date")}
    tables["fact_target"] = totals(
        model.targets, ["SalespersonKey", "MonthStart"], "TargetRows", "Target"
    )

    def validate_dimension(name: str) -> None:
        require_unique(tables[name], tables[name].columns[0], name)

    def draft_overwrite(name: str, df: DataFrame) -> Draft:
        snapshot = StoredTable(spark, f"{location}/{name}", df.schema).snapshot()
        return snapshot.draft(df, replacing=snapshot.partitions)

    run_concurrently(spark, *(partial(validate_dimension, name) for name in DIMENSIONS))
    drafts = run_concurrently(
        spark,
        partial(draft_fact, spark, production, f"{location}/fact_sales"),
        *(partial(draft_overwrite, name, df) for name, df in tables.items()),
    )
    for draft in drafts:
        draft.publish()
    return SalesModel.stored(spark, location)
