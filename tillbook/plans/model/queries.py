"""Model queries over a folder of input tables. Any writes go to a new workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.rows import union_by_name
from tillbook.plans.loading.warehouse import Warehouse
from tillbook.plans.model import dimensions, views
from tillbook.plans.model.measures import build_sale_lines, totals
from tillbook.plans.model.refresh import draft_fact, refresh_model
from tillbook.plans.model.star import MODEL_TABLES, SalesModel
from tillbook.plans.months import list_months, exclude_months
from tillbook.session import run_concurrently
from tillbook.sources.inputs import Inputs, adopt
from tillbook.sources.schemas import TIERS
from tillbook.sources.scratch import new_workspace


def sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized fact used by all reports: twelve production columns, renamed."""
    return views.standardize_sales(Inputs(spark, data_dir).table("prod_sale"))


def salesperson_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, revenue, profit, margin and revenue rank by salesperson and year."""
    return views.salesperson_kpi(Inputs(spark, data_dir).table("prod_sale"), keyed=True)


def territory_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of city, salesperson and customer in production."""
    return views.territory_bridge(Inputs(spark, data_dir).table("prod_sale"))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views over staging and production, and return each view's row count."""
    inputs = Inputs(spark, data_dir)

    def publish(tier: str) -> DataFrame:
        view_names = views.publish_views(spark, tier, inputs.location(TIERS[tier]))
        counts_df = views.count_view_rows(
            {view: spark.table(name) for view, name in view_names.items()}
        )
        return counts_df.select(F.lit(tier).alias("Tier"), "*")

    return union_by_name(
        run_concurrently(spark, lambda: publish("staging"), lambda: publish("prod"))
    )


def refresh_kpi_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store production's KPIs, add the new staged months, and recompute only the affected years."""
    inputs = Inputs(spark, data_dir)
    production_df = inputs.table("prod_sale")
    table = views.kpi_table(spark, new_workspace(spark, "kpi"))
    views.refresh_kpi(table, production_df, keyed=True)
    new_sales_df = exclude_months(
        inputs.table("staging_sale"), list_months(production_df)
    )
    years = sorted({month.year for month in list_months(new_sales_df)})
    views.refresh_kpi(table, production_df.unionByName(new_sales_df), years)
    is_refreshed = F.coalesce(F.col("InvoiceYear").isin(years), F.lit(False))
    return table.read().withColumn("Refreshed", is_refreshed)


def clean_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw customer extract to one trimmed, typed row per customer."""
    cleaned_df = dimensions.clean_customer_extract(
        Inputs(spark, data_dir).table("customer_extract")
    )
    return cleaned_df.withColumnsRenamed(
        dimensions.DIMENSIONS["dim_customer"]
    ).selectExpr(
        "CustomerKey",
        "extract_row_id AS ExtractRowId",
        "Customer",
        "BuyingGroup",
        "CreditLimit",
        "AccountOpened",
    )


def upsert_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer extract into a stored dimension and report the action per customer."""
    inputs = Inputs(spark, data_dir)
    table = dimensions.customer_table(spark, new_workspace(spark, "customers"))
    adopt(table, inputs.location("dim_customer"))
    changes_df = dimensions.upsert_customers(table, inputs.table("customer_extract"))
    merged_df = table.read().join(changes_df, "customer_key", "left")
    return dimensions.standardize_dimension("dim_customer", merged_df).selectExpr(
        "CustomerKey", "Customer", "BuyingGroup", "coalesce(Action, 'KEPT') AS Action"
    )


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the members of the four cleaned dimensions."""
    model = SalesModel.over_inputs(spark, data_dir)
    dimension_specs = {
        "customer": ("dim_customer", "CustomerKey", "Customer", "BuyingGroup"),
        "product": ("dim_stock_item", "StockItemKey", "Product"),
        "city": ("dim_city", "CityKey", "City", "State", "Territory"),
        "employee": ("dim_employee", "EmployeeKey", "Employee", "ManagerKey", "Login"),
    }
    return union_by_name(
        model.table(table).selectExpr(
            f"'{dimension}' AS Dimension",
            f"{key} AS MemberKey",
            f"{name} AS Name",
            *attributes,
        )
        for dimension, (table, key, name, *attributes) in dimension_specs.items()
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous dates covering all sales and targets, for time measures and month axes."""
    return SalesModel.over_inputs(spark, data_dir).table("dim_date")


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale enriched with customer, product, location and salesperson attributes."""
    labels = (
        "Customer",
        "BuyingGroup",
        "Product",
        "City",
        "State",
        "Territory",
        "Salesperson",
    )
    lines_df = SalesModel.over_inputs(spark, data_dir).lines(*labels)
    return lines_df.selectExpr(
        "SaleKey",
        "MonthStart",
        "ShippingDays",
        *labels,
        "Quantity",
        "Revenue",
        "Profit",
    )


def refresh_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star schema; report each table's row count, amount and unnamed member count."""
    model = refresh_model(spark, data_dir, new_workspace(spark, "model"))
    checks = {
        "fact_sales": [total("TotalExcludingTax").alias("Amount")],
        "fact_target": [total("Target").alias("Amount")],
    }
    for table, columns in dimensions.DIMENSIONS.items():
        _, name_column, *_ = columns.values()
        checks[table] = [F.count_if(F.isnull(name_column)).alias("Unnamed")]
    return union_by_name(
        model.table(table).select(
            F.lit(table).alias("TableName"),
            F.count("*").alias("RowCount"),
            *checks.get(table, []),
        )
        for table in MODEL_TABLES
    )


def refresh_fact_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table, load a month, and refresh incrementally by copying only that month."""
    warehouse = Warehouse.trial(spark, data_dir)
    location = new_workspace(spark, "fact")
    production_uri = warehouse.production.root.uri
    before = draft_fact(spark, production_uri, location).publish()
    warehouse.run_cycle()
    after = draft_fact(spark, production_uri, location).publish()
    refreshed_partitions = [
        part
        for part in after.partitions
        if after.folders([part]) != before.folders([part])
    ]
    lines_df = build_sale_lines(after.read()).withColumn(
        "Refreshed", F.coalesce(after.in_partitions(refreshed_partitions), F.lit(False))
    )
    return totals(
        lines_df, ["MonthStart", "Refreshed"], "Transactions", "Revenue", "Profit"
    )
