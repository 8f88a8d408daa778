"""The three views over a tier: the standardized fact, salesperson KPIs and the territory bridge."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.dates import in_years
from tillbook.functions.money import margin_sql, sum_money_sql
from tillbook.operators.ranking import rank_sql, rank_within
from tillbook.operators.rows import union_by_name
from tillbook.sources.exposure import unregister_view
from tillbook.sources.inputs import read_tier
from tillbook.sources.schemas import INVOICE_DATE, REVENUE, SALE_SCHEMA
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import StoredTable

# Single source of truth for fact column renames. No report uses the other five columns.
STANDARD_NAMES = {
    "sale_key": "SaleKey",
    "city_key": "CityKey",
    "customer_key": "CustomerKey",
    "stock_item_key": "StockItemKey",
    "invoice_date_key": "InvoiceDateKey",
    "delivery_date_key": "DeliveryDateKey",
    "salesperson_key": "SalespersonKey",
    "quantity": "Quantity",
    "total_excluding_tax": "TotalExcludingTax",
    "profit": "Profit",
    "total_chiller_items": "TotalChillerItems",
    "total_dry_items": "TotalDryItems",
}
BRIDGE_KEYS = ("city_key", "salesperson_key", "customer_key")

# Names of a tier's table and views as exposed to SQL users.
TABLE_NAME = "Sale"
BASE_VIEW = "vw_Sales_Base"
KPI_VIEW = "vw_Salesperson_KPI"
BRIDGE_VIEW = "vw_Territory_Sales"

_KPI_RANK_ARGS = (
    ["InvoiceYear"],
    "SalespersonKey",
    "TotalRevenue",
    "RevenueRankByYear",
)
_MARGIN_SQL = margin_sql("TotalProfit", "TotalRevenue")
_KPI_COLUMNS = (
    "SalespersonKey",
    "InvoiceYear",
    "TransactionCount",
    "TotalRevenue",
    "TotalProfit",
    f"""cast(if(abs({_MARGIN_SQL}) > 999.99, raise_error('profit margin beyond 999.99%'), {_MARGIN_SQL})
             AS decimal(5,2)) AS ProfitMarginPct""",
    "RevenueRankByYear",
)


def standard_columns(raw_names: Iterable[str] = STANDARD_NAMES) -> list[str]:
    """Return SQL expressions that alias fact columns to their standard names."""
    return [f"{raw} AS {STANDARD_NAMES[raw]}" for raw in raw_names]


def standardize_sales(sales: DataFrame) -> DataFrame:
    """Select and rename the twelve columns used by reports, leaving their values unchanged."""
    return sales.selectExpr(*standard_columns())


def territory_bridge(sales: DataFrame) -> DataFrame:
    """Return the distinct combinations of city, salesperson and customer that have a sale."""
    return sales.selectExpr(*standard_columns(BRIDGE_KEYS)).distinct()


def _yearly_totals_sql(relation: str, keyed: bool) -> str:
    return f"""
        SELECT salesperson_key AS SalespersonKey, year({INVOICE_DATE}) AS InvoiceYear,
               count({"*" if keyed else "DISTINCT sale_key"}) AS TransactionCount,
               {sum_money_sql(REVENUE)} AS TotalRevenue, {sum_money_sql("profit")} AS TotalProfit
        FROM {relation} GROUP BY ALL
    """


def _rank_yearly_totals(sales: DataFrame, keyed: bool) -> DataFrame:
    totals = sales.sparkSession.sql(_yearly_totals_sql("{tier}", keyed), tier=sales)
    return rank_within(materialize(totals), *_KPI_RANK_ARGS)


def salesperson_kpi(sales: DataFrame, keyed: bool = False) -> DataFrame:
    """Compute each salesperson's yearly transactions, revenue, profit, margin and revenue rank.

    Transactions are distinct sale keys. Pass `keyed` for production, whose keys are unique, to
    count rows instead of shuffling every key. An absolute margin above 999.99% fails the job.
    """
    return _rank_yearly_totals(sales, keyed).selectExpr(*_KPI_COLUMNS)


def kpi_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the stored salesperson KPI table, partitioned by year."""
    schema = StructType.fromDDL(
        "SalespersonKey bigint, InvoiceYear int, TransactionCount bigint,"
        " TotalRevenue decimal(18,2), TotalProfit decimal(18,2), RevenueRankByYear bigint"
    )
    return StoredTable(spark, location, schema, partition_by="InvoiceYear")


def refresh_kpi(
    table: StoredTable,
    sales: DataFrame,
    years: Iterable[int] | None = None,
    keyed: bool = False,
) -> None:
    """Recompute the stored KPIs for the given years, or for all years if `years` is None.

    Ranks and distinct counts are non-additive, so each year's partition is overwritten, which also
    makes the refresh idempotent. Only the requested years' sales are read.
    """
    if years is None:
        table.overwrite(_rank_yearly_totals(sales, keyed))
    elif years := set(years):
        kpi_df = _rank_yearly_totals(sales.filter(in_years(INVOICE_DATE, years)), keyed)
        table.snapshot().draft(kpi_df, replacing=map(str, years)).publish()


def publish_views(
    spark: SparkSession,
    tier: str | None,
    sales: StoredTable | str,
    database: str | None = None,
) -> dict[str, str]:
    """Register a tier and its views as `<tier>_<name>` and return those names, keyed by view.

    With a `database` the views persist in the catalog; otherwise they are session-scoped. They
    are defined in SQL and not materialized. Views over a Parquet folder reflect new files as they
    arrive, and views over a stored table reflect every load published to its location.
    """
    prefix = (f"{database}." if database else "") + (f"{tier}_" if tier else "")
    create = "CREATE OR REPLACE VIEW" if database else "CREATE OR REPLACE TEMP VIEW"
    table = prefix + TABLE_NAME
    stored = (
        sales
        if isinstance(sales, StoredTable)
        else StoredTable(spark, sales, SALE_SCHEMA)
    )
    if stored is sales or stored.exists():
        stored.expose(table, lasting=bool(database))
    else:
        columns = ", ".join(read_tier(spark, sales).columns)
        escaped_path = stored.root.qualified().replace("`", "``")
        unregister_view(spark, table)
        spark.sql(f"{create} {table} AS SELECT {columns} FROM parquet.`{escaped_path}`")
    views = {
        BASE_VIEW: f"SELECT {', '.join(standard_columns())} FROM {table}",
        KPI_VIEW: f"""WITH yearly AS ({_yearly_totals_sql(table, keyed=False)})
                      SELECT {", ".join(_KPI_COLUMNS)} FROM ({rank_sql("yearly", *_KPI_RANK_ARGS)})""",
        BRIDGE_VIEW: f"SELECT DISTINCT {', '.join(standard_columns(BRIDGE_KEYS))} FROM {table}",
    }
    for name, query in views.items():
        spark.sql(f"{create} {prefix}{name} AS {query}")
    return {name: prefix + name for name in (TABLE_NAME, *views)}


def count_view_rows(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name (`ViewName`) and row count (`Rows`) of each view."""
    return union_by_name(
        df.select(F.lit(name).alias("ViewName"), F.count("*").alias("Rows"))
        for name, df in views.items()
    )
