"""Dimension cleaning, customer dimension upserts and the date dimension."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import KeyViolation
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.text import clean, parse_amount, parse_day, principal
from tillbook.operators.rows import latest_per_key
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.scratch import Scratch
from tillbook.sources.stored import StoredTable

# Source-to-model column names per dimension, in order: key, member name, other attributes.
DIMENSIONS = {
    "dim_customer": {
        "customer_key": "CustomerKey",
        "customer_name": "Customer",
        "buying_group": "BuyingGroup",
        "credit_limit": "CreditLimit",
        "account_opened": "AccountOpened",
        "updated_at": "UpdatedAt",
    },
    "dim_stock_item": {
        "stock_item_key": "StockItemKey",
        "stock_item_name": "Product",
        "is_chiller_stock": "IsChillerStock",
        "list_price": "ListPrice",
        "marketing_text": "MarketingText",
    },
    "dim_city": {
        "city_key": "CityKey",
        "city_name": "City",
        "state_province": "State",
        "sales_territory": "Territory",
        "latitude": "Latitude",
        "longitude": "Longitude",
    },
    "dim_employee": {
        "employee_key": "EmployeeKey",
        "employee_name": "Employee",
        "manager_key": "ManagerKey",
        "login_name": "Login",
        "is_salesperson": "IsSalesperson",
    },
}
# Text columns that need more than trimming.
_TEXT_PARSERS = {
    "login_name": principal,
    "credit_limit": parse_amount,
    "account_opened": parse_day,
}


def clean_text(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]] = _TEXT_PARSERS
) -> DataFrame:
    """Trim each string column and convert blanks to null, or apply its entry in `parsers`."""
    return df.withColumns(
        {
            name: parsers.get(name, clean)(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def clean_dimension(raw_df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Clean a raw extract, keeping the latest row per key by `order_by` and dropping null keys."""
    return clean_text(latest_per_key(raw_df.filter(F.isnotnull(key)), key, order_by))


def standardize_dimension(name: str, df: DataFrame) -> DataFrame:
    """Clean a dimension's text and rename its columns to the model's names."""
    return clean_text(df).withColumnsRenamed(DIMENSIONS[name])


def require_unique(df: DataFrame, key: str, description: str) -> None:
    """Raise `KeyViolation` if the key column contains nulls or duplicates."""
    row_count, key_count = df.selectExpr("count(*)", f"count(DISTINCT {key})").first()
    if row_count != key_count:
        raise KeyViolation(
            f"{description} has {row_count} rows but {key_count} values of {key}"
        )


def clean_customer_extract(extract_df: DataFrame) -> DataFrame:
    """Return each customer's latest row, cleaned and typed. The last exported row wins ties."""
    return clean_dimension(extract_df, "customer_key", ["updated_at", "extract_row_id"])


def customer_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the stored customer dimension table."""
    return StoredTable(spark, location, SCHEMAS["dim_customer"])


def upsert_customers(table: StoredTable, extract_df: DataFrame) -> DataFrame:
    """Upsert a raw extract into the dimension; return each change's `customer_key` and `Action`.

    An existing row is replaced only by a strictly newer one, with null timestamps treated as
    oldest. Stale rows are therefore ignored, and merging the same extract again is a no-op.
    """
    before = table.snapshot()
    existing_df = before.read().selectExpr(
        "customer_key", "true AS known", "updated_at AS stored_at"
    )
    action_sql = """CASE WHEN known IS NULL THEN 'INSERTED'
                     WHEN updated_at > stored_at OR (stored_at IS NULL AND updated_at IS NOT NULL)
                     THEN 'UPDATED' END AS Action"""
    joined_df = clean_customer_extract(extract_df).join(
        existing_df, "customer_key", "left"
    )
    upserts_df = joined_df.selectExpr(*before.schema.names, action_sql).filter(
        "Action IS NOT NULL"
    )
    changes_df = Scratch(table.spark).spill(upserts_df)
    if not changes_df.isEmpty():
        with before.draft_upsert(changes_df, ["customer_key"]) as after:
            require_unique(
                after.read(), "customer_key", "the merged customer dimension"
            )
    return changes_df.select("customer_key", "Action")


def build_date_dimension(sales_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Build one row per day for the full years spanned by invoices, deliveries and targets."""
    date_ranges_df = sales_df.selectExpr(
        "least(InvoiceDateKey, DeliveryDateKey) AS earliest",
        "greatest(InvoiceDateKey, DeliveryDateKey) AS latest",
    ).union(targets_df.select("MonthStart", "MonthStart"))
    years_df = date_ranges_df.selectExpr(
        "explode(sequence(year(min(earliest)), year(max(latest)))) AS Year"
    )
    days_df = years_df.selectExpr(
        "Year",
        "explode(sequence(make_date(Year, 1, 1), make_date(Year, 12, 31))) AS Date",
    )
    return days_df.select(
        "Date",
        "Year",
        F.quarter("Date").alias("Quarter"),
        F.month("Date").alias("Month"),
        month_start("Date").alias("MonthStart"),
        month_label("Date").alias("MonthLabel"),
    )
