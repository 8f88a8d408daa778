"""Declared schemas for all input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.errors import SchemaMismatch

_KEY_TYPE = LongType()
_UNITS_TYPE = IntegerType()
_MONEY_TYPE = DecimalType(18, 2)
_DATE_TYPE = DateType()
_TEXT_TYPE = StringType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per invoice line. The source, staging and production tiers share this schema.
SALE_SCHEMA = _schema(
    sale_key=_KEY_TYPE,
    city_key=_KEY_TYPE,
    customer_key=_KEY_TYPE,
    stock_item_key=_KEY_TYPE,
    invoice_date_key=_DATE_TYPE,
    delivery_date_key=_DATE_TYPE,
    salesperson_key=_KEY_TYPE,
    quantity=_UNITS_TYPE,
    total_excluding_tax=_MONEY_TYPE,
    profit=_MONEY_TYPE,
    total_chiller_items=_UNITS_TYPE,
    total_dry_items=_UNITS_TYPE,
    invoice_id=_KEY_TYPE,
    unit_price=_MONEY_TYPE,
    tax_rate=DecimalType(18, 3),
    tax_amount=_MONEY_TYPE,
    total_including_tax=_MONEY_TYPE,
)
SALE_COLUMNS = SALE_SCHEMA.fieldNames()
SALE_KEY = "sale_key"
INVOICE_DATE = "invoice_date_key"
REVENUE = "total_excluding_tax"
DIMENSION_KEYS = ("customer_key", "stock_item_key", "salesperson_key", "city_key")

SCHEMAS = {
    "source_sale": SALE_SCHEMA,
    "staging_sale": SALE_SCHEMA,
    "prod_sale": SALE_SCHEMA,
    "dim_customer": _schema(
        customer_key=_KEY_TYPE,
        customer_name=_TEXT_TYPE,
        buying_group=_TEXT_TYPE,
        credit_limit=_MONEY_TYPE,
        account_opened=_DATE_TYPE,
        updated_at=TimestampNTZType(),
    ),
    "customer_extract": _schema(
        extract_row_id=_KEY_TYPE,
        customer_key=_KEY_TYPE,
        customer_name=_TEXT_TYPE,
        buying_group=_TEXT_TYPE,
        credit_limit=_TEXT_TYPE,
        account_opened=_TEXT_TYPE,
        updated_at=TimestampNTZType(),
    ),
    "dim_stock_item": _schema(
        stock_item_key=_KEY_TYPE,
        stock_item_name=_TEXT_TYPE,
        is_chiller_stock=BooleanType(),
        list_price=_MONEY_TYPE,
        marketing_text=_TEXT_TYPE,
    ),
    "dim_city": _schema(
        city_key=_KEY_TYPE,
        city_name=_TEXT_TYPE,
        state_province=_TEXT_TYPE,
        sales_territory=_TEXT_TYPE,
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
    "dim_employee": _schema(
        employee_key=_KEY_TYPE,
        manager_key=_KEY_TYPE,
        employee_name=_TEXT_TYPE,
        login_name=_TEXT_TYPE,
        is_salesperson=BooleanType(),
    ),
    "revenue_target": _schema(
        salesperson_key=_KEY_TYPE, target_date=_DATE_TYPE, target_revenue=_MONEY_TYPE
    ),
    "territory_access": _schema(
        user_name=_TEXT_TYPE, role_name=_TEXT_TYPE, sales_territory=_TEXT_TYPE
    ),
}

# Maps each tier to the name of its sales fact table.
TIERS = {"source": "source_sale", "staging": "staging_sale", "prod": "prod_sale"}


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to their SQL types, in schema order."""
    return {field.name: field.dataType.simpleString() for field in schema}


def require_columns(actual: StructType, expected: StructType, context: str) -> None:
    """Raise `SchemaMismatch` if an expected column, matched by name, is missing or mistyped."""
    actual_types = column_types(actual)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in column_types(expected).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{context}: {'; '.join(mismatches)}")
