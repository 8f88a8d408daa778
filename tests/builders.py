"""Builders for small input tables. All names, logins and amounts are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.sources.schemas import DIMENSION_KEYS, SALE_SCHEMA, SCHEMAS


def parse_date(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def to_money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def make_sale(
    key: int | None, invoice_date: str | None, revenue=10, profit=1, **overrides
) -> dict:
    """Build a sale record that passes validation unless `overrides` make it invalid."""
    return {
        **dict.fromkeys(SALE_SCHEMA.names),
        **dict.fromkeys(DIMENSION_KEYS, 1),
        "sale_key": key,
        "invoice_date_key": parse_date(invoice_date),
        "quantity": 1,
        "total_excluding_tax": to_money(revenue),
        "profit": to_money(profit),
        **overrides,
    }


def _to_arrow_table(rows, schema) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_sales_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, SALE_SCHEMA), SALE_SCHEMA)


def add_parquet_file(table_dir: Path, rows, schema=SALE_SCHEMA) -> str:
    """Write dicts or tuples to a new Parquet file in `table_dir` and return the directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), table_dir / f"{uuid4().hex}.parquet")
    return str(table_dir)


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        add_parquet_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def collect_sorted_keys(df: DataFrame, key: str = "sale_key") -> list[int]:
    return sorted(row[0] for row in df.select(key).collect())


def _make_dirty_sale(rng: random.Random, key: int, invoice_date: date | None) -> dict:
    revenue = rng.choice([None, 0, 100, 100, 100, 250.5, 33.33, -100])
    delivery_date = (invoice_date or date(2023, 5, 5)) + timedelta(
        rng.choice([-3, 0, 1, 2, 40])
    )
    return make_sale(
        key,
        invoice_date and str(invoice_date),
        revenue,
        rng.choice([None, 0, 1.01, -0.5, 2]),
        city_key=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 99]),
        customer_key=rng.choice([0] * 15 + list(range(30))),
        stock_item_key=rng.choice([1, 1, 2, 3, 99]),
        salesperson_key=rng.choice([2, 2, 2, 2, 999, *range(1, 70, 4)]),
        delivery_date_key=rng.choice([None, delivery_date, delivery_date]),
        quantity=rng.choice([None, -2, 5]),
        total_chiller_items=rng.choice([None, 0, 3]),
        total_dry_items=rng.choice([None, 2]),
    )


def _make_dirty_tiers(rng: random.Random) -> dict[str, list[dict]]:
    """Generate source, staging and production sales with at most one source defect per month."""
    keys = [
        *range(-70, 400),
        *(rng.getrandbits(62) for _ in range(50)),
        2**63 - 1,
        -(2**63),
    ]
    rng.shuffle(keys)
    month_starts = [
        date(2022 + month // 12, month % 12 + 1, 1) for month in range(3, 33)
    ]
    monthly_sales = [
        [
            _make_dirty_sale(
                rng, keys.pop(), start + timedelta(rng.choice([0, 9, 27, 27 + is_leap]))
            )
            for _ in range(rng.randint(3, 12))
        ]
        for start in month_starts
        for is_leap in [start.year == 2024]
    ]
    missing_months = {*rng.sample(range(26), 4), 26, 27, 28, 29}
    undated = [_make_dirty_sale(rng, keys.pop(), None) for _ in range(3)]
    production = [
        row
        for index, rows in enumerate(monthly_sales)
        if index not in missing_months
        for row in rows
    ]
    staging = [
        *monthly_sales[25][:2],
        *monthly_sales[28],
        *monthly_sales[29],
        undated[2],
    ]
    source = list(undated)
    for index, (first, *rest) in enumerate(monthly_sales):
        conflicting_key = rng.choice(
            monthly_sales[rng.choice([*missing_months, 0, 1, 2])]
        )["sale_key"]
        defects = [
            [],
            [first, first, first],
            [first, {**first, "invoice_id": 7}],
            [{**first, "profit": to_money(1.5)}],
            [{**first, rng.choice(DIMENSION_KEYS): None}],
            [{**first, "sale_key": None}] * rng.choice([1, 2]),
            [{**first, "sale_key": conflicting_key}],
            [{**first, "invoice_date_key": rng.choice(month_starts)}],
            [first, {**first, "sale_key": keys.pop()}],
        ]
        clean = [[first]] * (25 if index > 26 else 2)
        source += [*rng.choice(defects + clean), *rest]
    if rng.random() < 0.3:
        for key in DIMENSION_KEYS:
            production.append({**production[0], "sale_key": keys.pop(), key: None})
    rng.shuffle(source)
    return {
        "source_sale": source,
        "staging_sale": staging,
        "prod_sale": production + undated[:2],
    }


def write_dirty_inputs(data_dir: Path, seed: int) -> str:
    """Write small input tables with nulls, ties, duplicates, whitespace, cycles and hot keys."""
    rng = random.Random(seed)

    def dirty_text(*choices: str) -> str | None:
        word = rng.choice(choices)
        return rng.choice(
            [word] * 4 + [f" {word}  ", word.upper(), f"{word}\t", " ", "", None]
        )

    def random_timestamp() -> datetime | None:
        return rng.choice([None, datetime(2024, 1, 1), datetime(2024, 1, 2, 3)])

    reporting_chain = {key: key - 1 for key in range(2, 45)}
    edge_cases = {1: None, 45: 45, 46: 47, 47: 48, 48: 46, 49: 46, 50: 500, 51: 50}
    managers = (
        {key: rng.randint(1, 69) for key in range(52, 70)}
        | reporting_chain
        | edge_cases
    )
    director_logins = {key: " Director.North@retail.example" for key in (20, 25, 47)}
    amounts = [
        "12",
        "-0.5",
        "1,250.00",
        "2e4",
        "1.234",
        "9" * 16,
        "9" * 17,
        "7\n",
        "٣",
        ".5",
    ]
    dates = [
        "2019-02-28",
        "2019-02-30",
        "31/01/2019",
        "2019-2-3",
        "2020-02-29",
        "0000-01-01",
    ]
    territories = ["North", " North ", "north", "Süd", " ", None]
    return write_inputs(
        data_dir,
        **_make_dirty_tiers(rng),
        dim_city=[
            (
                key,
                dirty_text("Ash"),
                dirty_text("Fell", "Moor"),
                territory,
                rng.choice([None, 1.5]),
                2.5,
            )
            for key, territory in enumerate(territories, start=1)
        ],
        dim_customer=[
            (
                key,
                dirty_text("Ada", "Bo"),
                dirty_text("Co-op", "Marché"),
                None,
                None,
                random_timestamp(),
            )
            for key in range(26)
        ],
        customer_extract=[
            (
                row_id,
                rng.choice([None, *range(18, 34)]),
                dirty_text("Cy"),
                dirty_text("Co-op"),
                dirty_text(*amounts),
                dirty_text(*dates),
                random_timestamp(),
            )
            for row_id in range(45)
        ],
        dim_stock_item=[
            (key, dirty_text("Mug"), None, None, dirty_text("Long"))
            for key in range(1, 6)
        ],
        dim_employee=[
            (
                key,
                manager,
                dirty_text("Eli"),
                director_logins.get(key) or dirty_text(f"u{key % 40}@x.example"),
                None,
            )
            for key, manager in managers.items()
        ],
        revenue_target=[
            (
                rng.choice([None, 2, 2, 5, 9, 46, 49, 777]),
                rng.choice(
                    [None] + [date(2022, 1, 1) + timedelta(rng.randint(0, 1500))] * 9
                ),
                to_money(rng.choice([None, 0, 100, 100, -40, 900])),
            )
            for _ in range(120)
        ],
        territory_access=[
            ("ambercoast_manager ", "reader", "North"),
            ("AmberCoast_Manager", None, " North"),
            ("Two", "reader", "North"),
            ("TWO", "reader", "Süd "),
            ("Same", "reader", "North"),
            ("Owner", " DB_Owner", "north"),
            ("DBO", None, None),
            ("Nobody", "reader", " "),
            ("Lost", "reader", "Atlantis"),
            (" ", "db_owner", "North"),
            (None, None, "North"),
        ],
    )
