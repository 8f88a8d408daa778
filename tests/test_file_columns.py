"""Test that a schema mismatch in a single file fails every load, regardless of file order."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    add_parquet_file,
    collect_sorted_keys,
    make_sale,
    make_sales_df,
)
from tillbook.cli import main
from tillbook.errors import SchemaMismatch
from tillbook.plans.loading.production import ProductionTable, lay_out
from tillbook.sources.inputs import adopt, read_table, read_tier
from tillbook.sources.schemas import REVENUE, SALE_SCHEMA, SCHEMAS
from tillbook.sources.stored import Snapshot, StoredTable


def drop_field(schema: StructType, column: str) -> StructType:
    return StructType([field for field in schema if field.name != column])


def write_mixed_schema_files(
    table_dir: Path, row, invalid_schema: StructType, valid_schema=SALE_SCHEMA
) -> str:
    for name, schema in (
        ("x", valid_schema),
        ("y 100%", invalid_schema),
        ("z", valid_schema),
    ):
        add_parquet_file(table_dir, [row], schema)
        min(table_dir.iterdir()).rename(table_dir / f"{name}.parquet")
    return str(table_dir)


@pytest.mark.parametrize(
    "table, column",
    [
        ("source_sale", "city_key"),
        ("source_sale", "quantity"),
        ("source_sale", "tax_rate"),
        ("source_sale", "delivery_date_key"),
        ("dim_customer", "updated_at"),
        ("dim_customer", "buying_group"),
        ("dim_stock_item", "is_chiller_stock"),
        ("dim_city", "latitude"),
    ],
)
def test_detects_missing_column_of_any_type_in_middle_file(
    spark, tmp_path, table, column
):
    schema = SCHEMAS[table]
    table_dir = write_mixed_schema_files(
        tmp_path, (1,), drop_field(schema, column), schema
    )
    with pytest.raises(SchemaMismatch, match=f"y 100%.parquet: {column} is missing"):
        read_table(spark, table_dir, schema)


def test_loads_columns_with_all_null_or_extreme_values(spark, tmp_path):
    add_parquet_file(tmp_path, [make_sale(1, None, revenue=None)])
    add_parquet_file(tmp_path, [make_sale(1 - 2**63, "2020-01-01")])
    assert collect_sorted_keys(read_tier(spark, str(tmp_path))) == [1 - 2**63, 1]


@pytest.mark.parametrize(
    "faulty",
    [
        drop_field(SALE_SCHEMA, REVENUE),
        drop_field(SALE_SCHEMA, "city_key").add("city_key", "integer"),
    ],
    ids=["missing", "mistyped"],
)
def test_loads_publish_nothing_on_schema_mismatch(spark, tmp_path, faulty):
    write_mixed_schema_files(tmp_path / "source", make_sale(2, "2020-02-01"), faulty)
    production = ProductionTable(spark, tmp_path / "production")
    adopt(
        production, add_parquet_file(tmp_path / "loaded", [make_sale(1, "2020-01-01")])
    )
    commands = {
        "stage": "staging production",
        "cycle": "staging production",
        "backfill": "production",
        "restate": "production",
        "stream-load": "production quarantine checkpoint",
        "initial-load": "production=new quarantine",
    }
    for command, locations in commands.items():
        options = [(name.split("=") * 2)[:2] for name in ("source", *locations.split())]
        assert (
            main(
                [
                    command,
                    *(f"--{option}={tmp_path / path}" for option, path in options),
                ]
            )
            == 7
        )
    assert production.snapshot().manifest.version == 1
    for table in ("staging", "quarantine", "new"):
        assert not StoredTable(spark, tmp_path / table).exists()


def test_lay_out_validates_schema_of_every_written_partition(
    spark, tmp_path, monkeypatch
):
    original_draft = Snapshot.draft

    def write_draft_with_missing_column(*args, **kwargs):
        draft = original_draft(*args, **kwargs)
        file = max(Path(draft.folder.uri).rglob("*.parquet"))
        pq.write_table(pq.ParquetFile(file).read().drop_columns("profit"), file)
        file.with_name(f".{file.name}.crc").unlink()
        return draft

    monkeypatch.setattr(Snapshot, "draft", write_draft_with_missing_column)
    production = ProductionTable(spark, tmp_path)
    with pytest.raises(SchemaMismatch, match="profit is missing"):
        lay_out(
            production,
            make_sales_df(
                spark, [make_sale(1, "2020-01-01"), make_sale(2, "2020-02-01")]
            ),
        )
    assert not production.exists()
