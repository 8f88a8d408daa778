"""Tests for initial load, data layout, backfill, late-arriving rows and restatement."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    add_parquet_file,
    parse_date,
    collect_sorted_keys,
    to_money,
    make_sale,
    make_sales_df,
)
from tillbook.errors import CountMismatch, KeyViolation
from tillbook.plans.loading.production import (
    ProductionTable,
    initial_load,
    lay_out,
    quarantine_table,
    read_months,
)
from tillbook.plans.loading.repairs import backfill, merge_late_rows, restate_months
from tillbook.sources.inputs import adopt


def make_production_table(spark, base_dir: Path, rows) -> ProductionTable:
    return adopt(
        ProductionTable(spark, base_dir / "production"),
        add_parquet_file(base_dir / "given", rows),
    )


def version(table) -> int:
    return table.snapshot().manifest.version


def test_initial_load_routes_every_row_to_production_or_quarantine(
    either_plan, tmp_path
):
    source = [
        make_sale(1, "2020-01-01"),
        *[make_sale(2, "2020-01-01")] * 9,
        *(make_sale(3, "2020-01-01", revenue) for revenue in range(8)),
        make_sale(4, "2020-02-01"),
        make_sale(4, None),
        *[make_sale(None, None)] * 2,
        make_sale(5, "2020-02-01", city_key=None),
    ]
    production = ProductionTable(either_plan, tmp_path / "production")
    quarantine = quarantine_table(either_plan, tmp_path / "quarantine")
    assert initial_load(
        make_sales_df(either_plan, source), production, quarantine
    ).passed
    assert collect_sorted_keys(production.read()) == [1, 2]
    assert Counter(
        (row.sale_key, row.reason) for row in quarantine.read().collect()
    ) == {
        (2, "REPEAT"): 8,
        (3, "KEY_CONFLICT"): 8,
        (4, "KEY_CONFLICT"): 1,
        (4, "UNDATED"): 1,
        (None, "NULL_SALE_KEY"): 1,
        (None, "REPEAT"): 1,
        (5, "NULL_DIMENSION_KEY"): 1,
    }


@pytest.mark.parametrize("keys", [(1, None), (1, 1)])
def test_layout_rejects_null_or_duplicate_keys(spark, tmp_path, keys):
    table = ProductionTable(spark, tmp_path)
    with pytest.raises(KeyViolation):
        lay_out(
            table, make_sales_df(spark, [make_sale(key, "2020-01-01") for key in keys])
        )
    assert not table.exists()


def test_layout_partitions_by_month_and_clusters_by_customer_and_salesperson(
    spark, tmp_path
):
    key_pairs = [
        (customer, salesperson) for customer in range(64) for salesperson in range(64)
    ]
    random.Random(0).shuffle(key_pairs)
    rows = [
        make_sale(key, "2020-01-15", customer_key=customer, salesperson_key=salesperson)
        for key, (customer, salesperson) in enumerate(key_pairs)
    ]
    table = ProductionTable(spark, tmp_path)
    lay_out(
        table,
        make_sales_df(spark, [*rows, make_sale(-1, "2020-02-01"), make_sale(-2, None)]),
    )

    (file_uri,) = read_months(table.snapshot(), [parse_date("2020-01-01")]).inputFiles()
    batches = pq.ParquetFile(file_uri.removeprefix("file://")).read().to_batches(64)
    for column in ("customer_key", "salesperson_key"):
        ranges = [
            (min(batch[column].to_pylist()), max(batch[column].to_pylist()))
            for batch in batches
        ]
        assert (
            sum(min_key <= 37 <= max_key for min_key, max_key in ranges)
            == len(batches) / 8
        )


def test_backfill_assigns_duplicate_key_to_latest_valid_month(spark, tmp_path):
    production = make_production_table(
        spark, tmp_path, [make_sale(1, "2019-01-01"), make_sale(2, None)]
    )
    keys_by_month = {
        8: [10],
        7: [10, 11],
        6: [11],
        5: [12, 12],
        4: [12],
        3: [2],
        2: [None],
        1: [11],
    }
    rows = [
        make_sale(key, f"2020-0{month}-09")
        for month, keys in keys_by_month.items()
        for key in keys
    ]
    source = make_sales_df(spark, rows)
    assert [
        (result.month.month, result.status) for result in backfill(source, production)
    ] == [
        (8, "LOADED"),
        (7, "KEY_VIOLATION"),
        (6, "LOADED"),
        (5, "GATE_FAILED"),
        (4, "LOADED"),
        (3, "KEY_VIOLATION"),
        (2, "KEY_VIOLATION"),
        (1, "KEY_VIOLATION"),
    ]
    assert "LOADED" not in {result.status for result in backfill(source, production)}
    assert (collect_sorted_keys(production.read()), version(production)) == (
        [1, 2, 10, 11, 12],
        2,
    )


def test_merge_moves_rows_between_partitions_and_skips_conflicting_keys(
    spark, tmp_path
):
    target_rows = [
        make_sale(1, "2020-01-01"),
        make_sale(2, "2020-01-02"),
        make_sale(3, None),
        make_sale(4, "2020-02-01"),
    ]
    production = make_production_table(
        spark, tmp_path, [*target_rows, make_sale(9, "2019-06-01")]
    )
    source_rows = [
        make_sale(1, "2020-02-03"),
        *(make_sale(2, "2020-01-02", revenue) for revenue in (10, 11)),
        make_sale(3, "2020-01-05"),
        *[make_sale(5, "2020-01-06")] * 2,
        make_sale(6, "2020-03-01"),
        make_sale(7, "2020-01-07", customer_key=None),
        *(make_sale(8, invoice_date) for invoice_date in ("2020-01-08", None)),
        *(make_sale(9, invoice_date) for invoice_date in ("2020-01-09", "2019-06-01")),
        *(make_sale(10, invoice_date) for invoice_date in ("2020-01-10", "2020-03-01")),
    ]
    source = make_sales_df(spark, source_rows)
    changes_df = merge_late_rows(source, production)
    assert dict(changes_df.collect()) == {1: "UPDATED", 3: "UPDATED", 5: "INSERTED"}
    merged_rows = (
        production.read().selectExpr("sale_key", "month(invoice_date_key)").collect()
    )
    assert sorted(merged_rows) == [(1, 2), (2, 1), (3, 1), (4, 2), (5, 1), (9, 6)]
    assert production.snapshot().manifest.adopted_partitions == ["2019-06-01"]
    assert merge_late_rows(source, production).isEmpty() and version(production) == 2


def test_restatement_overwrites_only_valid_changed_months(spark, tmp_path):
    target_rows = [make_sale(month, f"2020-0{month}-01") for month in range(1, 8)]
    production = make_production_table(
        spark, tmp_path, [*target_rows, make_sale(99, None)]
    )
    source_rows = [
        target_rows[0],
        make_sale(2, "2020-02-01", 25),
        make_sale(20, "2020-02-02"),
        *[target_rows[2]] * 2,
        make_sale(99, "2020-05-01"),
        make_sale(60, "2020-06-01"),
        make_sale(60, "2021-01-01"),
        make_sale(7, "2020-07-01", tax_amount=to_money(1)),
    ]
    source = make_sales_df(spark, source_rows)
    statuses = {
        month.month: status
        for month, status in restate_months(source, production).items()
    }
    assert statuses == {
        1: "UNCHANGED",
        **dict.fromkeys((2, 7), "RESTATED"),
        **dict.fromkeys((3, 4, 5, 6), "REFUSED"),
    }
    assert collect_sorted_keys(production.read()) == [1, 2, 3, 4, 5, 6, 7, 20, 99]
    february = parse_date("2020-02-01")
    assert restate_months(source, production, only=[february]) == {
        february: "UNCHANGED"
    }


def lay_out_source(source, production):
    lay_out(production, source)


@pytest.mark.parametrize(
    "job", [backfill, merge_late_rows, restate_months, lay_out_source]
)
def test_job_does_not_publish_when_output_file_is_missing(
    spark, tmp_path, lossy_storage, job
):
    target_rows = [make_sale(1, "2020-01-01")]
    production = make_production_table(spark, tmp_path, target_rows)
    with pytest.raises(CountMismatch):
        job(
            make_sales_df(
                spark,
                [*target_rows, make_sale(2, "2020-01-02"), make_sale(3, "2020-02-01")],
            ),
            production,
        )
    assert (version(production), production.unused_folders()) == (1, [])


def test_initial_load_publishes_neither_table_when_output_file_is_missing(
    spark, tmp_path, lossy_storage
):
    tables = ProductionTable(spark, tmp_path / "prod"), quarantine_table(
        spark, tmp_path / "bad"
    )
    with pytest.raises(CountMismatch):
        initial_load(
            make_sales_df(spark, [make_sale(1, "2020-01-01"), make_sale(2, None)]),
            *tables,
        )
    assert not any(table.exists() or table.unused_folders() for table in tables)
