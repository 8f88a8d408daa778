"""Tests for the monthly load cycle: staging, quality gate, atomic promotion and recovery."""

from pathlib import Path

import pytest

from tests.builders import (
    add_parquet_file,
    parse_date,
    collect_sorted_keys,
    make_sale,
    make_sales_df,
)
from tests.comparison import assert_same_rows
from tillbook.errors import AuditFailed, CountMismatch, GateFailed, KeyViolation
from tillbook.plans.loading.promotion import prepare_promotion
from tillbook.plans.loading.warehouse import Warehouse
from tillbook.sources.inputs import adopt
from tillbook.sources.schemas import DIMENSION_KEYS

JANUARY_SALES = [make_sale(2, "2020-01-01"), make_sale(3, "2020-01-31")]
SALES_HISTORY = [
    make_sale(1, "2019-12-31"),
    *JANUARY_SALES,
    make_sale(4, "2020-02-29"),
    make_sale(5, "2020-03-01"),
]


@pytest.fixture
def warehouse_with(spark, tmp_path):
    def make_warehouse(source=(), staging=(), production=JANUARY_SALES) -> Warehouse:
        warehouse = Warehouse(
            spark,
            add_parquet_file(tmp_path / "source", source),
            tmp_path / "dev",
            tmp_path / "prod",
        )
        adopt(warehouse.staging, add_parquet_file(tmp_path / "staged", staging))
        adopt(warehouse.production, add_parquet_file(tmp_path / "loaded", production))
        return warehouse

    return make_warehouse


def test_backlog_loads_newest_month_first_and_fills_historical_gaps(warehouse_with):
    warehouse = warehouse_with(SALES_HISTORY)
    cycles = warehouse.drain_backlog()
    assert [
        (cycle.staged.month, cycle.status, cycle.promotion.rows_after)
        for cycle in cycles
    ] == [
        (parse_date("2020-03-01"), "SUCCESS", 3),
        (parse_date("2020-02-01"), "SUCCESS", 4),
        (parse_date("2019-12-01"), "SUCCESS", 5),
        (None, "NO_OP", 5),
    ]
    assert_same_rows(
        warehouse.production.read().collect(), warehouse.read_source().collect()
    )
    assert collect_sorted_keys(warehouse.staging.read()) == [1]
    assert warehouse.promote().status == "NO_OP"


def test_rejected_month_blocks_older_months(warehouse_with):
    warehouse = warehouse_with([*SALES_HISTORY, make_sale(5, "2020-02-02")])
    assert [cycle.status for cycle in warehouse.drain_backlog()] == [
        "SUCCESS",
        "KEY_VIOLATION",
    ]
    assert collect_sorted_keys(warehouse.production.read()) == [2, 3, 5]


def test_staging_skips_partially_loaded_months_and_null_dates(warehouse_with):
    warehouse = warehouse_with(
        [*JANUARY_SALES, make_sale(9, None)],
        [make_sale(8, "2021-01-01")],
        JANUARY_SALES[:1],
    )
    assert warehouse.run_cycle().status == "NO_OP"
    assert collect_sorted_keys(warehouse.staging.read()) == [8]
    assert collect_sorted_keys(warehouse.production.read()) == [2]


def test_promotes_all_new_months_and_skips_other_rows(warehouse_with):
    staged = [
        make_sale(6, "2020-03-01"),
        make_sale(5, "2020-02-01"),
        make_sale(2, "2020-01-09"),
        make_sale(None, None),
    ]
    warehouse = warehouse_with(staging=staged)
    promotion = warehouse.promote()
    assert promotion.pending == (parse_date("2020-02-01"), parse_date("2020-03-01"))
    assert (promotion.rows_before, promotion.rows_inserted, promotion.undated_rows) == (
        2,
        2,
        1,
    )
    assert warehouse.promote().status == "NO_OP"
    assert collect_sorted_keys(warehouse.production.read()) == [2, 3, 5, 6]


@pytest.mark.parametrize(
    "staged, error",
    [
        ([], GateFailed),
        ([make_sale(5, "2020-03-01")] * 3, GateFailed),
        ([make_sale(None, "2020-03-01"), make_sale(None, None)], GateFailed),
        (
            [make_sale(5, "2020-03-01"), make_sale(6, "2020-01-01", city_key=None)],
            GateFailed,
        ),
        *(
            ([make_sale(5, "2020-03-01", **{key: None})], GateFailed)
            for key in DIMENSION_KEYS
        ),
        ([make_sale(5, "2020-03-01"), make_sale(None, "2020-04-01")], KeyViolation),
        ([make_sale(5, "2020-03-01"), make_sale(2, "2020-04-01")], KeyViolation),
    ],
)
def test_validation_fails_before_any_write(warehouse_with, staged, error):
    warehouse = warehouse_with(staging=staged)
    with pytest.raises(error):
        warehouse.promote()
    assert warehouse.production.snapshot().manifest.version == 1
    assert warehouse.production.unused_folders() == []


def test_failed_audit_does_not_roll_back_new_month(warehouse_with):
    invalid_rows = [make_sale(1, "2020-01-01", customer_key=None)]
    warehouse = warehouse_with(
        staging=[make_sale(5, "2020-03-01")], production=invalid_rows
    )
    with pytest.raises(AuditFailed):
        warehouse.promote()
    assert collect_sorted_keys(warehouse.production.read()) == [1, 5]


def test_missing_file_rolls_back_all_months(warehouse_with, lossy_storage):
    warehouse = warehouse_with(
        staging=[make_sale(5, "2020-03-01"), make_sale(6, "2020-04-01")]
    )
    with pytest.raises(CountMismatch):
        warehouse.promote()
    assert collect_sorted_keys(warehouse.production.read()) == [2, 3]
    assert warehouse.production.unused_folders() == []


def test_partial_write_failure_leaves_production_unchanged(spark, warehouse_with):
    warehouse = warehouse_with()
    sales_df = make_sales_df(
        spark, [make_sale(key, "2020-03-01") for key in range(5, 9)]
    ).repartition(4)
    with pytest.raises(Exception, match="disk full"):
        failing_df = sales_df.filter(
            "assert_true(spark_partition_id() < 3, 'disk full') IS NULL"
        )
        warehouse.production.snapshot().draft(failing_df)
    assert collect_sorted_keys(warehouse.production.read()) == [2, 3]


def test_rerun_completes_interrupted_promotion(spark, warehouse_with, tmp_path):
    interrupted = warehouse_with(
        staging=[make_sale(5, "2020-03-01"), make_sale(6, "2020-04-01")]
    )
    _, draft = prepare_promotion(interrupted.staging.read(), interrupted.production)
    assert len(list(Path(draft.folder.uri).rglob("*.parquet"))) == 2
    assert collect_sorted_keys(interrupted.production.read()) == [2, 3]

    restarted = Warehouse(
        spark.newSession(), interrupted.source, tmp_path / "dev", tmp_path / "prod"
    )
    assert restarted.promote().status == "SUCCESS"
    assert collect_sorted_keys(restarted.production.read()) == [2, 3, 5, 6]
    assert restarted.production.unused_folders() == [draft.folder.uri]


def test_incomplete_month_is_deferred_until_complete(warehouse_with, tmp_path):
    # 1 March 2020 and 31 May 2020 were Sundays, which are non-trading days.
    march = [make_sale(5, "2020-03-02"), make_sale(6, "2020-03-31")]
    may = [make_sale(7, "2020-05-01")]
    warehouse = warehouse_with([*march, *may])
    cycles = warehouse.drain_backlog(hold_unfinished=True)
    assert [cycle.staged.month for cycle in cycles] == [parse_date("2020-03-01"), None]
    assert [deferred.month for deferred in cycles[0].staged.held] == [
        parse_date("2020-05-01")
    ]

    add_parquet_file(tmp_path / "source", [make_sale(8, "2020-05-30")])
    assert warehouse.run_cycle(hold_unfinished=True).status == "SUCCESS"
    assert collect_sorted_keys(warehouse.production.read()) == [2, 3, 5, 6, 7, 8]


def test_loading_incomplete_month_logs_warning(warehouse_with, caplog):
    assert warehouse_with([make_sale(7, "2020-05-01")]).run_cycle().status == "SUCCESS"
    assert "unfinished month: 2020-05" in caplog.text
