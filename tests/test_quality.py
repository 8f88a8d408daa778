"""Test health checks and drift detection between tiers against hand-computed results."""

from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    add_parquet_file,
    parse_date,
    to_money,
    make_sale,
    make_sales_df,
)
from tests.comparison import assert_same_rows
from tillbook.plans.quality.drift import find_changed_sales, find_drifted_months
from tillbook.plans.quality.health import (
    check_health,
    describe_columns,
    month_completeness,
)
from tillbook.plans.quality.keys import find_duplicate_keys
from tillbook.sources.scratch import Scratch

VALID_SALE = make_sale(1, "2020-01-01")


@pytest.mark.parametrize(
    "rows, verdict, duplicates",
    [
        (
            [VALID_SALE, make_sale(None, None, None, None)],
            "PASS PASS PASS PASS PASS PASS",
            0,
        ),
        ([], "FAIL FAIL FAIL FAIL PASS FAIL", 0),
        ([VALID_SALE] * 3, "PASS PASS PASS PASS FAIL PASS", 1),
        (
            [make_sale(None, "2020-01-01"), make_sale(None, None)],
            "PASS PASS PASS PASS FAIL PASS",
            1,
        ),
        (
            [make_sale(1, "2020-01-01", stock_item_key=None)],
            "PASS FAIL PASS PASS PASS PASS",
            0,
        ),
    ],
)
def test_health_check(spark, tmp_path, rows, verdict, duplicates):
    result = check_health(spark, add_parquet_file(tmp_path, rows), "staging")
    profile = result.profile.first()
    assert result.verdict.collect() == [("staging", *verdict.split())]
    assert result.passed == ("FAIL" not in verdict)
    assert (profile.Row_Count, profile.Duplicate_SaleKeys) == (len(rows), duplicates)
    assert profile.Null_CityKeys == (0 if rows else None)


@pytest.mark.parametrize("broadcast_limit", ["10m", "20k", "-1"])
def test_finds_duplicate_keys_regardless_of_broadcast_threshold(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    duplicates_expr = "explode(array(-1, 0, 0, 63, 64, 50000, NULL, NULL))"
    sales_df = (
        session.range(-100, 50_000)
        .union(session.range(1).selectExpr(duplicates_expr))
        .toDF("sale_key")
    )
    with Scratch(session) as scratch:
        assert_same_rows(
            find_duplicate_keys(sales_df, scratch).collect(), zip([-1, 0, 63, 64, None])
        )


def _collect_completeness(spark, sale_dates, *weekdays) -> list[tuple]:
    completeness_df = month_completeness(
        make_sales_df(spark, [make_sale(0, str(day)) for day in sale_dates]), *weekdays
    )
    return [row[-2:] for row in completeness_df.orderBy("MonthStart").collect()]


def test_month_completeness_requires_only_trading_days(spark):
    mondays = {1: (6, 13, 20, 27), 2: (3, 24), 3: (2, 9, 16, 23)}
    sale_dates = [
        f"2020-0{month}-{day:02}" for month, days in mondays.items() for day in days
    ]
    assert _collect_completeness(spark, sale_dates, [0]) == [
        (0, "COMPLETE"),
        (2, "GAPS"),
        (1, "PARTIAL"),
    ]
    assert _collect_completeness(spark, sale_dates[:4]) == [(23, "PARTIAL")]


def test_sale_on_non_trading_day_does_not_affect_completeness(spark):
    all_dates = [parse_date("2021-01-01") + timedelta(offset) for offset in range(365)]
    sale_dates = [day for day in all_dates if day.weekday() < 5] + ["2021-03-07"]
    assert _collect_completeness(spark, sale_dates, range(5)) == [(0, "COMPLETE")] * 12


def test_schema_comparison_matches_name_and_type_ignoring_order(spark):
    production_schema = StructType.fromDDL("a bigint, b decimal(18,2), c date")
    staging_schema = StructType.fromDDL("b decimal(18,2), a int, C date")
    assert describe_columns(
        spark, {"staging": staging_schema}, production_schema
    ).collect() == [
        ("staging", 1, "b", "decimal(18,2)", True),
        ("staging", 2, "a", "int", False),
        ("staging", 3, "C", "date", False),
    ]


def test_fingerprint_detects_shifted_nulls_swapped_values_and_duplicate_pairs(spark):
    months = [parse_date(f"2020-0{month}-01") for month in range(1, 6)]
    unchanged, shifted, swapped, paired, tripled = map(str, months)
    common_rows = [
        make_sale(1, unchanged),
        make_sale(2, unchanged, None),
        make_sale(6, paired),
        make_sale(8, tripled),
    ]
    target_rows = [
        make_sale(3, shifted, total_dry_items=5),
        make_sale(4, swapped, 1),
        make_sale(5, swapped, 2),
    ]
    source_rows = [
        make_sale(3, shifted, total_chiller_items=5),
        make_sale(4, swapped, 2),
        make_sale(5, swapped, 1),
    ]
    duplicate_rows = [make_sale(7, paired), make_sale(8, tripled)] * 2
    source_df = make_sales_df(
        spark, [*duplicate_rows, *source_rows, *reversed(common_rows)]
    )
    assert (
        find_drifted_months(
            source_df, make_sales_df(spark, common_rows + target_rows), months
        )
        == months[1:]
    )


def test_detects_changes_in_any_column_per_month(spark):
    january = parse_date("2020-01-01")
    february = parse_date("2020-02-01")
    target_rows = [make_sale(key, "2020-01-05") for key in (1, 2, 3, 4)]
    source_rows = [
        *[target_rows[0]] * 2,
        target_rows[1],
        make_sale(2, "2020-01-05", revenue=3),
        make_sale(3, "2020-02-05"),
        make_sale(4, "2020-01-05", tax_amount=to_money(0)),
        make_sale(5, "2020-03-05"),
    ]
    changes_df = find_changed_sales(
        make_sales_df(spark, source_rows),
        make_sales_df(spark, target_rows),
        [january, february],
    )
    assert sorted(changes_df.collect()) == [
        (january, 2, "CHANGED", 2, 3),
        (january, 3, "DELETED", 0, -10),
        (january, 4, "CHANGED", 1, 0),
        (february, 3, "LATE", 1, 10),
    ]
