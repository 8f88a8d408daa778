"""Tests for the physical plan properties that determine query cost on a large cluster."""

import re

import pytest

from tests.builders import (
    parse_date,
    collect_sorted_keys,
    make_sale,
    make_sales_df,
    write_inputs,
)
from tillbook.catalog import all_queries
from tillbook.operators import keysets
from tillbook.plans.loading.production import ProductionTable
from tillbook.plans.model.star import SalesModel
from tillbook.plans.months import filter_to_months
from tillbook.plans.quality.keys import find_duplicate_keys
from tillbook.plans.security.teams import apply_hierarchy_policy
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import Scratch


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def get_final_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_query_plan(name: str, session, data_dir: str) -> str:
    return get_final_plan(all_queries()[name].run(session, data_dir))


def find_fact_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and "prod_sale" in line
    ]


def test_month_filter_is_pushed_down_to_parquet_as_range(spark, data_dir):
    source_df = Inputs(spark, data_dir).table("source_sale")
    plan = get_final_plan(
        filter_to_months(
            source_df, [parse_date("2024-01-01"), parse_date("2024-02-01")]
        )
    )
    assert "GreaterThanOrEqual(invoice_date_key,2024-01-01)" in plan
    assert "LessThanOrEqual(invoice_date_key,2024-02-29)" in plan


def test_year_filter_is_pushed_down_to_parquet_as_range(spark, data_dir):
    plan = get_final_plan(
        SalesModel.over_inputs(spark, data_dir).select(Year=2023).sales
    )
    assert "LessThanOrEqual(invoice_date_key,2023-12-31)" in plan


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_query_plan("product_margin", spark, data_dir)
    (scan,) = find_fact_scans(plan)
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == ["stock_item_key", "total_excluding_tax", "profit"]
    assert "marketing_text" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "executive_summary_page",
        "sales_performance_page",
        "product_intelligence_page",
        "territory_customers_page",
        "city_detail_drillthrough",
        "measures_cube",
        "invoiced_vs_delivered",
        "apply_territory_policy",
        "secured_top_customers",
        "top_customers",
        "orphan_dimension_keys",
    ],
)
def test_fact_table_is_scanned_once(spark, data_dir, name):
    assert len(find_fact_scans(get_query_plan(name, spark, data_dir))) == 1


@pytest.mark.parametrize("name", ["territory_customers_page", "secured_top_customers"])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial", get_query_plan(name, spark, data_dir)
    )


def test_small_dimensions_are_joined_without_shuffling_sales(spark, data_dir):
    assert "hashpartitioning" not in get_query_plan("sales_star", spark, data_dir)


def test_large_dimensions_are_joined_on_salted_keys(at_scale, data_dir):
    join_keys = re.findall(
        r"SortMergeJoin \[(.*?)\]", get_query_plan("sales_star", at_scale, data_dir)
    )
    assert len(join_keys) == 4 and all("_share" in keys for keys in join_keys)


def test_calendar_filter_prunes_month_partitions(spark, tmp_path):
    production = ProductionTable(spark, tmp_path / "production")
    invoice_dates = ["2020-01-05", "2020-04-05", "2021-04-05", None]
    production.overwrite(
        make_sales_df(spark, [make_sale(*entry) for entry in enumerate(invoice_dates)])
    )
    data_dir = write_inputs(
        tmp_path, dim_employee=[(1, None, "Eli", "eli@shop.example")]
    )
    model = SalesModel.over_inputs(spark, data_dir, production.root.uri)
    secured_model = apply_hierarchy_policy(model, "eli@shop.example")
    for filtered_model, expected_partitions, expected_keys in (
        (model.select(MonthStart=parse_date("2020-04-01")), {"2020-04-01"}, [1]),
        (model.select(Year=[2021, None]), {"2021-04-01", "rest"}, [2, 3]),
        (secured_model.select(Year=2020).select(Quarter=2), {"2020-04-01"}, [1]),
    ):
        assert (
            set(re.findall(r"part=([\w-]+)", str(filtered_model.sales.inputFiles())))
            == expected_partitions
        )
        assert collect_sorted_keys(filtered_model.sales, "SaleKey") == expected_keys


def test_key_range_split_excludes_clean_months_despite_many_duplicates(
    at_scale, monkeypatch
):
    monkeypatch.setattr(keysets, "MOST_RANGES", 20)
    sales_df = at_scale.range(12 * 4096).selectExpr(
        "id AS sale_key", "id div 4096 AS month"
    )
    sales_df = sales_df.union(sales_df.filter("month IN (3, 7) AND sale_key % 5 = 0"))
    candidates_df, unique_df = keysets.split_by_key_ranges(
        sales_df, "sale_key", find_duplicate_keys(sales_df, Scratch(at_scale))
    )
    assert collect_sorted_keys(candidates_df.select("month").distinct(), "month") == [
        3,
        7,
    ]
    assert unique_df.count() == 10 * 4096
