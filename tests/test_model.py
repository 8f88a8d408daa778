"""Tests for views, persisted KPIs, dimensions, filters and the materialized star schema."""

from datetime import datetime

import pytest

from tests.builders import (
    add_parquet_file,
    parse_date,
    collect_sorted_keys,
    write_dirty_inputs,
    to_money,
    make_sale,
    make_sales_df,
    write_inputs,
)
from tests.comparison import assert_same_rows
from tillbook.errors import KeyViolation
from tillbook.plans.loading.production import ProductionTable
from tillbook.plans.loading.warehouse import Warehouse
from tillbook.plans.model import dimensions, views
from tillbook.plans.model.refresh import draft_fact, refresh_model
from tillbook.plans.model.star import MODEL_TABLES, SalesModel
from tillbook.plans.reports import (
    forecasts,
    pages,
    products,
    rankings,
    targets,
    territories,
    trends,
)
from tillbook.sources.inputs import Inputs, adopt


def test_kpi_handles_ties_half_up_rounding_and_zero_revenue(spark):
    sales = [
        make_sale(1, "2019-12-31", 100, 50, salesperson_key=1),
        make_sale(2, "2020-01-01", 150, 2, salesperson_key=1),
        make_sale(2, "2020-01-31", 50, 0.01, salesperson_key=1),
        make_sale(4, "2020-02-29", 200, -2.01, salesperson_key=2),
        make_sale(5, "2020-03-01", 80, 20, salesperson_key=3),
        make_sale(6, "2020-03-15", 0, -5, salesperson_key=4),
        make_sale(7, "2020-03-15", None, None, salesperson_key=None),
    ]
    assert_same_rows(
        views.salesperson_kpi(make_sales_df(spark, sales)).collect(),
        [
            (1, 2019, 1, to_money(100), to_money(50), to_money(50), 1),
            (1, 2020, 1, to_money(200), to_money(2.01), to_money(1.01), 1),
            (2, 2020, 1, to_money(200), to_money(-2.01), to_money(-1.01), 1),
            (3, 2020, 1, to_money(80), to_money(20), to_money(25), 3),
            (4, 2020, 1, to_money(0), to_money(-5), None, 4),
            (None, 2020, 1, None, None, None, 5),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_margin_overflow_fails_kpi_but_not_report(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    data_dir = write_inputs(
        tmp_path, prod_sale=[make_sale(1, "2020-01-01", revenue=1, profit=10)]
    )
    with pytest.raises(Exception, match="beyond 999.99"):
        views.salesperson_kpi(Inputs(session, data_dir).table("prod_sale")).collect()
    margins_df = products.product_margin(SalesModel.over_inputs(session, data_dir))
    assert margins_df.first().MarginPct == 1000
    view_names = views.publish_views(
        session, "prod", Inputs(session, data_dir).location("prod_sale")
    )
    assert session.table(view_names[views.KPI_VIEW]).count() == 1


@pytest.mark.parametrize("stored", [False, True])
def test_views_reflect_newly_loaded_rows(spark, tmp_path, stored):
    parquet_dir = add_parquet_file(tmp_path / "files", [make_sale(1, "2020-01-01")])
    tier = (
        adopt(ProductionTable(spark, tmp_path / "table"), parquet_dir)
        if stored
        else parquet_dir
    )
    view_names = views.publish_views(
        spark, "live", tier.root.uri if stored else tier
    ).values()
    assert [spark.table(name).count() for name in view_names] == [1, 1, 1, 1]

    new_sales = [
        make_sale(2, "2020-02-01", 99, salesperson_key=2),
        make_sale(3, "2020-02-01"),
    ]
    if stored:
        source_dir = add_parquet_file(tmp_path / "source", new_sales)
        Warehouse(
            spark.newSession(), source_dir, tmp_path / "staging", tier.root.uri
        ).run_cycle()
    else:
        add_parquet_file(tmp_path / "files", new_sales)
    assert [spark.table(name).count() for name in view_names] == [3, 3, 2, 2]
    assert_same_rows(
        spark.table("live_vw_Salesperson_KPI").collect(),
        views.salesperson_kpi(spark.table("live_Sale")).collect(),
    )


def test_kpi_refresh_is_idempotent_and_preserves_other_years(spark, tmp_path):
    table = views.kpi_table(spark, tmp_path)
    sales = [make_sale(1, "2019-01-01"), make_sale(2, "2020-01-01"), make_sale(3, None)]
    views.refresh_kpi(table, make_sales_df(spark, sales))
    original_folders = table.snapshot().folders(["2019", "rest"])
    for _ in range(2):
        views.refresh_kpi(
            table, make_sales_df(spark, [*sales, make_sale(4, "2020-02-01")]), [2020]
        )
    assert table.snapshot().folders(["2019", "rest"]) == original_folders
    counts = dict(table.read().select("InvoiceYear", "TransactionCount").collect())
    assert counts == {2019: 1, 2020: 2, None: 1}


def test_customer_upsert_is_idempotent_and_skips_stale_records(spark, tmp_path):
    older = datetime(2024, 1, 1)
    newer = datetime(2024, 1, 2)
    existing = {1: older, 2: newer, 3: newer, 4: None, 5: None}
    incoming = {1: newer, 2: older, 3: newer, 4: older, 5: None, 6: None}
    data_dir = write_inputs(
        tmp_path,
        dim_customer=[
            (key, "Stored", "Group", None, None, ts) for key, ts in existing.items()
        ],
        customer_extract=[
            (key, key, " Sent", " ", "7.5", None, ts) for key, ts in incoming.items()
        ],
    )
    inputs = Inputs(spark, data_dir)
    table = dimensions.customer_table(spark, tmp_path / "table")
    adopt(table, inputs.location("dim_customer"))
    changes_df = dimensions.upsert_customers(table, inputs.table("customer_extract"))
    assert dict(changes_df.collect()) == {1: "UPDATED", 4: "UPDATED", 6: "INSERTED"}
    assert table.read().filter("customer_key = 1").first() == (
        1,
        "Sent",
        None,
        7.5,
        None,
        newer,
    )
    assert dimensions.upsert_customers(
        table, inputs.table("customer_extract")
    ).isEmpty()
    assert table.snapshot().manifest.version == 2


def test_model_refresh_is_idempotent_and_reports_match_raw_inputs(spark, tmp_path):
    data_dir = write_dirty_inputs(tmp_path / "inputs", seed=2)
    initial_model = refresh_model(spark, data_dir, tmp_path / "model")
    counts = [initial_model.table(name).count() for name in MODEL_TABLES]
    refreshed_model = refresh_model(spark, data_dir, tmp_path / "model")
    assert [refreshed_model.table(name).count() for name in MODEL_TABLES] == counts
    input_model = SalesModel.over_inputs(spark, data_dir)
    for report in (pages.executive_summary, targets.target_rollup):
        assert_same_rows(
            report(refreshed_model).collect(), report(input_model).collect()
        )


def test_fact_refresh_copies_only_changed_month_partitions(spark, tmp_path):
    sales = [make_sale(month, f"2020-0{month}-01") for month in (1, 2, 3)] + [
        make_sale(9, None)
    ]
    production = adopt(
        ProductionTable(spark, tmp_path / "prod"),
        add_parquet_file(tmp_path / "in", sales),
    )

    def refresh_fact(location: str = production.root.uri):
        return draft_fact(spark, location, tmp_path / "fact").publish()

    first = refresh_fact()
    changes_df = make_sales_df(
        spark, [make_sale(20, "2020-02-02"), make_sale(4, "2020-04-01")]
    )
    production.snapshot().draft(
        changes_df, replacing=["2020-02-01", "2020-03-01"]
    ).publish()
    second = refresh_fact()
    assert collect_sorted_keys(second.read(), "SaleKey") == [1, 4, 9, 20]
    assert second.folders(["2020-01-01", "rest"]) == first.folders(
        ["2020-01-01", "rest"]
    )
    assert refresh_fact().folders() == second.folders()

    other_dir = add_parquet_file(
        tmp_path / "other", [make_sale(7, "2020-01-01"), make_sale(8, "2021-01-01")]
    )
    assert collect_sorted_keys(refresh_fact(other_dir).read(), "SaleKey") == [7, 8]
    assert collect_sorted_keys(refresh_fact().read(), "SaleKey") == [1, 4, 9, 20]


def test_duplicate_dimension_key_fails_refresh_before_any_write(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "inputs", dim_city=[{"city_key": 1}] * 2)
    with pytest.raises(KeyViolation, match="dim_city"):
        refresh_model(spark, data_dir, tmp_path / "model")
    assert not (tmp_path / "model").exists()


@pytest.fixture
def model(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        prod_sale=[
            make_sale(
                1,
                "2019-12-30",
                500,
                salesperson_key=1,
                delivery_date_key=parse_date("2020-01-02"),
            ),
            make_sale(2, "2020-01-10", 30, salesperson_key=1),
            make_sale(3, "2020-02-10", 40, salesperson_key=2, city_key=2),
            make_sale(4, "2020-03-10", 20, salesperson_key=2, city_key=9),
        ],
        dim_city=[(1, "Ash", "Fell", "North"), (2, "Elm", "Moor", " South")],
        revenue_target=[
            (1, parse_date("2020-01-15"), to_money(30)),
            (2, parse_date("2021-01-01"), to_money(7)),
        ],
    )
    return SalesModel.over_inputs(spark, data_dir)


def test_ranks_respect_filters(model):
    def get_top_salesperson(sales_model: SalesModel) -> int:
        return (
            rankings.revenue_by_salesperson(sales_model)
            .filter("RevenueRank = 1")
            .first()[0]
        )

    assert (
        get_top_salesperson(model),
        get_top_salesperson(model.select(Year=2020)),
    ) == (1, 2)
    assert collect_sorted_keys(
        model.select(Territory=["South", None]).sales, "SaleKey"
    ) == [3, 4]


def test_only_date_and_salesperson_filters_apply_to_targets(model):
    assert collect_sorted_keys(
        model.select(Year=2020, Territory="South").targets, "Target"
    ) == [30]
    assert collect_sorted_keys(model.select(SalespersonKey=2).targets, "Target") == [7]
    with pytest.raises(ValueError, match="Territory"):
        targets.revenue_vs_target(model, ["Year", "Territory"])


def test_loaded_month_without_matching_sales_is_zero_filled(model):
    forecast_df = forecasts.revenue_forecast(model.select(Territory="South"), horizon=1)
    assert [row.Revenue for row in sorted(forecast_df.collect())] == [0, 0, 40, 0, None]
    assert forecast_df.filter("Kind = 'forecast'").first().Forecast == pytest.approx(
        120
    )
    daily_rows = sorted(
        trends.daily_ytd_vs_prior_year(model.select(Territory="South")).collect()
    )
    assert (daily_rows[0][1:3], daily_rows[-1][1:3]) == (
        (parse_date("2019-12-30"), 0),
        (parse_date("2020-03-10"), 40),
    )


def test_monthly_trend_supports_delivery_date_and_single_metric(model):
    trend_df = trends.monthly_trend(model.dated_by("Delivered"), metrics=["Revenue"])
    assert trend_df.collect() == [("Revenue", parse_date("2020-01-01"), "2020-01", 500)]


@pytest.mark.parametrize("narrowing", [{"territory": "South"}, {"state": "Moor"}])
def test_drill_through_filters_by_territory_or_state(model, narrowing):
    detail_df = territories.city_detail(model, **narrowing).select("Level", "Revenue")
    assert dict(detail_df.collect()) == {"city": 40, "state": 40, "territory": 40}
