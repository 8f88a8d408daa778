"""Test reports on small datasets against hand-calculated results.

The `shop` fixture has two territories and three employees: 1 manages 2, and 3 has an unknown manager.
"""

import pytest

from tests.builders import parse_date, to_money, make_sale, write_inputs
from tests.comparison import assert_same_rows
from tillbook.catalog import all_queries

QUERIES = all_queries()
CITIES = [(1, "Ash", "Fell", "North"), (2, "Elm", "Moor", " South ")]
SOUTH_KEYS = {
    "city_key": 2,
    "customer_key": 2,
    "stock_item_key": 2,
    "salesperson_key": 3,
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("shop"),
        prod_sale=[
            make_sale(1, "2023-02-28", -50, -5, salesperson_key=2),
            make_sale(
                2,
                "2023-03-01",
                100,
                20,
                salesperson_key=2,
                delivery_date_key=parse_date("2023-03-04"),
            ),
            make_sale(
                3, "2023-12-31", 30, None, delivery_date_key=parse_date("2023-12-30")
            ),
            make_sale(4, "2024-02-29", 25, 5, salesperson_key=2),
            make_sale(5, "2024-03-01", 200, 1.01, **SOUTH_KEYS),
            make_sale(6, None, 1000, 0, salesperson_key=99),
        ],
        revenue_target=[
            *[(2, parse_date("2024-02-29"), to_money(10))] * 2,
            (2, parse_date("2024-07-01"), to_money(40)),
            (1, parse_date("2024-04-15"), to_money(7)),
            (3, parse_date("2024-01-01"), None),
            (2, None, to_money(999)),
        ],
        dim_city=CITIES,
        dim_customer=[(1, "Ada", "Co-op"), (2, "Bo", " ")],
        dim_employee=[(1, None), (2, 1), (3, 77)],
    )


@pytest.fixture(scope="module")
def growing(tmp_path_factory):
    """Inputs whose training months (February to April) fit trend 20, 30, 40 with residuals -5, +10, -5."""
    revenues = {1: 999, 2: 15, 3: 40, 4: 35, 10: 1}
    return write_inputs(
        tmp_path_factory.mktemp("growing"),
        prod_sale=[
            make_sale(month, f"2024-{month:02}-09", revenue)
            for month, revenue in revenues.items()
        ],
        revenue_target=[
            (1, parse_date("2024-12-01"), to_money(2640)),
            (2, parse_date("2024-01-01"), to_money(0)),
        ],
        dim_city=CITIES,
    )


@pytest.fixture(scope="module")
def young(tmp_path_factory):
    """Inputs with three loaded months, only one of which is used as forecast training data."""
    sales = [make_sale(month, f"2024-0{month}-09") for month in (1, 2, 3)]
    return write_inputs(tmp_path_factory.mktemp("young"), prod_sale=sales)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Inputs where, in the North territory, customers 3 to 21 rank highest and 1 and 2 tie for rank 20."""
    sales = [
        make_sale(key, "2024-01-01", max(key, 2), customer_key=key)
        for key in range(1, 22)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"),
        prod_sale=[*sales, make_sale(22, "2024-01-01", 500, **SOUTH_KEYS)],
        dim_city=CITIES,
        territory_access=[
            *[("Nora", "reader", "North")] * 2,
            ("dbo",),
            ("Idle", "reader"),
        ],
    )


@pytest.fixture
def check(spark):
    def assert_query_result(
        name: str, data_dir: str, where: str, columns: str, expected: list[tuple]
    ) -> None:
        actual_df = (
            QUERIES[name]
            .run(spark, data_dir)
            .filter(where)
            .selectExpr(*columns.split())
        )
        assert_same_rows(actual_df.collect(), expected)

    return assert_query_result


def test_ytd_resets_in_january_and_ends_at_last_loaded_month(check, shop):
    where = "SalespersonKey = 2 AND MonthStart >= '2023-12-01'"
    expected = [(12, 0, 50, 15), (1, 0, 0, 0), (2, 25, 25, 5), (3, 0, 25, 5)]
    check(
        "year_to_date",
        shop,
        where,
        "month(MonthStart) Revenue RevenueYTD ProfitYTD",
        expected,
    )


def test_leap_day_compares_with_february_28_of_prior_year(check, shop):
    where = "Territory = 'North' AND Date >= '2024-02-27'"
    expected = [(27, 0, None), (28, 0, -50), (29, 25, -50), (1, 25, 50)]
    check(
        "daily_ytd_vs_prior_year",
        shop,
        where,
        "day(Date) RevenueYTD PriorRevenueYTD",
        expected,
    )


def test_rolling_total_excludes_sales_outside_12_month_window(check, shop):
    columns = "CustomerKey month(MonthStart) Revenue12M Profit12M"
    expected = [
        (1, 1, 80, 15),
        (1, 2, 155, 25),
        (1, 3, 55, 5),
        (2, 3, 200, to_money(1.01)),
    ]
    check("rolling_12_months", shop, "MonthStart >= '2024-01-01'", columns, expected)


def test_growth_with_missing_zero_and_negative_prior_values(check, shop):
    where = "StockItemKey = 1 AND Metric = 'Revenue' AND month(MonthStart) IN (2, 3)"
    expected = [
        (-50, None, None, None, None),
        (100, -50, None, -300.0, None),
        (25, 0, -50, None, -150.0),
        (0, 25, 100, -100.0, -100.0),
    ]
    check(
        "period_change",
        shop,
        where,
        "Value PriorMonth PriorYear MoMPct YoYPct",
        expected,
    )


def test_quarterly_ytd_includes_quarters_with_targets_but_no_sales(check, shop):
    columns = "SalespersonKey Quarter RevenueYTD TargetYTD VarianceYTD Status"
    expected = [
        (1, 1, 0, None, None, None),
        *[(1, quarter, 0, 7, -7, "red") for quarter in (2, 3, 4)],
        *[(2, quarter, 25, 20, 5, "green") for quarter in (1, 2)],
        *[(2, quarter, 25, 60, -35, "red") for quarter in (3, 4)],
        *[(3, quarter, 200, None, None, None) for quarter in (1, 2, 3, 4)],
    ]
    check("quarterly_ytd_vs_target", shop, "Year = 2024", columns, expected)


def test_cube_distinguishes_null_dimension_values_from_totals(check, shop):
    where = "NOT ByTerritory AND NOT (ByYear AND ByBuyingGroup)"
    columns = "ByYear ByBuyingGroup Year BuyingGroup Transactions Revenue MarginPct"
    expected = [
        (False, False, None, None, 6, 1305, to_money(1.61)),
        (False, True, None, "Co-op", 5, 1105, to_money(1.81)),
        (False, True, None, None, 1, 200, to_money(0.51)),
        (True, False, 2023, None, 3, 80, to_money(18.75)),
        (True, False, 2024, None, 2, 225, to_money(2.67)),
        (True, False, None, None, 1, 1000, 0),
    ]
    check("measures_cube", shop, where, columns, expected)


def test_executive_summary_page(check, shop):
    revenue_by_month = {"2024-02": 25, "2024-03": 200}
    labels = [f"2024-{month:02}" for month in range(1, 13)]
    expected = [
        ("card", None, 225, 67, "green"),
        ("territory", "North", 25, None, None),
        ("territory", "South", 200, None, None),
        *[
            ("trend", label, revenue_by_month.get(label, 0), None, None)
            for label in labels
        ],
    ]
    where = "Year = 2024 AND Metric = 'Revenue'"
    check(
        "executive_summary_page",
        shop,
        where,
        "Visual Label Value Target Status",
        expected,
    )


def test_sales_performance_page(check, shop):
    where = "Year = 2024 AND (Period IS NULL OR Period IN (1, 2))"
    columns = "Visual SalespersonKey Period Revenue Target Variance"
    expected = [
        ("salesperson", 1, None, 0, 7, -7),
        ("salesperson", 2, None, 25, 60, -35),
        ("salesperson", 3, None, 200, None, None),
        ("month", None, 1, 0, None, None),
        ("month", None, 2, 25, 20, 5),
        ("quarter_ytd", None, 1, 225, 20, 205),
        ("quarter_ytd", None, 2, 225, 27, 198),
    ]
    check("sales_performance_page", shop, where, columns, expected)


def test_product_intelligence_page(check, shop):
    columns = "BuyingGroup Visual StockItemKey Quantity Revenue MarginPct"
    expected = [
        ("Co-op", "card", None, 5, 1105, to_money(1.81)),
        ("Co-op", "product", 1, 5, 1105, to_money(1.81)),
        ("Co-op", "month", None, 1, 1000, 0),
        (None, "card", None, 1, 200, to_money(0.51)),
        (None, "product", 2, 1, 200, to_money(0.51)),
    ]
    check("product_intelligence_page", shop, "MonthStart IS NULL", columns, expected)


def test_territory_customers_page(check, shop, crowded):
    name = "territory_customers_page"
    columns = "Territory Revenue AvgShippingDays"
    check(
        name,
        shop,
        "Visual = 'territory'",
        columns,
        [("North", 1105, 1.0), ("South", 200, None)],
    )
    check(name, crowded, "Position >= 19", "Position CustomerKey", [(19, 3), (20, 1)])


def test_restricted_sales_do_not_break_tie_at_rank_20(check, crowded):
    expected = [
        ("nora", 1, 21, 21),
        ("nora", 20, 1, 2),
        ("dbo", 1, 2, 502),
        ("dbo", 20, 3, 3),
    ]
    check(
        "secured_top_customers", crowded, "Position NOT BETWEEN 2 AND 19", "*", expected
    )


def test_team_revenue_vs_target(check, shop):
    expected = [
        (1, 2023, 80, 30, None, None),
        (1, 2024, 25, 0, 67, "red"),
        (2, 2023, 50, 50, None, None),
        (2, 2024, 25, 25, 60, "red"),
        (3, 2024, 200, 200, None, None),
    ]
    check("team_revenue_vs_target", shop, "true", "*", expected)


def test_revenue_by_hierarchy_branch(check, shop):
    expected = [
        ("OK", 1, 2, 4, 105),
        ("ORPHAN", 3, 1, 1, 200),
        ("UNASSIGNED", None, 1, 1, 1000),
    ]
    check("revenue_by_hierarchy_branch", shop, "true", "*", expected)


def test_territory_access_review(check, crowded):
    expected = [
        ("North", 1, 1, 21, 232, "COVERED"),
        ("South", 1, 0, 1, 500, "ADMIN_ONLY"),
    ]
    check("territory_access_review", crowded, "true", "*", expected)


def test_revenue_target_review(check, shop, growing):
    columns = "SalespersonKey month(MonthStart) Finding TargetRows Target Revenue"
    expected = [
        (2, 2, "REPEATED", 2, 20, 25),
        (2, None, "UNDATED", 1, 999, 0),
        (3, 1, "NULL_AMOUNT", 1, None, 0),
    ]
    check("revenue_target_review", shop, "true", columns, expected)
    expected = [
        (1, 1, "NO_TARGET", 0, None, 999),
        (2, 1, "NOT_POSITIVE", 1, 0, 0),
        (2, 1, "UNKNOWN_SALESPERSON", 1, 0, 0),
    ]
    check("revenue_target_review", growing, "month(MonthStart) < 12", columns, expected)


def test_seasonal_product_forecast(check, growing, young):
    name = "seasonal_product_forecast"
    columns = "month(MonthStart) Trend Forecast"
    expected = [(1, 130.0, 130.0), (2, 140.0, 135.0), (3, 150.0, 160.0)]
    check(name, growing, "month(MonthStart) <= 3", columns, expected)
    check(name, young, "true", columns, [(month, None, None) for month in range(1, 13)])


def test_rolling_12m_forecast(check, growing, young):
    name = "rolling_12m_forecast"
    columns = "Kind Value Rolling12M"
    expected = [
        ("actual", 1.0, 1090.0),
        ("forecast", 110.0, 1200.0),
        ("forecast", 120.0, 1320.0),
        ("forecast", 130.0, 451.0),
    ]
    check(
        name,
        growing,
        "MonthStart BETWEEN '2024-10-01' AND '2025-01-01'",
        columns,
        expected,
    )
    expected = [("actual", 10.0, 30.0), ("forecast", None, None)]
    check(
        name,
        young,
        "MonthStart BETWEEN '2024-03-01' AND '2024-04-01'",
        columns,
        expected,
    )


def test_year_end_target_outlook(check, growing, young):
    expected = [(1, 2024, 1090, 1320.0, 2640, 50.0), (2, 2024, 0, 0.0, 0, None)]
    check("year_end_target_outlook", growing, "true", "*", expected)
    check(
        "year_end_target_outlook", young, "true", "*", [(1, 2024, 30, None, None, None)]
    )
