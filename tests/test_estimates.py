"""Tests for approximate results: sketches against exact counts and forecasts against actuals."""

import pytest

from tests.builders import write_dirty_inputs, make_sale, write_inputs
from tests.comparison import assert_same_rows, connect
from tillbook.plans.reports import queries
from tillbook.sources.schemas import TIERS

TERRITORY_SALES_SQL = """
    CREATE TABLE sales AS
    SELECT nullif(trim(sales_territory, ' '), '') AS territory, customer_key, total_excluding_tax,
           date_trunc('month', invoice_date_key)::DATE AS month
    FROM prod_sale LEFT JOIN dim_city USING (city_key) WHERE invoice_date_key IS NOT NULL
"""


@pytest.fixture(params=["generated", "messy"])
def data_dir(request, data_root, tmp_path):
    return (
        str(data_root / "sf0.1")
        if request.param == "generated"
        else write_dirty_inputs(tmp_path, 3)
    )


def assert_close(estimates, exact_counts) -> None:
    for estimate, count in zip(estimates, exact_counts, strict=True):
        assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_approx_summary_is_within_five_percent(spark, data_dir):
    summary_by_tier = {
        row.Tier: row
        for row in queries.approx_dataset_summary(spark, data_dir).collect()
    }
    keys = ("sale_key", "customer_key", "stock_item_key", "salesperson_key", "city_key")
    distinct_counts_sql = ", ".join(f"count(DISTINCT {key})" for key in keys)
    with connect(data_dir) as connection:
        for tier, table in TIERS.items():
            sql = f"SELECT count(*), sum(total_excluding_tax), {distinct_counts_sql} FROM {table}"
            (exact,) = connection.sql(sql).fetchall()
            assert summary_by_tier[tier][1:3] == exact[:2]
            assert_close(summary_by_tier[tier][3:], exact[2:])


def test_approx_summary_of_empty_tiers_is_zero(spark, tmp_path):
    actual = queries.approx_dataset_summary(spark, write_inputs(tmp_path)).collect()
    assert_same_rows(actual, [(tier, *[0] * 7) for tier in TIERS])


def test_rolling_customer_counts_are_within_five_percent(spark, data_dir):
    with connect(data_dir) as connection:
        connection.execute(TERRITORY_SALES_SQL)
        exact_rows = connection.sql("""SELECT g.territory, g.month,
                      count(DISTINCT customer_key) FILTER (s.month = g.month),
                      count(DISTINCT customer_key) FILTER (year(s.month) = year(g.month)),
                      count(DISTINCT customer_key)
               FROM (SELECT territory,
                            unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                                    FROM sales))::DATE AS month
                     FROM (SELECT DISTINCT territory FROM sales)) g
               LEFT JOIN sales s ON s.territory IS NOT DISTINCT FROM g.territory
                     AND s.month BETWEEN g.month - INTERVAL 11 MONTH AND g.month
               GROUP BY 1, 2""").fetchall()
    approx_rows = queries.approx_rolling_customers(spark, data_dir).collect()
    assert len(approx_rows) == len(exact_rows)
    estimates = {row[:2]: row[2:] for row in approx_rows}
    for row in exact_rows:
        assert_close(estimates[row[:2]], row[2:])


def test_backtest_reports_correct_actuals_and_baselines(spark, data_dir):
    with connect(data_dir) as connection:
        connection.execute(TERRITORY_SALES_SQL)
        sql = """SELECT territory, month, coalesce(sum(total_excluding_tax), 0)
                 FROM sales GROUP BY ALL"""
        revenue = {row[:2]: row[2] for row in connection.sql(sql).fetchall()}
    months = sorted({month for _, month in revenue})[1:-1]
    train_months = months[:-6]
    test_months = months[-6:]
    expected = []
    for territory in {territory for territory, _ in revenue}:
        mean = float(
            sum(revenue.get((territory, month), 0) for month in train_months)
        ) / len(train_months)
        expected += [
            (territory, m, revenue.get((territory, m), 0), mean) for m in test_months
        ]
    forecasts = queries.forecast_backtest(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(row.Lower <= row.Forecast <= row.Upper for row in forecasts)


def test_forecast_beats_baseline_with_adequate_interval_coverage(spark, data_root):
    rows = queries.forecast_backtest(spark, str(data_root / "sf0.1")).collect()
    actuals = [float(row.Actual) for row in rows]
    forecast_error = sum(
        abs(row.Forecast - actual) for row, actual in zip(rows, actuals)
    )
    assert forecast_error < sum(
        abs(row.Baseline - actual) for row, actual in zip(rows, actuals)
    )
    assert sum(row.Lower <= row.Actual <= row.Upper for row in rows) >= 0.8 * len(rows)
    assert sum(row.Upper - row.Lower for row in rows) < sum(actuals)
    assert set(
        queries.forecast_backtest(spark, str(data_root / "sf0.1")).collect()
    ) == set(rows)


@pytest.mark.parametrize("months, rows", [(19, 0), (20, 6)])
def test_backtest_requires_12_training_months_and_does_not_leak_test_data(
    spark, tmp_path, months, rows
):
    sales = [
        make_sale(
            month,
            f"{2020 + month // 12}-{month % 12 + 1:02}-01",
            100 if month < 13 else 9999,
        )
        for month in range(months)
    ]
    forecasts = queries.forecast_backtest(
        spark, write_inputs(tmp_path, prod_sale=sales)
    ).collect()
    assert [row.Forecast for row in forecasts] == pytest.approx([100] * rows)
