"""Compare the full report refresh with a brute-force reference for every login, on dirty data."""

from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean, linear_regression
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import write_dirty_inputs, make_sale, write_inputs
from tests.comparison import connect
from tillbook.operators import joins
from tillbook.plans.model.star import SalesModel
from tillbook.plans.reports.refresh import (
    PAGES,
    POINT_COLUMNS,
    REPORT_MEASURES,
    read_page,
    refresh_report,
)

VISIBLE_SALESPEOPLE_CTE = """
    WITH RECURSIVE seen(login, salesperson_key) AS (
        SELECT lower(trim(login_name, ' ')), employee_key
        FROM dim_employee WHERE trim(login_name, ' ') != ''
        UNION
        SELECT login, employee_key FROM seen JOIN dim_employee ON manager_key = salesperson_key
    )
"""
SALES_SQL = f"""{VISIBLE_SALESPEOPLE_CTE}
    SELECT *, total_excluding_tax AS revenue, delivery_date_key - invoice_date_key AS days,
           year(invoice_date_key) * 12 + month(invoice_date_key) - 1 AS month,
           nullif(trim(sales_territory, ' '), '') AS territory,
           nullif(trim(state_province, ' '), '') AS state,
           nullif(trim(buying_group, ' '), '') AS chain
    FROM seen JOIN prod_sale USING (salesperson_key)
    LEFT JOIN dim_city USING (city_key) LEFT JOIN dim_customer USING (customer_key)
"""
TARGETS_SQL = f"""{VISIBLE_SALESPEOPLE_CTE}
    SELECT *, year(target_date) * 12 + month(target_date) - 1 AS month
    FROM seen JOIN revenue_target USING (salesperson_key) WHERE target_date IS NOT NULL
"""
LOADED = """SELECT DISTINCT year(invoice_date_key) * 12 + month(invoice_date_key) - 1 AS month
            FROM prod_sale WHERE month IS NOT NULL ORDER BY 1"""
MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def first_day(month: int | None) -> date | None:
    return month and date(month // 12, month % 12 + 1, 1)


# For each visual without gap filling: its grouping columns and a function for a sale's group key.
VISUAL_GROUPINGS = {
    "card": (
        ("PeriodStart",),
        lambda row: (first_day(row.month and row.month // 12 * 12),),
    ),
    "salesperson": (("MemberKey",), lambda row: (row.salesperson_key,)),
    "product": (("MemberKey",), lambda row: (row.stock_item_key,)),
    "top_customer": (("MemberKey",), lambda row: (row.customer_key,)),
    "city": (("MemberKey",), lambda row: (row.city_key,)),
    "state": (("Territory", "State"), lambda row: (row.territory, row.state)),
    "territory": (("Territory",), lambda row: (row.territory,)),
    "buying_group_month": (
        ("Member", "PeriodStart"),
        lambda row: (row.chain, first_day(row.month)),
    ),
}


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def total(rows, column: str, empty=0):
    values = [getattr(row, column) for row in rows if getattr(row, column) is not None]
    return sum(values) if values else empty


def percent(part, whole) -> float | None:
    return 100 * float(part) / float(whole) if whole and part is not None else None


def compute_core_measures(sales) -> dict:
    revenue = Decimal(total(sales, "revenue"))
    profit = total(sales, "profit")
    shipping_days = [row.days for row in sales if row.days is not None]
    margin = (
        (100 * profit / revenue).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if revenue
        else None
    )
    return {
        "Revenue": revenue,
        "Profit": profit,
        "MarginPct": margin,
        "Transactions": len(sales),
        "Quantity": total(sales, "quantity"),
        "ChillerItems": total(sales, "total_chiller_items"),
        "DryItems": total(sales, "total_dry_items"),
        "AvgShippingDays": fmean(shipping_days) if shipping_days else None,
    }


def compute_target_measures(revenue, targets) -> dict:
    target = total(targets, "target_revenue", empty=None)
    if target is None or revenue is None:
        return {"Target": target}
    return {
        "Target": target,
        "Variance": revenue - target,
        "AttainmentPct": percent(revenue, target),
        "Status": "green" if revenue >= target else "red",
    }


def assert_measures(point, expected: dict) -> None:
    for name in REPORT_MEASURES:
        value = expected.get(name)
        expected_value = (
            pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
        )
        assert point[name] == expected_value, (name, point)


@pytest.fixture(
    scope="module", params=["10m", "-1"], ids=["broadcasts on", "broadcasts off"]
)
def report(request, spark, tmp_path_factory):
    session = spark.newSession()
    data_dir = write_dirty_inputs(tmp_path_factory.mktemp("inputs"), seed=4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SHARE", 10)
        model = SalesModel.over_inputs(session, data_dir)
        table = refresh_report(model, tmp_path_factory.mktemp("out"))
    with connect(data_dir) as connection:

        def fetch_rows_by_login(sql: str) -> dict:
            result = connection.sql(sql)
            rows = [
                SimpleNamespace(**dict(zip(result.columns, row)))
                for row in result.fetchall()
            ]
            return group_rows(rows, lambda row: row.login)

        return SimpleNamespace(
            table=table,
            points=group_rows(
                table.read().collect(), lambda row: (row.Login, row.Visual)
            ),
            sales=fetch_rows_by_login(SALES_SQL),
            targets=fetch_rows_by_login(TARGETS_SQL),
            loaded=[month for (month,) in connection.sql(LOADED).fetchall()],
        )


def test_each_viewer_has_five_pages_with_25_measures(report):
    assert {login for login, _ in report.points} == {*report.sales, *report.targets}
    assert (len(PAGES), len(set(REPORT_MEASURES))) == (5, 25)
    for page, visuals in PAGES.items():
        page_df = read_page(report.table, page, "Director.North@retail.example")
        assert page_df.columns == [*POINT_COLUMNS, *REPORT_MEASURES]
        actual = {(row.Login, row.Visual) for row in page_df.collect()}
        assert actual == {
            ("director.north@retail.example", visual) for visual in visuals
        }


@pytest.mark.parametrize("visual", VISUAL_GROUPINGS)
def test_dimension_visuals_match_reference(report, visual):
    columns, key_fn = VISUAL_GROUPINGS[visual]
    for login in {*report.sales, *report.targets}:
        sales = group_rows(report.sales[login], key_fn)
        target_rows = report.targets[login] if visual in ("card", "salesperson") else []
        targets = group_rows(target_rows, key_fn)
        revenues = {
            member: total(sales[member], "revenue") for member in [*sales, *targets]
        }
        members = list(revenues)
        if visual == "card":
            members = list(set(members) - {(None,)})
        if visual == "top_customer":
            members = sorted(
                set(members) - {(None,)}, key=lambda key: (-revenues[key], key)
            )[:20]
        points = group_rows(
            report.points[login, visual], lambda row: tuple(row[c] for c in columns)
        )
        assert set(points) == set(members)
        for member, (point,) in points.items():
            revenue = revenues[member]
            expected = compute_core_measures(sales[member]) | compute_target_measures(
                revenue, targets[member]
            )
            if visual == "salesperson":
                expected["RevenueRank"] = 1 + sum(
                    other > revenue for other in revenues.values()
                )
            elif visual == "top_customer":
                expected["RevenueRank"] = 1 + members.index(member)
            elif visual == "territory":
                expected["RevenueSharePct"] = percent(revenue, sum(revenues.values()))
            assert_measures(point, expected)


def compute_period_measures(
    months: list[int], month_range: range, sales: dict, targets: dict, loaded_months
) -> dict:
    """Compute the expected measures for a period from one login's sales and targets by month."""

    def get_rows_in_months(rows_by_month: dict, selected_months) -> list:
        return [row for month in selected_months for row in rows_by_month[month]]

    def get_revenue(month: int) -> float:
        return float(total(sales[month], "revenue"))

    elapsed_months = [month for month in months if month <= loaded_months[-1]]
    expected = (
        compute_core_measures(get_rows_in_months(sales, elapsed_months))
        if elapsed_months
        else {}
    )
    expected |= compute_target_measures(
        expected.get("Revenue"), get_rows_in_months(targets, months)
    )
    year_start = months[0] // 12 * 12
    ytd_targets = get_rows_in_months(targets, range(year_start, months[-1] + 1))
    expected["TargetYTD"] = total(ytd_targets, "target_revenue", empty=None)
    for metric in ("Revenue", "Profit") if elapsed_months else ():
        column = metric.lower()
        end = elapsed_months[-1] + 1
        prior_year_months = [
            month - 12 for month in elapsed_months if month - 12 in month_range
        ]
        prior = (
            total(get_rows_in_months(sales, prior_year_months), column)
            if prior_year_months
            else None
        )
        expected[f"{metric}YTD"] = total(
            get_rows_in_months(sales, range(year_start, end)), column
        )
        expected[f"{metric}12M"] = total(
            get_rows_in_months(sales, range(end - 12, end)), column
        )
        expected[f"{metric}PriorYear"] = prior
        expected[f"{metric}YoYPct"] = percent(expected[metric] - (prior or 0), prior)
    if len(elapsed_months) < len(months):
        slope, intercept = linear_regression(
            loaded_months[1:-1], list(map(get_revenue, loaded_months[1:-1]))
        )
        values = {
            m: intercept + slope * m if m > loaded_months[-1] else get_revenue(m)
            for m in month_range
        }
        expected["Forecast"] = sum(
            values[month] for month in months[len(elapsed_months) :]
        )
        expected["Forecast12M"] = sum(values[months[-1] - lag] for lag in range(12))
    return expected


@pytest.mark.parametrize("visual", MONTHS_PER_PERIOD)
def test_calendar_visuals_match_reference(report, visual):
    target_months = [row.month for rows in report.targets.values() for row in rows]
    month_range = range(
        min(report.loaded[0], *target_months),
        max(report.loaded[-1] + 12, *target_months) + 1,
    )
    periods = group_rows(
        month_range, lambda month: first_day(month - month % MONTHS_PER_PERIOD[visual])
    )
    for login in {*report.sales, *report.targets}:
        sales = group_rows(report.sales[login], lambda row: row.month)
        targets = group_rows(report.targets[login], lambda row: row.month)
        points = group_rows(report.points[login, visual], lambda row: row.PeriodStart)
        assert set(points) == (set(periods) if {*sales, *targets} - {None} else set())
        for start, (point,) in points.items():
            expected = compute_period_measures(
                periods[start], month_range, sales, targets, report.loaded
            )
            assert_measures(point, expected)


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    metric = plan.metrics().get("shuffleRecordsWritten")
    row_counts = [metric.get().value()] if metric.isDefined() else []
    return row_counts + [
        count for child in children for count in get_shuffle_row_counts(child)
    ]


def test_deep_hierarchy_does_not_multiply_shuffled_rows(spark, tmp_path, monkeypatch):
    depth, sales_per_employee = 12, 200
    keys = range(depth * sales_per_employee)
    data_dir = write_inputs(
        tmp_path / "inputs",
        prod_sale=[
            make_sale(
                key,
                "2023-01-05",
                stock_item_key=key,
                city_key=key,
                salesperson_key=key % depth,
            )
            for key in keys
        ],
        dim_employee=[
            (key, max(key - 1, 0), None, f"user{key}", True) for key in range(depth)
        ],
        dim_stock_item=[
            {"stock_item_key": key, "stock_item_name": f"item {key}"} for key in keys
        ],
    )
    session = spark.newSession()
    shuffle_row_counts = []
    # Lower the threshold so the product dimension is too large to broadcast.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")

    def write_with_shuffle_metrics(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        shuffle_row_counts.extend(get_shuffle_row_counts(execution.executedPlan()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_shuffle_metrics)
    table = refresh_report(
        SalesModel.over_inputs(session, data_dir), tmp_path / "report"
    )
    products = (
        table.snapshot()
        .read(["product"])
        .select("Login", "Member", "Revenue")
        .collect()
    )
    expected = [
        (f"user{viewer}", f"item {key}", 10)
        for key in keys
        for viewer in range(key % depth + 1)
    ]
    assert sorted(products) == sorted(expected)
    assert max(shuffle_row_counts) < 2 * len(keys)
