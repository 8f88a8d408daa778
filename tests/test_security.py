"""Test row-level security on sales. All users and logins are fictional."""

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    parse_date,
    collect_sorted_keys,
    to_money,
    make_sale,
    write_inputs,
)
from tillbook.cli import main
from tillbook.plans.model.star import SalesModel
from tillbook.plans.model.views import BASE_VIEW, STANDARD_NAMES
from tillbook.plans.security.sql_access import OBJECTS, SqlAccess
from tillbook.plans.security.teams import apply_hierarchy_policy, hierarchy_paths
from tillbook.plans.security.territories import apply_territory_policy
from tillbook.sources.inputs import Inputs

ALL_SALE_KEYS = [1, 2, 3, 4, 5, 6]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    city_by_sale = {1: 10, 2: 10, 3: 20, 4: 30, 5: 99, 6: None}
    manager_by_employee = {1: None, 2: 1, 3: 2, 4: 5, 5: 4}
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        prod_sale=[
            make_sale(key, "2020-01-01", city_key=city, salesperson_key=key)
            for key, city in city_by_sale.items()
        ],
        revenue_target=[
            (key, parse_date("2020-01-01"), to_money(5)) for key in city_by_sale
        ],
        dim_city=[
            (10, "Ash", "", "North"),
            (20, "Elm", "", "South "),
            (30, "Oak", "", " "),
        ],
        dim_employee=[
            (key, manager, "Eli", f"E{key}@shop.example")
            for key, manager in manager_by_employee.items()
        ],
        territory_access=[
            ("North_Manager", "reader", "North"),
            ("north_manager ", "reader", " North"),
            ("Both", "reader", "North"),
            ("Both", None, "South"),
            ("Lowercase", "reader", "north"),
            ("Blank", "reader", " "),
            ("Owner", " DB_OWNER", None),
            ("BI_Admin", "reader", None),
            (" ", "db_owner", None),
        ],
    )


@pytest.mark.parametrize(
    "user, visible",
    [
        (" NORTH_MANAGER", [1, 2]),
        ("Both", [1, 2, 3]),
        ("owner", ALL_SALE_KEYS),
        ("bi_admin", ALL_SALE_KEYS),
        ("DBO ", ALL_SALE_KEYS),
        ("Lowercase", []),
        ("Blank", []),
        ("stranger", []),
        ("", []),
        ("x' OR '1' = '1", []),
    ],
)
def test_territory_policy(spark, data_dir, user, visible):
    model = SalesModel.over_inputs(spark, data_dir)
    access_df = Inputs(spark, data_dir).table("territory_access")
    assert apply_territory_policy(model, access_df, user) is model
    secured_model = apply_territory_policy(model, access_df, user, enabled=True)
    assert collect_sorted_keys(secured_model.sales, "SaleKey") == visible


@pytest.mark.parametrize(
    "login, visible",
    [
        ("e1@shop.example", [1, 2, 3]),
        (" E2@SHOP.EXAMPLE ", [2, 3]),
        ("e3@shop.example", [3]),
        ("e4@shop.example", [4, 5]),
        ("stranger@shop.example", []),
    ],
)
def test_hierarchy_policy(spark, data_dir, login, visible):
    secured_model = apply_hierarchy_policy(
        SalesModel.over_inputs(spark, data_dir), login
    )
    assert collect_sorted_keys(secured_model.sales, "SaleKey") == visible
    assert collect_sorted_keys(secured_model.targets, "SalespersonKey") == visible


def test_hierarchy_policy_supports_thousands_of_levels(spark, tmp_path):
    employees = [
        (key, key - 1 or None, "Eli", f"e{key}@shop.example") for key in range(1, 3001)
    ]
    sales = [make_sale(key, "2020-01-01", salesperson_key=key) for key in (1, 2, 3000)]
    input_dir = write_inputs(tmp_path, dim_employee=employees, prod_sale=sales)
    model = SalesModel.over_inputs(spark, input_dir)
    assert collect_sorted_keys(
        apply_hierarchy_policy(model, "e2@shop.example").sales, "SaleKey"
    ) == [2, 3000]


def test_large_cycle_is_detected_without_materializing_paths(spark):
    cyclic_df = spark.range(100_000).selectExpr(
        "id AS EmployeeKey", "(id + 1) % 100000 AS ManagerKey"
    )
    acyclic_df = spark.sql("VALUES (-1L, NULL), (-2L, -1L), (-3L, -9L)")
    actual = (
        hierarchy_paths(cyclic_df.union(acyclic_df))
        .groupBy("Status", "Depth")
        .count()
        .collect()
    )
    assert set(actual) == {
        ("CYCLE", None, 100_000),
        ("OK", 0, 1),
        ("OK", 1, 1),
        ("ORPHAN", None, 1),
    }


def test_effective_permissions_match_access_review(spark, data_dir):
    access = SqlAccess(spark, data_dir, policy_on=True)
    review_rows = access.review().filter("PolicyState = 'ON'").collect()
    sessions = {
        user: access.session_for(user) for user in {row.UserName for row in review_rows}
    }
    assert len(review_rows) == 6 * len(OBJECTS)
    for row in review_rows:
        if row.Access == "GRANTED":
            assert (
                sessions[row.UserName].table(row.ObjectName).count() == row.VisibleRows
            )
        else:
            with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
                sessions[row.UserName].sql(f"SELECT * FROM {row.ObjectName}")


def test_policy_is_opt_in_and_unknown_users_have_no_access(spark, data_dir):
    access = SqlAccess(spark, data_dir)
    statement = f"SELECT * FROM {BASE_VIEW}"
    assert (
        collect_sorted_keys(access.sql("Both", statement), "SaleKey") == ALL_SALE_KEYS
    )
    access.policy_on = True
    both_df = access.sql("Both", statement)
    north_df = access.sql("North_Manager", statement)
    assert (
        collect_sorted_keys(both_df, "SaleKey"),
        collect_sorted_keys(north_df, "SaleKey"),
    ) == ([1, 2, 3], [1, 2])
    assert both_df.columns == list(STANDARD_NAMES.values())
    assert not any(map(access.session_for("stranger").catalog.tableExists, OBJECTS))


@pytest.mark.parametrize(
    "arguments, rows",
    [
        (["sql", f"FROM {BASE_VIEW}", "--user=Both", "--policy=on"], 3),
        (["query", "territory_rows", "--user=North_Manager"], 2),
        (["query", "hierarchy_rows", "--login=e3@shop.example"], 1),
        (["drill-through", "--login=e2@shop.example", "--territory=South"], 3),
        (
            [
                "drill-through",
                "--login=e2@shop.example",
                "--territory=South",
                "--state=Moor",
            ],
            0,
        ),
        (["drill-through", "--login= ", "--territory=South"], 0),
    ],
)
def test_cli_filters_rows_by_user_or_login(spark, data_dir, tmp_path, arguments, rows):
    assert (
        main([*arguments, f"--data={data_dir}", f"--output={tmp_path / 'result'}"]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == rows


def test_query_rejects_unsupported_user_option(spark, data_dir):
    assert main(["query", "sales_base", "--user=Both", f"--data={data_dir}"]) == 1
