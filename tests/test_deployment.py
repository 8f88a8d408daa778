"""Tests for warehouse deployment and the visibility of persistent views across sessions."""

from uuid import uuid4

import pytest

from tests.builders import (
    add_parquet_file,
    collect_sorted_keys,
    make_sale,
    make_sales_df,
)
from tests.comparison import assert_same_rows
from tillbook.errors import KeyViolation
from tillbook.plans.loading.deployment import deploy
from tillbook.plans.loading.warehouse import Warehouse
from tillbook.plans.model.views import BASE_VIEW, publish_views
from tillbook.sources.schemas import SALE_SCHEMA
from tillbook.sources.stored import Snapshot, StoredTable


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / 'catalog'}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a factory that opens the same warehouse in a new Spark session on each call."""
    source = add_parquet_file(
        tmp_path / "source", [make_sale(2, "2020-02-01", 5, customer_key=2)]
    )
    return lambda: Warehouse(
        spark.newSession(), source, tmp_path / "dev", tmp_path / "prod"
    )


def test_views_persist_across_sessions_and_reflect_later_loads(
    spark, tmp_path, database, warehouse, monkeypatch
):
    staging_path = add_parquet_file(tmp_path / "staged", [make_sale(9, None)] * 2)
    production_path = add_parquet_file(tmp_path / "held", [make_sale(1, "2019-01-01")])
    assert_same_rows(
        deploy(
            warehouse(), staging_path, production_path, database
        ).verification.collect(),
        [
            ("DEPLOYED", "staging", 2, 1, 1, 20, "FAIL"),
            ("DEPLOYED", "prod", 1, 1, 1, 10, "PASS"),
            ("AFTER_LOAD", "staging", 1, 1, 1, 5, "PASS"),
            ("AFTER_LOAD", "prod", 2, 2, 2, 15, "PASS"),
        ],
    )

    def get_view_keys() -> list[int]:
        return collect_sorted_keys(
            spark.table(f"{database}.prod_{BASE_VIEW}"), "SaleKey"
        )

    add_parquet_file(
        tmp_path / "source", [make_sale(3, "2020-03-01"), make_sale(4, "2020-04-01")]
    )
    warehouse().run_cycle()
    assert get_view_keys() == [1, 2, 4]

    with monkeypatch.context() as crash_after_publish:
        crash_after_publish.setattr(Snapshot, "renew_views", lambda snapshot: None)
        warehouse().run_cycle()
    assert warehouse().run_cycle().status == "NO_OP" and get_view_keys() == [1, 2, 3, 4]

    assert (
        deploy(warehouse(), staging_path, production_path, database).cycle.status
        == "NO_OP"
    )
    assert get_view_keys() == [1, 2, 3, 4]


def test_deploy_rejects_duplicate_production_keys(spark, tmp_path, database, warehouse):
    duplicates_path = add_parquet_file(
        tmp_path / "held", [make_sale(1, "2019-01-01")] * 2
    )
    with pytest.raises(KeyViolation):
        deploy(warehouse(), duplicates_path, duplicates_path, database)
    assert not warehouse().staging.exists() and not warehouse().production.exists()


@pytest.mark.parametrize("lasting", [False, True])
def test_republished_view_tracks_only_latest_table(spark, tmp_path, database, lasting):
    old_table, new_table = (
        StoredTable(spark, tmp_path / name, SALE_SCHEMA) for name in ("old", "new")
    )
    for table in (old_table, new_table):
        view_names = publish_views(spark, "moved", table, database if lasting else None)
    assert spark.table(view_names[BASE_VIEW]).count() == 0
    new_table.overwrite(make_sales_df(spark, [make_sale(2, None)]))
    old_table.overwrite(make_sales_df(spark, [make_sale(1, None)]))
    assert collect_sorted_keys(spark.table(view_names[BASE_VIEW]), "SaleKey") == [2]
