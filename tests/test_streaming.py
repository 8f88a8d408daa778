"""Streams give the batch answer however rows are batched, and across crashes and restarts."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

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
from tests.comparison import assert_matches_sql
from tillbook.catalog import all_queries
from tillbook.errors import SchemaMismatch, TillbookError
from tillbook.plans.loading.production import ProductionTable, lay_out, quarantine_table
from tillbook.plans.loading.repairs import restate_months
from tillbook.plans.model.star import SalesModel
from tillbook.sources.inputs import Inputs, adopt
from tillbook.sources.schemas import SALE_SCHEMA
from tillbook.sources.stored import Snapshot, StoredTable
from tillbook.streaming import health, loading, reports
from tillbook.streaming.feed import SaleFeed


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Feed a job its batches one by one. During the second, kill it after each publication."""

    def run(batches, start, session=spark) -> None:
        feed = SaleFeed(session, str(tmp_path / "feed"), str(tmp_path / "checkpoint"))
        publish = StoredTable.publish

        def publish_and_crash(table, manifest):
            publish(table, manifest)
            raise RuntimeError("killed by the test")

        def survives() -> bool:
            try:
                start(feed).awaitTermination()
            except StreamingQueryException as error:
                assert "killed by the test" in str(error)
                return False
            return True

        for number, rows in enumerate(batches, start=1):
            add_parquet_file(tmp_path / "feed", rows)
            if number != 2:
                assert survives()
                continue
            with monkeypatch.context() as patch:
                patch.setattr(StoredTable, "publish", publish_and_crash)
                assert not survives()
                # A job publishes to two tables at most, and each restart gets one further.
                assert survives() or survives()

    return run


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dirty_inputs(tmp_path_factory.mktemp("inputs"), seed=5)


def split_into_thirds(data_dir: str, table: str) -> list[list[dict]]:
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [rows[start::3] for start in range(3)]


def assert_equals_query(table: StoredTable, name: str, data_dir: str) -> None:
    assert_matches_sql(table.read(), all_queries()[name].sql, data_dir)


def test_month_health_counts_a_key_once_however_far_apart(
    spark, tmp_path, run_with_crashes
):
    table = health.month_health_table(spark, tmp_path / "table")
    batches = [
        [make_sale(key, "2020-01-01") for key in keys]
        for keys in ([None, 1], [1], [None, 1, 9])
    ]
    run_with_crashes(batches, lambda feed: health.track_month_health(feed, table))
    assert table.read().select("Row_Count", "Duplicate_SaleKeys").collect() == [(6, 2)]


def test_territory_bridge(spark, tmp_path, data_dir, run_with_crashes):
    table = loading.bridge_table(spark, tmp_path / "table")
    production = Inputs(spark, data_dir).table("prod_sale").filter("sale_key % 2 = 0")
    batches = split_into_thirds(data_dir, "prod_sale")
    run_with_crashes(
        batches, lambda feed: loading.extend_bridge(feed, production, table)
    )
    sql = """SELECT city_key AS CityKey, salesperson_key AS SalespersonKey,
                    customer_key AS CustomerKey, bool_and(sale_key % 2 != 0) AS Added
             FROM prod_sale GROUP BY ALL"""
    assert_matches_sql(table.read(), sql, data_dir)


def test_target_attainment(spark, tmp_path, data_dir, run_with_crashes):
    table = reports.target_cards_table(spark, tmp_path / "table")
    model = SalesModel.over_inputs(spark, data_dir)
    batches = split_into_thirds(data_dir, "prod_sale")
    run_with_crashes(
        batches, lambda feed: reports.track_target_attainment(feed, model, table)
    )
    assert_equals_query(table, "stream_target_attainment", data_dir)


def test_each_key_loads_once_and_open_months_stay_open(
    spark, tmp_path, run_with_crashes
):
    given = add_parquet_file(tmp_path / "given", [make_sale(1, "2020-01-01")])
    production = adopt(ProductionTable(spark, tmp_path / "production"), given)
    quarantine = quarantine_table(spark, tmp_path / "quarantine")
    batches = [
        [
            *[make_sale(2, "2020-02-01")] * 3,
            make_sale(3, "2020-02-01", city_key=None),
            make_sale(9, "2020-01-02"),
        ],
        [
            make_sale(3, "2020-02-02"),
            make_sale(2, "2020-03-01"),
            make_sale(1, "2020-02-03"),
            make_sale(8, None),
        ],
        [
            make_sale(4, "2020-02-04"),
            make_sale(4, "2020-02-05"),
            make_sale(None, "2020-02-06"),
        ],
    ]
    run_with_crashes(
        batches, lambda feed: loading.load_new_months(feed, production, quarantine)
    )
    assert collect_sorted_keys(production.read()) == [1, 2, 3, 4]
    assert Counter(
        (row.sale_key, row.reason) for row in quarantine.read().collect()
    ) == {
        (1, "KEY_TAKEN"): 1,
        (2, "KEY_TAKEN"): 3,
        (3, "NULL_DIMENSION_KEY"): 1,
        (4, "KEY_TAKEN"): 1,
        (8, "UNDATED"): 1,
        (None, "NULL_SALE_KEY"): 1,
    }


def test_late_rows_are_kept_with_their_repeats(either_plan, tmp_path, run_with_crashes):
    production = make_sales_df(
        either_plan, [make_sale(1, "2020-01-01"), make_sale(2, None)]
    )
    late = StoredTable(either_plan, tmp_path / "late", SALE_SCHEMA)
    batches = [
        [
            make_sale(1, "2020-01-01"),
            make_sale(2, "2020-01-02"),
            *[make_sale(3, "2020-01-03")] * 5,
        ],
        [
            make_sale(3, "2020-01-03"),
            make_sale(None, "2020-01-04"),
            make_sale(4, "2020-02-01"),
            make_sale(5, None),
        ],
    ]
    run_with_crashes(
        batches,
        lambda feed: loading.monitor_late_rows(feed, production, late),
        either_plan,
    )
    assert Counter(row.sale_key for row in late.read().collect()) == {3: 6, None: 1}


def test_a_stream_follows_what_is_published_to_stored_production(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, prod_sale=[make_sale(1, "2020-01-01"), make_sale(2, "2020-02-01")]
    )
    production = ProductionTable(spark, tmp_path / "production")
    adopt(production, Inputs(spark, data_dir).location("prod_sale"))
    model = SalesModel.over_inputs(spark, data_dir)

    def revenue_by_month(job: str) -> dict:
        feed = SaleFeed(
            spark, production.root.uri, str(tmp_path / job), files_per_batch=1
        )
        table = reports.territory_totals_table(spark, tmp_path / f"{job}-totals")
        reports.track_territory_totals(feed, model, table).awaitTermination()
        return {row.MonthStart.month: row.Revenue for row in table.read().collect()}

    def draft(row: dict, *replacing: str):
        return production.snapshot().draft(make_sales_df(spark, [row]), replacing)

    march = draft(make_sale(3, "2020-03-01"))
    assert revenue_by_month("first") == {1: 10, 2: 10}
    march.publish()
    assert revenue_by_month("first") == {1: 10, 2: 10, 3: 10}
    draft(make_sale(4, "2020-03-02")).publish()
    assert revenue_by_month("first") == {1: 10, 2: 10, 3: 20}

    draft(make_sale(2, "2020-02-01", revenue=7), "2020-02-01").publish()
    assert (
        revenue_by_month("first") == revenue_by_month("second") == {1: 10, 2: 7, 3: 20}
    )


def test_a_feed_without_the_declared_columns_is_rejected(spark, tmp_path):
    folder = add_parquet_file(
        tmp_path / "feed",
        [make_sale(1, "2020-01-01")],
        StructType(SALE_SCHEMA.fields[:-1]),
    )
    with pytest.raises(SchemaMismatch):
        SaleFeed(spark, folder, str(tmp_path / "checkpoint")).rows()


def test_totals_and_cards_follow_a_restatement_and_a_new_layout(spark, tmp_path):
    kept = make_sale(1, "2020-01-01")
    data_dir = write_inputs(
        tmp_path,
        prod_sale=[kept, make_sale(2, "2020-01-09", city_key=2, salesperson_key=2)],
        dim_city=[(1, "Ash", "", "North"), (2, "Elm", "", "South")],
        revenue_target=[(2, parse_date("2020-01-01"), to_money(5))],
    )
    production = ProductionTable(spark, tmp_path / "production")
    adopt(production, Inputs(spark, data_dir).location("prod_sale"))
    model = SalesModel.over_inputs(spark, data_dir)
    jobs = {
        reports.track_territory_totals: reports.territory_totals_table(
            spark, tmp_path / "totals"
        ),
        reports.track_target_attainment: reports.target_cards_table(
            spark, tmp_path / "cards"
        ),
    }

    def revenues() -> dict:
        for track, table in jobs.items():
            feed = SaleFeed(spark, production.root.uri, str(tmp_path / track.__name__))
            track(feed, model, table).awaitTermination()
        return {
            row[0]: row.Revenue
            for table in jobs.values()
            for row in table.read().collect()
        }

    assert revenues() == {"North": 10, "South": 10, 1: 10, 2: 10}
    restate_months(make_sales_df(spark, [kept]), production)
    assert revenues() == {"North": 10, 1: 10, 2: 0}
    lay_out(production)
    assert revenues() == {"North": 10, 1: 10, 2: 0}
    production.snapshot().draft(
        make_sales_df(spark, [make_sale(3, "2020-01-05")])
    ).publish()
    assert revenues() == {"North": 20, 1: 20, 2: 0}


def test_an_output_and_a_checkpoint_belong_together(spark, tmp_path):
    source = add_parquet_file(tmp_path / "feed", [make_sale(1, "2020-01-01")])

    def run(checkpoint: str, output: str) -> int:
        table = health.month_health_table(spark, tmp_path / output)
        feed = SaleFeed(spark, source, str(tmp_path / checkpoint))
        health.track_month_health(feed, table).awaitTermination()
        return table.read().first().Row_Count

    assert run("checkpoint", "output") == 1
    with pytest.raises(TillbookError, match="another checkpoint"):
        run("new checkpoint", "output")
    with pytest.raises(TillbookError, match="name a new checkpoint"):
        run("checkpoint", "new output")
    assert run("checkpoint", "output") == 1


def test_a_later_bridge_batch_does_not_read_the_stored_bridge(
    spark, tmp_path, monkeypatch
):
    bridge = loading.bridge_table(spark, tmp_path / "bridge")
    production = make_sales_df(
        spark, [make_sale(key, None, customer_key=key) for key in (1, 2)]
    )

    def arrive(*customers: int) -> None:
        source = add_parquet_file(
            tmp_path / "feed",
            [make_sale(0, None, customer_key=key) for key in customers],
        )
        feed = SaleFeed(spark, source, str(tmp_path / "checkpoint"))
        loading.extend_bridge(feed, production, bridge).awaitTermination()

    arrive(1, 3)
    with monkeypatch.context() as patch:
        patch.delattr(Snapshot, "read")
        arrive(2, 3, 4)
    found = sorted(bridge.read().select("CustomerKey", "Added").collect())
    assert found == [(1, False), (2, False), (3, True), (4, True)]


def test_a_running_stream_stops_at_a_file_without_the_declared_columns(spark, tmp_path):
    source = add_parquet_file(tmp_path / "feed", [make_sale(1, "2020-01-01")])
    table = health.month_health_table(spark, tmp_path / "table")
    feed = SaleFeed(
        spark, source, str(tmp_path / "checkpoint"), interval="200 milliseconds"
    )
    query = health.track_month_health(feed, table)
    try:
        query.processAllAvailable()
        add_parquet_file(
            tmp_path / "arriving",
            [make_sale(2, "2020-01-01")],
            StructType(SALE_SCHEMA.fields[:-1]),
        )
        next((tmp_path / "arriving").iterdir()).rename(
            tmp_path / "feed" / "second.parquet"
        )
        with pytest.raises(StreamingQueryException, match="SchemaMismatch"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert table.read().first().Row_Count == 1
