"""Streaming report tables, updated incrementally as sales reach production.

Each is a stateful aggregation in update mode: a micro-batch emits the new totals for the affected
groups, which are upserted into the table. If rows in a stored production table are restated,
merged or reorganized, the next run restarts from scratch and atomically overwrites the report table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.status import attainment_status
from tillbook.operators.joins import upsert
from tillbook.plans.model.measures import (
    METRICS,
    measure_aggregates,
    build_sale_lines,
    totals,
)
from tillbook.plans.model.star import SalesModel
from tillbook.plans.model.views import standardize_sales
from tillbook.sources.scratch import Scratch
from tillbook.sources.stored import StoredTable
from tillbook.streaming.feed import BatchMarker, SaleFeed, is_initial_batch

_CARD_KEYS = ("SalespersonKey", "Year")


def _lines(feed: SaleFeed) -> DataFrame:
    return build_sale_lines(standardize_sales(feed.rows(can_restart=True)))


def _upsert(
    table: StoredTable,
    updates: DataFrame,
    keys: Sequence[str],
    marker: BatchMarker,
    initial: DataFrame,
) -> None:
    """Upsert a micro-batch into the table, using `initial` as the base for the first batch."""
    # Materialize every batch exactly once, even on replay, because doing so commits its state.
    with Scratch(table.spark) as scratch:
        rows = scratch.spill(updates)
        snapshot = table.snapshot()
        if snapshot.has_batch(marker):
            return
        if is_initial_batch(marker):
            snapshot.draft(
                upsert(initial, rows, keys), snapshot.partitions, marker
            ).publish()
        else:
            snapshot.draft_upsert(rows, keys, marker).publish()


def territory_totals_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table of monthly totals per territory."""
    schema_ddl = (
        "Territory string, MonthStart date, Transactions bigint, Revenue decimal(18,2),"
        " Profit decimal(18,2), MarginPct decimal(18,2)"
    )
    return StoredTable(spark, location, StructType.fromDDL(schema_ddl))


def track_territory_totals(
    feed: SaleFeed, model: SalesModel, table: StoredTable
) -> StreamingQuery:
    """Stream monthly revenue, profit and margin per territory, using `model`'s city dimension."""
    keys = ("Territory", "MonthStart")
    cities = model.table("dim_city").select("CityKey", "Territory")
    lines = _lines(feed).join(cities, "CityKey", "left")
    monthly_totals = totals(lines, keys, "Transactions", *METRICS, "MarginPct")

    def upsert_batch(batch: DataFrame, marker: BatchMarker) -> None:
        _upsert(table, batch, keys, marker, initial=table.snapshot().read(()))

    return feed.start(monthly_totals, table, upsert_batch, "update")


def target_cards_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the yearly salesperson scorecard table; batches rewrite only affected partitions."""
    schema_ddl = (
        "SalespersonKey bigint, Year int, Revenue decimal(18,2), LastInvoiceDate date,"
        " Target decimal(18,2), Status string"
    )
    return StoredTable(
        spark, location, StructType.fromDDL(schema_ddl), partition_by="Year"
    )


def track_target_attainment(
    feed: SaleFeed, model: SalesModel, table: StoredTable
) -> StreamingQuery:
    """Stream each salesperson's yearly revenue and compare it with the targets in `model`.

    The table is seeded with a scorecard for every target, so salespeople with no sales appear too.
    """
    keys_not_null = "SalespersonKey IS NOT NULL AND Year IS NOT NULL"
    targets = totals(model.target_lines().filter(keys_not_null), _CARD_KEYS, "Target")
    initial_cards = targets.selectExpr(
        "*",
        "cast(0 AS decimal(18,2)) AS Revenue",
        "cast(NULL AS date) AS LastInvoiceDate",
    ).withColumn("Status", attainment_status())
    if not table.exists():
        table.overwrite(initial_cards)

    def upsert_batch(batch: DataFrame, marker: BatchMarker) -> None:
        cards = batch.join(targets, list(_CARD_KEYS), "left").withColumn(
            "Status", attainment_status()
        )
        _upsert(table, cards, _CARD_KEYS, marker, initial=initial_cards)

    lines = _lines(feed).filter(keys_not_null)
    yearly_sales = lines.groupBy(*_CARD_KEYS).agg(
        *measure_aggregates("Revenue"), F.max("InvoiceDateKey").alias("LastInvoiceDate")
    )
    return feed.start(yearly_sales, table, upsert_batch, "update")
