"""Append-only streaming loads for new months, late-arriving rows and the territory bridge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.dates import outside_months
from tillbook.operators.joins import null_safe_join, filter_to_key_range
from tillbook.operators.keysets import (
    BLOCK,
    BLOCK_BITS,
    flag_key_membership,
    build_key_bitmaps,
    combine_bitmaps,
    split_by_key_ranges,
)
from tillbook.operators.rows import latest_per_key, repeat_rows, union_by_name
from tillbook.plans.loading.production import (
    ProductionTable,
    closed_months,
    repartition_by_month,
)
from tillbook.plans.model.views import BRIDGE_KEYS, standard_columns, territory_bridge
from tillbook.plans.months import list_months, filter_to_months
from tillbook.plans.quality.gate import row_rejection_reason
from tillbook.plans.quality.keys import find_blocks_with_duplicates
from tillbook.sources.schemas import INVOICE_DATE, SALE_COLUMNS, SALE_KEY
from tillbook.sources.scratch import Scratch
from tillbook.sources.stored import StoredTable
from tillbook.streaming.feed import (
    BatchMarker,
    SaleFeed,
    folder_pattern,
    is_initial_batch,
)


def _build_comparison_bitmaps(batch_df: DataFrame, prod_df: DataFrame) -> DataFrame:
    """Build sale key bitmaps for the batch (`Sent`) and for production in its key range (`Held`)."""
    return build_key_bitmaps(
        SALE_KEY, Sent=batch_df, Held=filter_to_key_range(prod_df, batch_df, SALE_KEY)
    )


def _split_valid_and_rejected(
    batch_df: DataFrame, prod_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows to append to `prod_df` and rejected rows with a `reason` column.

    Only rows in key ranges that contain an existing or duplicate key are shuffled for comparison.
    """
    checked_df = scratch.spill(batch_df.withColumn("reason", row_rejection_reason()))
    valid_df = checked_df.filter("reason IS NULL").drop("reason")
    existing_keys_df = scratch.spill(
        combine_bitmaps(_build_comparison_bitmaps(valid_df, prod_df), "Sent & Held")
    )
    conflict_blocks_df = scratch.spill(
        existing_keys_df.select(BLOCK).union(find_blocks_with_duplicates(valid_df))
    )
    candidates_df, conflict_free_df = split_by_key_ranges(
        valid_df, SALE_KEY, conflict_blocks_df, BLOCK_BITS
    )
    new_df = (
        flag_key_membership(candidates_df, SALE_KEY, existing_keys_df, "Taken")
        .filter("NOT Taken")
        .drop("Taken")
    )
    deduped_df = scratch.spill(latest_per_key(new_df, SALE_KEY))
    signed_df = union_by_name(
        [candidates_df.selectExpr("*", "1 AS n"), deduped_df.selectExpr("*", "-1 AS n")]
    )
    duplicates_df = repeat_rows(
        signed_df.groupBy(*SALE_COLUMNS).agg(F.sum("n").alias("n")), "n"
    )
    rejected_dfs = checked_df.filter("reason IS NOT NULL"), duplicates_df.withColumn(
        "reason", F.lit("KEY_TAKEN")
    )
    return conflict_free_df.union(deduped_df), union_by_name(rejected_dfs)


def load_new_months(
    feed: SaleFeed, production: ProductionTable, quarantine: StoredTable
) -> StreamingQuery:
    """Append sales for months that were not in production on the first run, deduplicated by key.

    Rows in closed months are skipped. Any other row that is not loaded is quarantined with a
    reason: NULL_SALE_KEY, UNDATED, NULL_DIMENSION_KEY or KEY_TAKEN.
    """
    pinned_months = feed.pin(
        "closed_months", list(map(str, closed_months(production.snapshot())))
    )
    excluded_months = list(map(date.fromisoformat, pinned_months))

    def load_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        prod_snapshot = production.snapshot()
        quarantine_snapshot = quarantine.snapshot()
        if prod_snapshot.has_batch(marker):
            return
        with Scratch(feed.spark) as scratch:
            valid_df, rejected_df = _split_valid_and_rejected(
                batch_df, prod_snapshot.read(), scratch
            )
            # Commit the quarantine first so a replay validates against the same production data.
            if not quarantine_snapshot.has_batch(marker):
                quarantine_snapshot.append(rejected_df, marker)
            prod_snapshot.append(repartition_by_month(valid_df), marker)

    stream_df = feed.rows().filter(
        F.isnull(INVOICE_DATE) | outside_months(INVOICE_DATE, excluded_months)
    )
    return feed.start(stream_df, quarantine, load_batch)


def monitor_late_rows(
    feed: SaleFeed, prod_df: DataFrame, late_table: StoredTable
) -> StreamingQuery:
    """Append closed-month sales whose key is null or missing from production to `late_table`."""

    def append_late_rows(batch_df: DataFrame, marker: BatchMarker) -> None:
        snapshot = late_table.snapshot()
        if snapshot.has_batch(marker):
            return
        with Scratch(feed.spark) as scratch:
            new_keys_df = scratch.sized(
                combine_bitmaps(
                    _build_comparison_bitmaps(batch_df, prod_df), "Sent & ~Held"
                )
            )
            flagged_df = flag_key_membership(batch_df, SALE_KEY, new_keys_df, "Missed")
            snapshot.append(flagged_df.filter(f"Missed OR {SALE_KEY} IS NULL"), marker)

    return feed.start(
        filter_to_months(feed.rows(), list_months(prod_df)),
        late_table,
        append_late_rows,
    )


def bridge_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the territory bridge table. `Added` flags key combinations added by the stream."""
    ddl = "CityKey bigint, SalespersonKey bigint, CustomerKey bigint, Added boolean"
    return StoredTable(spark, location, StructType.fromDDL(ddl))


def extend_bridge(
    feed: SaleFeed, prod_df: DataFrame, bridge: StoredTable
) -> StreamingQuery:
    """Seed the bridge from production, then append new (city, salesperson, customer) combinations.

    The first batch also streams the stored bridge to initialize the deduplication state. Later
    batches process only their own combinations and do not scan any table.
    """
    if not bridge.exists():
        bridge.overwrite(territory_bridge(prod_df).withColumn("Added", F.lit(False)))
    stream_df = feed.rows().selectExpr(*standard_columns(BRIDGE_KEYS))
    seed_pattern = folder_pattern(bridge, feed.pin("seed", bridge.snapshot().folders()))
    seed_df = feed.spark.readStream.schema(stream_df.schema).parquet(seed_pattern)

    def append_combinations(batch_df: DataFrame, marker: BatchMarker) -> None:
        # Evaluate every batch exactly once, even on replay, because evaluation commits its state.
        with Scratch(feed.spark) as scratch:
            new_df, snapshot = scratch.spill(batch_df), bridge.snapshot()
            if snapshot.has_batch(marker):
                return
            if is_initial_batch(marker):
                new_df = null_safe_join(
                    new_df, snapshot.read().drop("Added"), new_df.columns, "left_anti"
                )
            snapshot.append(new_df.withColumn("Added", F.lit(True)), marker)

    return feed.start(
        seed_df.union(stream_df).dropDuplicates(), bridge, append_combinations
    )
