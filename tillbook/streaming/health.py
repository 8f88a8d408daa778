"""Incrementally update monthly quality gate metrics as source rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.money import sum_money_or_null
from tillbook.operators.joins import filter_to_key_range
from tillbook.operators.keysets import BLOCK, bitmask_sql, key_block
from tillbook.operators.rows import union_by_name
from tillbook.plans.months import with_month
from tillbook.plans.quality.health import NULL_COUNTS, month_verdict, null_counts
from tillbook.sources.schemas import DIMENSION_KEYS, REVENUE, SALE_KEY
from tillbook.sources.scratch import Scratch
from tillbook.sources.stored import StoredTable
from tillbook.streaming.feed import BatchMarker, SaleFeed

_COUNT_COLUMNS = ("Row_Count", *NULL_COUNTS, "Duplicate_SaleKeys")


def month_health_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table that stores each month's quality metrics and verdict."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    ddl = f"MonthStart date, {counts_ddl}, Total_Revenue decimal(18,2), Verdict string"
    return StoredTable(spark, location, StructType.fromDDL(ddl))


def _build_batch_key_bitmaps(batch_df: DataFrame, key_log_df: DataFrame) -> DataFrame:
    """Build bitmaps of the batch's keys (`Seen`) and new duplicates (`Doubled`) by month and block."""
    key_counts_df = (
        batch_df.groupBy("MonthStart", SALE_KEY)
        .count()
        .select("*", key_block(SALE_KEY))
    )
    mask = bitmask_sql(SALE_KEY)
    current_df = key_counts_df.selectExpr(
        "*", f"{mask} AS Once", f"if(count > 1, {mask}, 0) AS Twice"
    )
    previous_df = filter_to_key_range(
        key_log_df, batch_df.select(key_block(SALE_KEY)), BLOCK
    )
    new_duplicates_sql = "(Twice | (Once & Seen)) & ~Doubled"
    bitmap_columns = ("Once", "Twice", "Seen", "Doubled")
    return (
        union_by_name([current_df, previous_df])
        .groupBy("MonthStart", BLOCK)
        .agg(
            *(
                F.expr(f"coalesce(bit_or({name}), 0) AS {name}")
                for name in bitmap_columns
            )
        )
        .filter("Once != 0")
        .selectExpr(
            "MonthStart", BLOCK, "Once AS Seen", f"{new_duplicates_sql} AS Doubled"
        )
    )


def _merge_batch_metrics(
    metrics_df: DataFrame, batch_df: DataFrame, bitmaps_df: DataFrame
) -> DataFrame:
    batch_metrics_df = batch_df.groupBy("MonthStart").agg(
        F.count("*").alias("Row_Count"),
        *null_counts(),
        sum_money_or_null(REVENUE).alias("Total_Revenue"),
    )
    duplicate_counts_df = bitmaps_df.selectExpr(
        "MonthStart", "bit_count(Doubled) AS Duplicate_SaleKeys"
    )
    return (
        union_by_name([metrics_df, batch_metrics_df, duplicate_counts_df])
        .groupBy("MonthStart")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
            sum_money_or_null("Total_Revenue").alias("Total_Revenue"),
        )
        .select("*", month_verdict())
    )


def track_month_health(feed: SaleFeed, health_table: StoredTable) -> StreamingQuery:
    """Merge each micro-batch into the stored monthly metrics.

    A duplicate may arrive years after the original, so seen keys are logged as bitmaps in the
    checkpoint directory. Each batch reads only the bitmaps within its own key range.
    """
    ddl = f"MonthStart date, {BLOCK} bigint, Seen bigint, Doubled bigint"
    key_log = StoredTable(
        feed.spark, f"{feed.checkpoint}/keys", StructType.fromDDL(ddl)
    )

    def update_metrics(batch_df: DataFrame, marker: BatchMarker) -> None:
        health_snapshot = health_table.snapshot()
        log_snapshot = key_log.snapshot()
        if log_snapshot.has_batch(marker):
            return
        with Scratch(feed.spark) as scratch:
            bitmaps_df = scratch.spill(
                _build_batch_key_bitmaps(batch_df, log_snapshot.read())
            )
            # Commit the metrics first so they always come from a key log that excludes this batch.
            if not health_snapshot.has_batch(marker):
                metrics_df = _merge_batch_metrics(
                    health_snapshot.read(), batch_df, bitmaps_df
                )
                health_snapshot.draft(
                    metrics_df, health_snapshot.partitions, marker
                ).publish()
            log_snapshot.append(bitmaps_df, marker)

    stream_df = with_month(feed.rows()).select(
        "MonthStart", SALE_KEY, *DIMENSION_KEYS, REVENUE
    )
    return feed.start(stream_df, health_table, update_metrics)
