"""Key integrity checks: duplicate or conflicting sale keys, and orphan dimension keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.joins import fits_broadcast
from tillbook.operators.keysets import (
    BLOCK,
    BLOCK_BITS,
    bitmask_sql,
    key_block,
    flag_key_membership,
    build_key_bitmaps,
    combine_bitmaps,
    split_by_key_ranges,
)
from tillbook.operators.rows import union_by_name
from tillbook.plans.months import with_month
from tillbook.sources.schemas import INVOICE_DATE, REVENUE, SALE_COLUMNS, SALE_KEY
from tillbook.sources.scratch import Scratch


def find_blocks_with_duplicates(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each `Block` of sale keys that has more rows than distinct keys."""
    has_duplicates = F.expr(
        f"count(*) > bit_count(bit_or({bitmask_sql(SALE_KEY)})) AS Crowded"
    )
    return (
        sales.groupBy(*by, key_block(SALE_KEY))
        .agg(has_duplicates)
        .filter("Crowded")
        .select(BLOCK)
    )


def find_duplicate_keys(
    sales: DataFrame, scratch: Scratch, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct sale keys that occur more than once, treating null as a key.

    In a large tier, individual keys are counted only in blocks with more rows than distinct
    keys. A healthy tier has no such blocks, so no individual keys are shuffled.
    """
    keys = sales.select(*by, SALE_KEY)
    if not fits_broadcast(keys):
        keys, _ = split_by_key_ranges(
            keys,
            SALE_KEY,
            scratch.spill(find_blocks_with_duplicates(keys, by)),
            BLOCK_BITS,
        )
    return keys.groupBy(*by, SALE_KEY).count().filter("count > 1").drop("count")


def find_key_violations(batch: DataFrame, production: DataFrame) -> DataFrame:
    """Return the batch's primary key violations: NULL_KEY, REPEATED or IN_PRODUCTION."""
    keys = batch.groupBy(SALE_KEY).agg(
        F.expr("count(*) AS BatchRows"),
        F.expr(f"min({INVOICE_DATE}) AS FirstInvoiceDate"),
        F.expr(f"max({INVOICE_DATE}) AS LastInvoiceDate"),
    )
    production_bitmaps = combine_bitmaps(
        build_key_bitmaps(SALE_KEY, Held=production), "Held"
    )
    violations = f"""array(if({SALE_KEY} IS NULL, 'NULL_KEY', if(BatchRows > 1, 'REPEATED', NULL)),
                           if(Taken, 'IN_PRODUCTION', NULL))"""
    return (
        flag_key_membership(keys, SALE_KEY, production_bitmaps, "Taken", distinct=True)
        .selectExpr(
            f"{SALE_KEY} AS SaleKey",
            f"explode({violations}) AS Violation",
            "BatchRows",
            "FirstInvoiceDate",
            "LastInvoiceDate",
        )
        .filter("Violation IS NOT NULL")
    )


def summarize_duplicate_keys(sales: DataFrame) -> DataFrame:
    """Count rows, distinct versions and months per duplicate key. One version indicates a replay.

    Duplicates are detected from the key column alone; full rows are shuffled only for those keys.
    """
    scratch = Scratch(sales.sparkSession)
    candidates, _ = split_by_key_ranges(
        sales, SALE_KEY, scratch.sized(find_duplicate_keys(sales, scratch))
    )
    versions = with_month(candidates.groupBy(*SALE_COLUMNS).count())
    return (
        versions.groupBy(F.col(SALE_KEY).alias("SaleKey"))
        .agg(
            F.expr("sum(count) AS Occurrences"),
            F.expr("count(*) AS Versions"),
            F.expr("count(DISTINCT MonthStart) AS Months"),
        )
        .filter("Occurrences > 1")
    )


def find_orphan_keys(
    sales: DataFrame, dimensions: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Return foreign keys with no matching dimension row, with the affected row count and revenue.

    `dimensions` maps each name to a foreign key in `sales` and a single-column DataFrame of keys.
    """
    map_entries = ", ".join(f"'{name}', {key}" for name, (key, _) in dimensions.items())
    referenced_keys = (
        sales.selectExpr(
            f"explode(map({map_entries})) AS (Dimension, MissingKey)", REVENUE
        )
        .filter("MissingKey IS NOT NULL")
        .groupBy("Dimension", "MissingKey")
        .agg(F.expr("count(*) AS SaleRows"), total(REVENUE).alias("Revenue"))
    )
    dimension_keys = union_by_name(
        keys.toDF("MissingKey").withColumn("Dimension", F.lit(name))
        for name, (_, keys) in dimensions.items()
    )
    return referenced_keys.join(
        dimension_keys, ["Dimension", "MissingKey"], "left_anti"
    )
