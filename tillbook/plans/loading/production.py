"""Storage layout and full loads for the production table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.errors import KeyViolation, TillbookError
from tillbook.functions.dates import month_start
from tillbook.operators.joins import lookup
from tillbook.operators.keysets import split_by_key_ranges
from tillbook.operators.layout import sort_by_z_order
from tillbook.operators.rows import repeat_rows, union_by_name
from tillbook.plans.months import filter_to_months
from tillbook.plans.quality import gate
from tillbook.plans.quality.health import HealthCheck, check_health
from tillbook.plans.quality.keys import find_duplicate_keys
from tillbook.session import run_concurrently
from tillbook.sources.footers import require_file_columns
from tillbook.sources.schemas import INVOICE_DATE, SALE_SCHEMA, SALE_COLUMNS, SALE_KEY
from tillbook.sources.scratch import Scratch
from tillbook.sources.stored import PARTITION, DEFAULT_PARTITION, Snapshot, StoredTable

# Parquet stores min/max statistics per page, so smaller pages improve data skipping.
ROWS_PER_PAGE = 4096


class ProductionTable(StoredTable):
    """The sales fact table, with a layout that emulates a clustered key and three indexes.

    The table is partitioned by invoice month and each file holds a range of sale keys, so lookups
    by date or key skip other files. Within a file, rows are Z-ordered by customer and salesperson,
    so lookups by either skip most pages.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, SALE_SCHEMA, partition_by=f"trunc({INVOICE_DATE}, 'month')"
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = sort_by_z_order(df, PARTITION, "customer_key", "salesperson_key")
        return sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)


def repartition_by_month(sales_df: DataFrame) -> DataFrame:
    """Range-partition sales by month and sale key so that each task writes a few large files.

    Including the sale key lets a large month span as many tasks as it needs. A single month in
    arrival order, as in staging, is already clustered and does not need this shuffle.
    """
    return sales_df.repartitionByRange(month_start(INVOICE_DATE), SALE_KEY)


def quarantine_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table of sales rejected from production, each with its `reason`."""
    return StoredTable(
        spark, location, StructType([*SALE_SCHEMA, StructField("reason", StringType())])
    )


def closed_months(snapshot: Snapshot) -> list[date]:
    """Return the months in production, oldest first, using only partition metadata."""
    return sorted(map(date.fromisoformat, snapshot.partitions - {DEFAULT_PARTITION}))


def read_months(snapshot: Snapshot, months: Collection[date]) -> DataFrame:
    """Read the production rows for the given months."""
    return filter_to_months(snapshot.read(map(str, months)), months)


def lay_out(production: ProductionTable, sales_df: DataFrame | None = None) -> None:
    """Overwrite production with `sales_df`, or compact the existing data if it is None.

    Null or duplicate sale keys raise `KeyViolation` before anything is written.
    """
    snapshot = production.snapshot()
    sales_df = snapshot.read() if sales_df is None else sales_df
    metrics = gate.compute_gate_metrics(sales_df).first()
    if metrics.NullSaleKeys or metrics.RepeatedRows:
        raise KeyViolation(f"the sales have {gate.format_gate_metrics(metrics)}")
    with snapshot.draft(
        repartition_by_month(sales_df), replacing=snapshot.partitions
    ) as draft:
        gate.reconcile_counts(0, metrics.Rows, draft.read().count())
        if written_paths := [
            (production.root / folder).uri for folder in draft.folders()
        ]:
            require_file_columns(production.spark, SALE_SCHEMA, *written_paths)


def add_rejection_reasons(source_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate source rows, adding a `Copies` count and a rejection `reason` (null if valid).

    Only rows with duplicate keys, or in the surrounding key ranges, are shuffled for comparison.
    """
    candidates_df, unique_df = split_by_key_ranges(
        source_df, SALE_KEY, scratch.spill(find_duplicate_keys(source_df, scratch))
    )
    deduped_df = scratch.spill(
        candidates_df.groupBy(*SALE_COLUMNS).agg(F.expr("count(*) AS Copies"))
    )
    conflict_keys_df = deduped_df.groupBy(SALE_KEY).count().filter("count > 1")
    conflicts_df = scratch.sized(
        conflict_keys_df.selectExpr(SALE_KEY, "'KEY_CONFLICT' AS Conflict")
    )
    flagged_df = lookup(
        deduped_df, conflicts_df, SALE_KEY, spread=F.struct(*SALE_COLUMNS)
    )
    combined_df = union_by_name([flagged_df, unique_df.selectExpr("*", "1L AS Copies")])
    return combined_df.withColumn(
        "reason", F.coalesce(gate.row_rejection_reason(), "Conflict")
    ).drop("Conflict")


def initial_load(
    source_df: DataFrame, production: ProductionTable, quarantine: StoredTable
) -> HealthCheck:
    """Load the full source into production and return its health check.

    Every source row is written to exactly one of production and quarantine. For exact duplicates,
    one copy is validated and the rest are quarantined as REPEAT. Conflicting rows with the same
    sale key are all quarantined, since there is no way to tell which is correct. An existing
    production table is never overwritten.
    """
    if production.exists():
        raise TillbookError(
            f"{production.root.uri} is in use; load its missing months instead"
        )
    production_snapshot = production.snapshot()
    quarantine_snapshot = quarantine.snapshot()
    with Scratch(production.spark) as scratch:
        classified_df = add_rejection_reasons(source_df, scratch)
        valid_df = repartition_by_month(classified_df.filter("reason IS NULL"))
        duplicates_df = classified_df.selectExpr(
            *SALE_COLUMNS, "'REPEAT' AS reason", "Copies - 1 AS Surplus"
        )
        rejected_df = union_by_name(
            [
                classified_df.filter("reason IS NOT NULL"),
                repeat_rows(duplicates_df, "Surplus"),
            ]
        )
        production_draft, quarantine_draft, source_count = run_concurrently(
            production.spark,
            lambda: production_snapshot.draft(valid_df, production_snapshot.partitions),
            lambda: quarantine_snapshot.draft(
                rejected_df, quarantine_snapshot.partitions
            ),
            source_df.count,
        )
    with production_draft as loaded, quarantine_draft as quarantined:
        gate.reconcile_counts(
            0, source_count, union_by_name([loaded.read(), quarantined.read()]).count()
        )
    return check_health(production.spark, production.root.uri, "prod")
