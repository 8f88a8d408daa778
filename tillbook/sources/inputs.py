"""Read input tables with their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import TillbookError
from tillbook.sources.footers import require_file_columns
from tillbook.sources.schemas import SALE_SCHEMA, SCHEMAS, TIERS
from tillbook.sources.stored import DEFAULT_PARTITION, Snapshot, StoredTable

# Selects the invoice months to read. Takes the first day of the month, or None for undated rows.
MonthPredicate = Callable[[date | None], bool]


def read_stored_schema(spark: SparkSession, location: str) -> StructType:
    """Return the actual schema of a stored table or Parquet dataset."""
    table = StoredTable(spark, location)
    return (
        table.snapshot().schema
        if table.exists()
        else spark.read.parquet(location).schema
    )


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a stored table or a Parquet dataset, matching the declared columns by name.

    Raises `SchemaMismatch` if any file lacks a column, which Spark would silently fill with nulls.
    """
    table = StoredTable(spark, location, schema)
    if table.exists():
        return table.read()
    require_file_columns(spark, schema, location)
    df = spark.read.schema(schema).parquet(location)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_needed_months(snapshot: Snapshot, month_filter: MonthPredicate) -> DataFrame:
    """Read a fact table snapshot, pruning partitions that do not match `month_filter`."""
    if snapshot.manifest.partition_by is None:
        return snapshot.read()
    months = {
        part: None if part == DEFAULT_PARTITION else date.fromisoformat(part)
        for part in snapshot.partitions
    }
    return snapshot.read(part for part, month in months.items() if month_filter(month))


def read_tier(
    spark: SparkSession, location: str, month_filter: MonthPredicate | None = None
) -> DataFrame:
    """Read any tier's sales fact table, pruning partitions by `month_filter` where possible."""
    table = StoredTable(spark, location, SALE_SCHEMA)
    if month_filter and table.exists():
        return read_needed_months(table.snapshot(), month_filter)
    return read_table(spark, location, SALE_SCHEMA)


def adopt(table: StoredTable, location: str) -> StoredTable:
    """Initialize a new table by registering a Parquet dataset in place or copying a stored table."""
    snapshot = table.snapshot()
    if snapshot.manifest.version:
        raise TillbookError(f"{table.root.uri} is in use and cannot adopt other data")
    if StoredTable(table.spark, location).exists():
        snapshot.draft(read_table(table.spark, location, snapshot.schema)).publish()
    else:
        require_file_columns(table.spark, snapshot.schema, location)
        snapshot.adopt(location)
    return table


@dataclass(frozen=True)
class Inputs:
    """A folder of input tables, each a file, folder or stored table named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location(name), SCHEMAS[name])

    def tiers(self) -> dict[str, DataFrame]:
        """Return the source, staging and production fact tables, keyed by tier name."""
        return {tier: self.table(name) for tier, name in TIERS.items()}
