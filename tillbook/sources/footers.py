"""Validate that every file in a Parquet dataset has the declared columns.

Spark infers a dataset's schema from one file and reads columns missing from other files as nulls.
Two distributed jobs detect such mismatches, and both read only the footers of valid files.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.errors import SchemaMismatch
from tillbook.operators.rows import union_by_name
from tillbook.sources.files import Location
from tillbook.sources.schemas import require_columns

# For each type, a sentinel value that sorts below any real data.
SENTINEL_VALUES = {
    LongType: "-9223372036854775807",
    IntegerType: "-2147483647",
    DecimalType: "-999999999999999",
    DoubleType: "-1e300",
    DateType: "1600-01-01",
    TimestampNTZType: "1600-01-01 00:00:00",
    StringType: "\x01",
}


@lru_cache(maxsize=256)
def _read_footer_schema(
    spark: SparkSession, file: str, stamp: tuple[int, int] | None
) -> StructType:
    return spark.read.parquet(file).schema


def _sentinel_sql(field: StructField) -> str:
    return f"CAST('{SENTINEL_VALUES.get(type(field.dataType), 0)}' AS {field.dataType.simpleString()})"


def _read_with_defaults(
    spark: SparkSession, fields: Sequence[StructField], *locations: str
) -> DataFrame:
    """Read the given fields, defaulting each to its sentinel value in files that lack it."""
    fields_with_defaults = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _sentinel_sql(field)},
        )
        for field in fields
    ]
    return spark.read.schema(StructType(fields_with_defaults)).parquet(*locations)


def _find_suspect_files(
    spark: SparkSession, schema: StructType, *locations: str
) -> Iterator[str]:
    """Find files that return a sentinel value. Parquet statistics let Spark skip the others' rows.

    Booleans have no sentinel, so a file is also flagged if a boolean column is entirely null.
    """
    file_col = F.col("_metadata.file_path").alias("_file")
    sentinel_fields = [
        field for field in schema if type(field.dataType) in SENTINEL_VALUES
    ]
    has_sentinel = " OR ".join(
        f"{field.name} = {_sentinel_sql(field)}" for field in sentinel_fields
    )
    suspect_dfs = [
        _read_with_defaults(spark, sentinel_fields, *locations)
        .filter(has_sentinel)
        .select(file_col)
    ]
    for field in (field for field in schema if field not in sentinel_fields):
        non_null_counts = (
            spark.read.schema(schema)
            .parquet(*locations)
            .groupBy(file_col)
            .agg(F.count(field.name))
        )
        suspect_dfs.append(
            non_null_counts.filter(non_null_counts[1] == 0).select("_file")
        )
    return (
        unquote(row[0])
        for row in union_by_name(suspect_dfs).distinct().toLocalIterator()
    )


def _require_columns_present(
    spark: SparkSession, schema: StructType, file: str
) -> None:
    """Raise if defaults change the file's first row, since a footer may list missing columns."""
    raw_row = spark.read.schema(schema).parquet(file).first()
    row_with_defaults = _read_with_defaults(spark, schema.fields, file).first()
    present_fields = [
        field
        for field in schema
        if (raw_row[field.name] is None) == (row_with_defaults[field.name] is None)
        or f"/{field.name}=" in file
    ]
    require_columns(StructType(present_fields), schema, file)


def require_file_columns(
    spark: SparkSession, schema: StructType, *locations: str
) -> None:
    """Raise `SchemaMismatch` if any file at the locations has a missing column or type mismatch.

    A column that is present but entirely null is valid.
    """
    if len(locations) == 1 and (location := Location(spark, locations[0])).is_file():
        return require_columns(
            _read_footer_schema(spark, location.uri, location.stamp()),
            schema,
            location.uri,
        )
    try:
        merged = spark.read.option("mergeSchema", True).parquet(*locations)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(
            f"{locations[0]}: its files differ in a column's type"
        ) from error
    require_columns(merged.schema, schema, locations[0])
    if len(merged._jdf.inputFiles()) > 1:
        for file in _find_suspect_files(spark, schema, *locations):
            _require_columns_present(spark, schema, file)
