"""Helpers to create, union, deduplicate and replicate rows."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Repeat counts up to this are exploded without a shuffle; larger ones are repartitioned in chunks.
SMALL_REPEAT_THRESHOLD = 16
COPIES_PER_CHUNK = 10_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows without starting Python workers on executors."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    payload = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(payload), f"array<{schema.simpleString()}>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the last row per key when sorted by `order_by`, with nulls first.

    The remaining columns break ties, so the result is independent of input order. Using an
    aggregate instead of a window means each task emits one row per key, even for hot keys.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    latest_row = F.expr(f"max(struct({', '.join([*order_by, *other_cols])}))").alias(
        "winner"
    )
    return (
        df.groupBy(key).agg(latest_row).select(key, "winner.*").selectExpr(*df.columns)
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times, distributing large counts across tasks."""
    chunks_df = df.filter(f"{count_col} > {SMALL_REPEAT_THRESHOLD}").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {chunk})) AS _done"
    )
    # Set the partition count explicitly, or Spark would coalesce these few rows into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = chunks_df.repartition(
        num_partitions, *chunks_df.columns
    ).withColumn(count_col, F.expr(f"least({chunk}, {count_col} - _done)"))
    return (
        union_by_name(
            [
                df.filter(f"{count_col} BETWEEN 1 AND {SMALL_REPEAT_THRESHOLD}"),
                repartitioned_df,
            ]
        )
        .selectExpr("*", f"explode(sequence(1L, {count_col})) AS _copy")
        .drop(count_col, "_done", "_copy")
    )
