"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bitmaps import split_by_bloom_filter
from tillbook.operators.joins import estimate_size_bytes, fits_broadcast
from tillbook.operators.rows import union_by_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Typical size of a Parquet row group, which Spark cannot split across tasks.
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` without enforcing a schema.

    Processing text costs far more than shuffling it, so a table no larger than a row group, with
    fewer files than cores, is repartitioned across all cores. Other tables keep their partitioning.
    """
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) <= ROW_GROUP_BYTES
        and len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(extract_words(null_to_empty(text))).cast("long")


def total(values: Column) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, avoiding per-element evaluation in array lambdas."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a projected expression so downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def row_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("digest"),
    )


def join_annotations(docs_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join each document to the annotations whose `key` matches its `row_key`.

    Document columns are nested in a `row` struct to avoid name collisions. If the annotations are
    too large to broadcast, a Bloom filter lets documents that cannot match skip the shuffle.
    """
    keyed_df = docs_df.select(F.struct("*").alias("row"), row_key().alias("key"))
    if fits_broadcast(annotations_df):
        return keyed_df.join(F.broadcast(annotations_df), "key", "left")
    candidates_df, unmatched_df = split_by_bloom_filter(
        keyed_df, F.xxhash64("key"), annotations_df.select(F.xxhash64("key"))
    )
    return union_by_name(
        [candidates_df.join(annotations_df, "key", "left"), unmatched_df]
    )


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, overwriting fields with the same name.

    The struct is never referenced as a whole, so Spark can prune unused fields from upstream joins.
    """
    aliases = {name: f"_{uuid4().hex}" for name in columns}
    flattened_df = rows.select(
        "row.*", *(columns[name].alias(aliases[name]) for name in columns)
    )
    result_df = flattened_df.withColumns(
        {name: F.col(alias) for name, alias in aliases.items()}
    )
    return result_df.drop(*aliases.values())
