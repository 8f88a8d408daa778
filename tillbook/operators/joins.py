"""Join helpers that check size before broadcasting and salt hot keys to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SHARE = 100_000
# Salt only the most frequent keys to bound the size of the broadcast list. Any other key accounts
# for less than 1/10,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000
MAX_SALT_BUCKETS = 100_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which for a plain scan is its file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame, size_in_bytes: int | None = None) -> bool:
    """Return whether the size (Spark's estimate by default) is within the broadcast threshold."""
    if size_in_bytes is None:
        size_in_bytes = estimate_size_bytes(rows)
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return size_in_bytes <= sql_conf.autoBroadcastJoinThreshold()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all updates, plus the target rows whose keys have no update."""
    unchanged_df = null_safe_join(
        target_df, updates_df.select(*keys), keys, "left_anti"
    )
    return unchanged_df.unionByName(updates_df.selectExpr(*target_df.columns))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread: Column | str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join `rows` to the lookup `table` on `key`.

    A small table is broadcast to avoid a shuffle. A large one uses `salted_lookup`, which
    documents `spread` and `census`.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, "left")
    return salted_lookup(rows, table, key, spread, census)


def lookup_with_counts(
    rows: DataFrame, table: DataFrame, key: str, spread: Column | str
) -> DataFrame:
    """Join like `lookup`, reusing the per-key row counts in the table's `count` column."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, "left")
    return _salted_join(rows, table, key, spread, counts=table)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread: Column | str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join with a shuffle, salting hot keys (including null) to distribute them across tasks.

    The salt is a hash of `spread`, so it is deterministic across task retries. `spread` should
    vary between rows with the same key. Only the `table` rows for hot keys are replicated. Pass
    `census` to count keys from a DataFrame that has the same keys as `rows` but is cheaper to read.
    """
    counts = (rows if census is None else census).groupBy(key).count()
    return _salted_join(rows, table, key, spread, counts)


def _salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread: Column | str, counts: DataFrame
) -> DataFrame:
    hot_keys_df = F.broadcast(
        counts.filter(f"count > {ROWS_PER_SHARE}")
        .orderBy(F.desc("count"), key)
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            key, f"least(ceil(count / {ROWS_PER_SHARE}), {MAX_SALT_BUCKETS}) AS _shares"
        )
    )
    num_buckets = F.expr("coalesce(_shares, 1)")
    salted_df = null_safe_join(rows, hot_keys_df, [key], "left").withColumn(
        "_share", F.pmod(F.xxhash64(spread), num_buckets)
    )
    exploded_df = null_safe_join(table, hot_keys_df, [key], "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    joined_df = salted_df.drop("_shares").join(
        exploded_df.drop("_shares"), [key, "_share"], "left"
    )
    return joined_df.drop("_share")


def filter_to_key_range(target_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the batch's key range, keeping null keys if the batch has any.

    When keys increase in arrival order, Parquet statistics let the scan skip most of the table.
    """
    min_key, max_key, null_count = batch.selectExpr(
        f"min({key})", f"max({key})", f"count_if({key} IS NULL)"
    ).first()
    in_range = F.col(key).between(min_key, max_key)
    return target_df.filter(in_range | F.isnull(key) if null_count else in_range)
