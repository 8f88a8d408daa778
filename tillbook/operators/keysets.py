"""Exact integer key sets stored as bitmaps, for comparing keys without shuffling every key.

Keys are grouped into blocks of 64 consecutive values, and each key sets one bit in its block's
64-bit word. Overlap and duplicate checks then become bitwise operations. Results are correct for
any keys; for sequential keys, partial aggregation also makes the shuffle up to 64 times smaller.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, lookup, null_safe_join
from tillbook.operators.rows import union_by_name

BLOCK = "Block"
BLOCK_BITS = 6
# Approximate limit on the key ranges that `split_by_key_ranges` broadcasts (a few megabytes).
MOST_RANGES = 250_000


def key_block(key: str) -> Column:
    """Return the key's `Block` index. Null keys map to the null block."""
    return F.expr(f"shiftright({key}, {BLOCK_BITS}) AS {BLOCK}")


def bitmask_sql(key: str) -> str:
    """Return SQL for a bitmask with only the key's bit set."""
    return f"shiftleft(1L, cast(coalesce({key}, 0) & {2**BLOCK_BITS - 1} AS int))"


def build_key_bitmaps(
    key: str, group_cols: Sequence[str] = (), **dfs: DataFrame
) -> DataFrame:
    """Build a bitmap column of each named DataFrame's non-null keys, per group and `Block`."""
    bitmask = F.expr(bitmask_sql(key))
    bitmasks_df = union_by_name(
        df.filter(F.isnotnull(key)).select(
            *group_cols, key_block(key), bitmask.alias(name)
        )
        for name, df in dfs.items()
    )
    bitmap_aggs = [F.expr(f"coalesce(bit_or({name}), 0) AS {name}") for name in dfs]
    return bitmasks_df.groupBy(*group_cols, BLOCK).agg(*bitmap_aggs)


def combine_bitmaps(words: DataFrame, bitwise_expr: str) -> DataFrame:
    """Combine `build_key_bitmaps` columns into `Word` using SQL such as `Sent & ~Held`."""
    return words.selectExpr(BLOCK, f"{bitwise_expr} AS Word").filter("Word != 0")


def flag_key_membership(
    rows: DataFrame,
    key: str,
    bitmap_df: DataFrame,
    flag_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Add `flag_col`, indicating whether each row's key is in a set from `combine_bitmaps`.

    Set `distinct` if keys are unique: a block then has at most 64 rows and needs no skew handling.
    """
    with_block_df = rows.select("*", key_block(key))
    if distinct:
        joined_df = with_block_df.join(bitmap_df, BLOCK, "left")
    else:
        # Duplicate rows differ only by input partition ID, which is stable across task retries.
        joined_df = lookup(
            with_block_df, bitmap_df, BLOCK, spread=F.spark_partition_id()
        )
    is_member = F.expr(f"coalesce(Word & {bitmask_sql(key)}, 0) != 0")
    return joined_df.withColumn(flag_col, is_member).drop(BLOCK, "Word")


def _get_coarsening_bits(ranges_df: DataFrame) -> int:
    """Return the fewest low bits to drop to leave at most about `MOST_RANGES` distinct ranges."""
    if fits_broadcast(ranges_df):
        return 0
    shifts = range(0, 64, 3)
    counts_df = ranges_df.agg(
        *(F.approx_count_distinct(F.shiftright("_range", n)) for n in shifts)
    )
    return next(
        (n for n, count in zip(shifts, counts_df.first()) if count <= MOST_RANGES), 63
    )


def split_by_key_ranges(
    rows: DataFrame, key: str, keys_df: DataFrame, dropped_bits: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches for `keys_df` and definite non-matches, without a shuffle.

    `keys_df` has one column: keys shifted right by `dropped_bits`. If there are too many to
    broadcast, they are coarsened into key ranges until they fit. This allows false positives but
    no false negatives, so use it only as a prefilter for an exact step. Because keys increase in
    arrival order, months without a matching key are pruned at any scale.
    """
    keys_df = keys_df.toDF("_range")
    shift = _get_coarsening_bits(keys_df)
    ranges_df = F.broadcast(
        keys_df.select(F.shiftright("_range", shift).alias("_range")).distinct()
    )
    with_range_df = rows.withColumn(
        "_range", F.shiftright(F.shiftright(key, dropped_bits), shift)
    )
    return (
        null_safe_join(with_range_df, ranges_df, ["_range"], "left_semi").drop(
            "_range"
        ),
        null_safe_join(with_range_df, ranges_df, ["_range"], "left_anti").drop(
            "_range"
        ),
    )
