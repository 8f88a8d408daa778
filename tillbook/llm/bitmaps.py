"""A bounded-size Bloom filter that prunes most unmatched rows before an exact join.

The top bits of a 64-bit hash select one word of the filter, and the hash sets three bits in it. The
false positive rate stays low up to about ten million hashes. Beyond that, results are still correct
but more rows reach the join.
"""

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2 ** WORD_BITS words, which bounds the broadcast size.
WORD_BITS = 20
PROBE_SHIFTS = (24, 30, 36)


def _word(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - WORD_BITS).alias("_word")


def _probe_mask(hash_col: Column) -> Column:
    positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in PROBE_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_bitmap_words(hashes_df: DataFrame) -> DataFrame:
    return hashes_df.groupBy(_word(hashes_df[0])).agg(
        F.bit_or(_probe_mask(hashes_df[0])).alias("_bits")
    )


def split_by_bloom_filter(
    rows: DataFrame, hash_col: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches without shuffling them.

    `hashes_df` is a single-column DataFrame of the hashes to match against.
    """
    probed_df = rows.select("*", _word(hash_col)).join(
        F.broadcast(_build_bitmap_words(hashes_df)), "_word", "left"
    )
    may_match = (
        F.col("_bits")
        .bitwiseAND(_probe_mask(hash_col))
        .eqNullSafe(_probe_mask(hash_col))
    )
    return tuple(
        probed_df.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )


def broadcast_bloom_filter(hashes_df: DataFrame) -> Broadcast:
    """Build and broadcast a `probe_bloom_filter` bitmap from a one-column DataFrame of hashes."""
    words = _build_bitmap_words(hashes_df).toArrow()
    bitmap = np.zeros(1 << WORD_BITS, np.int64)
    bitmap[words["_word"].to_numpy()] = words["_bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(bitmap)


def probe_bloom_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that may be in the filter."""
    words = bitmap[(hashes >> np.uint64(64 - WORD_BITS)).view(np.int64)].view(np.uint64)
    idx = np.flatnonzero(words)
    for shift in PROBE_SHIFTS:
        idx = idx[
            (words[idx] >> ((hashes[idx] >> np.uint64(shift)) & np.uint64(63))) & 1 == 1
        ]
    return idx
