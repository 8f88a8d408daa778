"""Remove long byte strings that occur more than once, using a partitioned suffix array.

Suffixes with the same long prefix have the same anchor, so the suffix array can be built per
bucket, and only for anchors that occur more than once. Within a bucket, suffixes with equal
prefixes are adjacent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import get_byte_buffer, expand_indices
from tillbook.llm.repeats import BucketedSegments, SymbolSequence, remove_repeats
from tillbook.llm.suffix_sort import deep_shallow_sort


@dataclass(frozen=True)
class SuffixArrayMatcher:
    """Matches `length`-byte strings, switching from quicksort to tries after `shallow` bytes."""

    length: int
    seed: int
    shallow: int
    symbol_type = np.uint8
    keep_first = False

    def read(self, texts: pa.Array) -> SymbolSequence:
        return SymbolSequence(*get_byte_buffer(texts), None)

    def match(self, segments: BucketedSegments) -> tuple[np.ndarray, np.ndarray]:
        segment_idx, offset = expand_indices(
            segments.ends - segments.starts - self.length + 1
        )
        starts = segments.starts[segment_idx] + offset
        buckets = segments.buckets[segment_idx]
        suffixes, matches_previous = deep_shallow_sort(
            segments.symbols, starts, buckets, self.length, self.shallow
        )
        repeat_starts = suffixes[matches_previous | np.roll(matches_previous, -1)]
        return repeat_starts, repeat_starts + self.length


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shallow_bytes: int = 16, **tuning: int
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that repeats within or across documents.

    Returns each row's `doc_id`, `n_bytes`, maximal removed `spans` of UTF-8 bytes (end-exclusive)
    and `kept` bytes. `kept` is binary because a span boundary may split a character. All copies
    are removed, so ids are not used as tie-breakers and may be null. Substrings are matched against
    the original input, may overlap, and never cross document boundaries. `tuning` is passed to
    `remove_repeats` and does not affect the result.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as ordinary
    copies, and each produces its own output row. Other columns are ignored, and empty input returns
    no rows.
    """
    matcher = SuffixArrayMatcher(min_bytes, (min_bytes + 1) // 2, shallow_bytes)
    return remove_repeats(docs, matcher, **tuning).withColumnRenamed("size", "n_bytes")
