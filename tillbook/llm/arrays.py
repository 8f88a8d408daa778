"""Executor-side helpers for NumPy views of Arrow strings, tokenization and word hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Flattened word hashes and offsets for a batch of texts."""

    hashes: np.ndarray
    # The words of text i are in the half-open range [bounds[i], bounds[i + 1]).
    bounds: np.ndarray
    # Byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of two consecutive sequences into one order-sensitive hash."""
    combined = left * MIX_1
    combined ^= combined >> np.uint64(29)
    combined += right
    combined *= MIX_2
    return combined


def sliding_reduce(values: np.ndarray, width: int, merge_fn) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) passes. Halves may overlap."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span < width:
        step = min(span, width - span)
        values = merge_fn(values[:-step], values[step:])
        span += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive item sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run marked by `is_run_start`."""
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into ranges that exceed `target_size` by at most their last item."""
    starts, counts = get_runs(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    )
    return zip(starts.tolist(), (starts + counts).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of text each."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(sizes, SLICE_BYTES):
            yield batch.slice(start, end - start)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, preserving sort order."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Flag word bytes in valid UTF-8, excluding whitespace and ASCII/Latin-1/general punctuation."""
    in_word = (
        (data >= 0x80)
        | ((data | 0x20) - np.uint8(0x61) < 26)
        | (data - np.uint8(0x30) < 10)
    )
    latin1 = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] <= 0x81]
    in_word[np.concatenate((latin1, latin1 + 1, punct, punct + 1, punct + 2))] = False
    return in_word


def tokenize_words(texts: pa.Array, is_word_byte=not_white_space) -> TokenizedTexts:
    """Find and hash words, defined as maximal runs of bytes accepted by `is_word_byte`."""
    data, offsets = get_byte_buffer(texts)
    in_word = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        _hash_ranges(data, starts, ends), np.searchsorted(starts, offsets), starts, ends
    )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing its 8-byte chunk hashes, keyed by distance from the end."""
    windows = uint64_windows(data)

    def hash_chunks(offsets: np.ndarray, left: np.ndarray) -> np.ndarray:
        left = left.astype(np.uint64)
        chunks = windows[offsets] >> (
            np.uint64(64) - np.uint64(8) * np.minimum(left, np.uint64(8))
        )
        return mix(combine(chunks, left * GOLDEN_GAMMA))

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    if len(long_words):
        tail_counts = (sizes[long_words] - 1) // 8
        word_idx, chunk_idx = expand_indices(tail_counts)
        offsets = starts[long_words][word_idx] + 8 * (chunk_idx + 1)
        tail_hashes = hash_chunks(offsets, ends[long_words][word_idx] - offsets)
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
    return hashes


def make_list_array(sizes: np.ndarray, values) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
