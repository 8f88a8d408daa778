"""Find and remove repeated passages in a corpus using a pluggable matcher.

Winnowing selects the seed with the smallest hash in each text window as its anchor. Identical
windows have the same anchor, and adjacent windows usually share one, so the corpus splits into
segments: runs of windows with one anchor. The job has four steps, none with a row per window:

1. Count anchors in each block of texts, and find those that occur more than once in the corpus.
2. Deduplicate the segments of those anchors within each block, and shuffle them to their buckets.
3. Run the matcher on the segments in each bucket to find repeated spans.
4. Merge each block's matches into maximal spans, and remove them.

A hot anchor, such as one in a common licence, is not used as a bucket key. Its windows are
bucketed individually by their own hash, so that no bucket grows with the number of documents.
"""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    get_byte_buffer,
    combine,
    make_list_array,
    mix,
    sizes_to_offsets,
    chunk_ranges,
    mark_run_starts,
    get_runs,
    sliding_reduce,
    expand_indices,
)
from tillbook.llm.blocks import (
    BLOCK_BYTES,
    Block,
    assign_blocks,
    pack_by_key,
    read_block,
    repeat_per_element,
    flatten_list_columns,
)

HOT_ANCHOR_THRESHOLD = 10_000
WINDOWS_PER_PASS = 1 << 15
BYTES_PER_MATCH = 1 << 19
SEGMENTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "lead": pa.int64(),
        "symbols": pa.binary(),
        "positions": pa.list_(pa.int64()),
    }
)
ANCHOR_COUNTS_DDL = "shard long, anchors array<long>, counts array<int>, sender long"
SEGMENTS_DDL = """shard long, bucket long, block long, doc_id long, lead long, symbols binary,
    positions array<long>"""
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class SymbolSequence(NamedTuple):
    """Texts concatenated into one array of symbols to compare: bytes or word hashes."""

    symbols: np.ndarray
    bounds: np.ndarray
    # Byte offset of each symbol, followed by the end offset; None if the symbols are bytes.
    byte_offsets: np.ndarray | None


class BucketedSegments(NamedTuple):
    """Complete buckets of segments, sorted by bucket. Positions index into `symbols`."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray
    doc_ids: np.ndarray


class RepeatMatcher(Protocol):
    """Interface that defines what counts as a repeat and finds repeats within buckets."""

    # Minimum repeat length and seed length, in symbols.
    length: int
    seed: int
    symbol_type: type
    # If True, keep a passage in the document with the smallest id; otherwise remove all copies.
    keep_first: bool

    def read(self, texts: pa.Array) -> SymbolSequence: ...

    def match(self, segments: BucketedSegments) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of repeated spans in the segments. Spans may overlap."""


def _winnow(
    texts: SymbolSequence, matcher: RepeatMatcher
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each pass's offset, seed hashes and segments (start, window count, anchor position)."""
    length, bounds = matcher.length, texts.bounds
    breaks = np.union1d(bounds, np.maximum(bounds[:-1], bounds[1:] - length + 1))
    for offset in range(0, len(texts.symbols) - length + 1, WINDOWS_PER_PASS):
        symbols = texts.symbols[offset : offset + WINDOWS_PER_PASS + length - 1]
        seeds = sliding_reduce(symbols.astype(np.uint64), matcher.seed, combine)
        sort_keys = (seeds >> np.uint64(32) << np.uint64(32)) | np.arange(
            len(seeds), dtype=np.uint64
        )
        minimizers = sliding_reduce(sort_keys, length - matcher.seed + 1, np.minimum)
        is_segment_start = mark_run_starts(minimizers)
        lo, hi = np.searchsorted(breaks, (offset, offset + len(is_segment_start)))
        is_segment_start[breaks[lo:hi] - offset] = True
        starts, window_counts = get_runs(is_segment_start)
        text_ends = bounds[np.searchsorted(bounds, offset + starts, "right")]
        segments = np.stack(
            (starts, window_counts, minimizers[starts].astype(np.uint32))
        )
        yield offset, seeds, segments[:, offset + starts + length <= text_ends]


def _hash_windows(
    seeds: np.ndarray, starts: np.ndarray, matcher: RepeatMatcher
) -> np.ndarray:
    last_offset = matcher.length - matcher.seed
    hashes = seeds[starts + last_offset]
    for offset in range(0, last_offset, matcher.seed):
        hashes = combine(hashes, seeds[starts + offset])
    return mix(hashes)


def _count_anchors(
    texts: SymbolSequence, matcher: RepeatMatcher
) -> tuple[np.ndarray, np.ndarray]:
    anchors = [
        mix(seeds[pos]).view(np.int64)
        for _, seeds, (_, _, pos) in _winnow(texts, matcher)
    ]
    return np.unique(
        np.concatenate([np.zeros(0, np.int64), *anchors]), return_counts=True
    )


def _find_shared_anchors(anchor_counts: pa.Table, crowded_from: int) -> pa.Table:
    anchors, counts = flatten_list_columns(anchor_counts, "anchors", "counts")
    block_ids = repeat_per_element(anchor_counts, "sender", "anchors")
    _, inverse = np.unique(anchors, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    is_shared = totals > 1
    return pack_by_key(
        "receiver",
        block_ids[is_shared],
        anchors=anchors[is_shared],
        crowded=totals[is_shared] >= crowded_from,
    )


def _find_candidate_segments(
    texts: SymbolSequence, shared_anchors: pa.Table, matcher: RepeatMatcher
) -> np.ndarray:
    """Return the start, size, anchor offset, bucket and content hash of each candidate segment."""
    anchors, is_hot = flatten_list_columns(shared_anchors, "anchors", "crowded")
    order = np.argsort(anchors)
    anchors, is_hot = anchors[order], is_hot[order]
    candidates = []
    for offset, seeds, (starts, window_counts, anchor_pos) in _winnow(texts, matcher):
        hashes = mix(seeds[anchor_pos]).view(np.int64)
        slot = np.minimum(np.searchsorted(anchors, hashes), len(anchors) - 1)
        segment_idx, window_idx = expand_indices(
            (anchors[slot] == hashes) * np.where(is_hot[slot], window_counts, 1)
        )
        is_hot_window = is_hot[slot[segment_idx]]
        starts = starts[segment_idx] + window_idx
        window_counts = np.where(is_hot_window, 1, window_counts[segment_idx])
        first_hash = _hash_windows(seeds, starts, matcher)
        last_hash = _hash_windows(seeds, starts + window_counts - 1, matcher)
        columns = (
            offset + starts,
            window_counts + matcher.length - 1,
            anchor_pos[segment_idx] - starts,
            np.where(is_hot_window, first_hash.view(np.int64), hashes[segment_idx]),
            combine(first_hash, last_hash + window_counts.astype(np.uint64)).view(
                np.int64
            ),
        )
        candidates.append(np.stack(columns))
    return np.concatenate(candidates, axis=1)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans without crossing any boundary in `bounds`."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_run_start = mark_run_starts(np.searchsorted(bounds, starts, "right"))
    is_run_start[1:] |= starts[1:] > ends[:-1]
    run_starts, run_lengths = get_runs(is_run_start)
    return starts[run_starts], ends[run_starts + run_lengths - 1]


def _emit_segments(
    block_id: int,
    block: Block,
    shared_anchors: pa.Table,
    matcher: RepeatMatcher,
    num_shards: int,
):
    """Return one row per distinct segment, with the positions of copies not yet marked as repeats.

    One extra row, with null symbols, holds the boundaries of spans that repeat within the block.
    """
    texts = matcher.read(block.texts)
    segments = _find_candidate_segments(texts, shared_anchors, matcher)
    doc_ids = block.first_ids[np.searchsorted(texts.bounds, segments[0], "right") - 1]
    order = np.lexsort((doc_ids, segments[4], segments[3]))
    (starts, sizes, anchor_offsets, buckets, content_hashes), doc_ids = (
        segments[:, order],
        doc_ids[order],
    )
    run_starts, copy_counts = get_runs(mark_run_starts(buckets, content_hashes))
    if matcher.keep_first:
        is_repeat = doc_ids > np.repeat(doc_ids[run_starts], copy_counts)
    else:
        is_repeat = np.repeat(copy_counts > 1, copy_counts)
    ends = starts + sizes
    span_bounds = np.stack(
        merge_spans(starts[is_repeat], ends[is_repeat], texts.bounds)
    ).T.ravel()
    local_repeats = {"shard": block_id, "block": block_id, "positions": span_bounds}
    distinct = {
        "shard": buckets[run_starts] % num_shards,
        "bucket": buckets[run_starts],
        "block": np.full(len(run_starts), block_id),
        "doc_id": doc_ids[run_starts],
        "lead": anchor_offsets[run_starts],
        "symbols": [
            texts.symbols[a:b].tobytes()
            for a, b in zip(starts[run_starts], ends[run_starts])
        ],
        "positions": make_list_array(
            np.add.reduceat(~is_repeat, run_starts, dtype=int), starts[~is_repeat]
        ),
    }
    return pa.concat_tables(
        (
            pa.table(distinct, SEGMENTS_SCHEMA),
            pa.Table.from_pylist([local_repeats], SEGMENTS_SCHEMA),
        )
    )


def _match_buckets(batch: pa.RecordBatch, matcher: RepeatMatcher) -> np.ndarray:
    """Return the block, start and end of each repeated span in the unresolved segment copies."""
    data, offsets = get_byte_buffer(batch["symbols"])
    symbols = data.view(matcher.symbol_type)
    bounds = offsets // symbols.itemsize
    anchor_offsets, buckets, doc_ids = (
        batch[name].to_numpy() for name in ("lead", "bucket", "doc_id")
    )
    segments = BucketedSegments(
        symbols, bounds[:-1], bounds[1:], bounds[:-1] + anchor_offsets, buckets, doc_ids
    )
    starts, ends = merge_spans(*matcher.match(segments), bounds)
    segment_idx = np.searchsorted(bounds, starts, "right") - 1
    positions = batch["positions"].take(segment_idx)
    span_idx = pc.list_parent_indices(positions).to_numpy()
    shift = positions.flatten().to_numpy() - bounds[segment_idx[span_idx]]
    block_ids = batch["block"].to_numpy()[segment_idx[span_idx]]
    return np.stack((block_ids, starts[span_idx] + shift, ends[span_idx] + shift))


def _match_shard(segments: pa.Table, matcher: RepeatMatcher) -> pa.Table:
    local_repeats = segments.filter(pc.is_null(segments["symbols"]))
    (span_bounds,) = flatten_list_columns(local_repeats, "positions")
    block_ids = repeat_per_element(local_repeats, "block", "positions")
    matches = [np.stack((block_ids[::2], span_bounds[::2], span_bounds[1::2]))]
    for batch in segments.drop_null().sort_by("bucket").combine_chunks().to_batches():
        bucket_starts, _ = get_runs(mark_run_starts(batch["bucket"].to_numpy()))
        bucket_starts = np.append(bucket_starts, len(batch))
        offsets = sizes_to_offsets(pc.binary_length(batch["symbols"]).to_numpy())
        for start, end in chunk_ranges(
            np.diff(offsets[bucket_starts]), BYTES_PER_MATCH
        ):
            matches.append(
                _match_buckets(
                    batch[bucket_starts[start] : bucket_starts[end]], matcher
                )
            )
    block_ids, starts, ends = np.concatenate(matches, axis=1)
    return pack_by_key("receiver", block_ids, starts=starts, ends=ends)


def _remove_block_repeats(
    rows: pa.Table, matches: pa.Table, matcher: RepeatMatcher
) -> pa.Table:
    block = read_block(rows)
    texts = matcher.read(block.texts)
    data, offsets = get_byte_buffer(block.texts)
    merged = np.stack(
        merge_spans(*flatten_list_columns(matches, "starts", "ends"), texts.bounds),
        axis=1,
    )
    byte_spans = merged if texts.byte_offsets is None else texts.byte_offsets[merged]
    first_span_idx = np.searchsorted(merged[:, 0], texts.bounds)
    sizes = np.diff(texts.bounds)[block.text_of_row]
    if matcher.keep_first:
        duplicate_mask = block.ids > block.first_ids[block.text_of_row]
    else:
        duplicate_mask = block.copies[block.text_of_row] > 1

    def remove_spans(
        text_idx: int, size: int, is_duplicate: bool
    ) -> tuple[list, bytes]:
        if is_duplicate and size >= matcher.length:
            return [(0, size)], b""
        span_slice = slice(first_span_idx[text_idx], first_span_idx[text_idx + 1])
        bounds = [
            offsets[text_idx],
            *byte_spans[span_slice].ravel(),
            offsets[text_idx + 1],
        ]
        remaining_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            list(map(tuple, (merged[span_slice] - texts.bounds[text_idx]).tolist())),
            remaining_bytes,
        )

    spans, remaining_bytes = zip(
        *map(remove_spans, block.text_of_row, sizes, duplicate_mask)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": sizes,
            "spans": pa.array(spans, SPANS_TYPE),
            "kept": pa.array(remaining_bytes, pa.binary()),
        }
    )


def remove_repeats(
    docs: DataFrame,
    matcher: RepeatMatcher,
    block_bytes: int = BLOCK_BYTES,
    crowded_from: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove repeats; return each row's `doc_id`, `size` in symbols, `spans` and `kept` bytes."""
    if not 0 < matcher.seed <= matcher.length:
        raise ValueError(
            "a seed must be at least one symbol, and no longer than a repeat"
        )
    blocked_docs, num_shards = assign_blocks(docs, block_bytes)

    def count_anchors(block_key: tuple, rows: pa.Table) -> pa.Table:
        anchors, counts = _count_anchors(matcher.read(read_block(rows).texts), matcher)
        counts = np.minimum(counts, crowded_from).astype(np.int32)
        packed = pack_by_key(
            "shard", anchors % num_shards, anchors=anchors, counts=counts
        )
        return packed.append_column("sender", pa.repeat(block_key[0], len(packed)))

    def find_shared_anchors(anchor_counts: pa.Table) -> pa.Table:
        return _find_shared_anchors(anchor_counts, crowded_from)

    def emit_segments(
        block_key: tuple, rows: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        if not len(shared_anchors):
            return SEGMENTS_SCHEMA.empty_table()
        return _emit_segments(
            block_key[0].as_py(), read_block(rows), shared_anchors, matcher, num_shards
        )

    def match_shard(segments: pa.Table) -> pa.Table:
        return _match_shard(segments, matcher)

    def remove_block_repeats(rows: pa.Table, matches: pa.Table) -> pa.Table:
        return _remove_block_repeats(rows, matches, matcher)

    blocks = blocked_docs.groupBy("block")
    shared_anchors = (
        blocks.applyInArrow(count_anchors, ANCHOR_COUNTS_DDL)
        .groupBy("shard")
        .applyInArrow(
            find_shared_anchors,
            "receiver long, anchors array<long>, crowded array<boolean>",
        )
    )
    matches = (
        blocks.cogroup(shared_anchors.groupBy("receiver"))
        .applyInArrow(emit_segments, SEGMENTS_DDL)
        .groupBy("shard")
        .applyInArrow(
            match_shard, "receiver long, starts array<long>, ends array<long>"
        )
    )
    return blocks.cogroup(matches.groupBy("receiver")).applyInArrow(
        remove_block_repeats,
        "doc_id long, size long, spans array<struct<start: long, end: long>>, kept binary",
    )
