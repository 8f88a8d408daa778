"""Detect benchmark contamination in training text using spaced-seed hashing.

A mask selects some words of a short span and ignores the rest, so its hash is unaffected by
substitutions at ignored positions. Benchmark and corpus hashes are joined, and each hit is verified
word by word along its implied alignment. The corpus is scanned once and never shuffled: a Bloom
filter of bounded size limits the scan output to the segments around candidate hits.

A phrase common to many items would pair all of them with every document that contains it. These
hot seeds are excluded from the join. Around them, both sides use exact masks, which are selective
enough that every hit is a true overlap.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import iadd
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    TokenizedTexts,
    letters_and_digits,
    make_list_array,
    mix,
    mark_run_starts,
    get_runs,
    slice_batches,
    tokenize_words,
    expand_indices,
)
from tillbook.llm.bitmaps import broadcast_bloom_filter, probe_bloom_filter
from tillbook.llm.columns import (
    let,
    null_to_empty,
    row_key,
    unpack_row,
    join_annotations,
)
from tillbook.operators.joins import lookup, lookup_with_counts
from tillbook.sources.scratch import Scratch

log = logging.getLogger(__name__)

SEGMENTS_DDL = """key struct<doc_id: long, digest: long>, start long, words array<long>,
    seeds array<struct<seed: long, at: long>>"""
# A seed that occurs more than this many times in the benchmark is a hot seed.
MOST_PLACES = 32


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed settings. An overlap is `window` aligned words with up to `max_substitutions` edits."""

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    max_substitutions: int = 2
    # Minimum item length to search. Items shorter than the window must match exactly and in full.
    min_item_words: int = 8

    def __post_init__(self):
        substitution_sets = combinations(range(self.window), self.max_substitutions)
        if not self._hit(self.min_item_words, ()) or not all(
            self._hit(self.window, substitutions) for substitutions in substitution_sets
        ):
            raise ValueError("these masks would miss some overlaps")

    def _hit(self, words: int, substitutions: tuple[int, ...]) -> bool:
        return any(
            all(
                mask[pos - start] == "0"
                for pos in substitutions
                if 0 <= pos - start < len(mask)
            )
            for mask in self.masks
            for start in range(words - len(mask) + 1)
        )

    def exact_masks(self) -> Iterator[str]:
        """Yield one mask per short-item length and per combination of substituted positions."""
        yield from ("1" * size for size in range(self.min_item_words, self.window))
        for substitutions in combinations(range(self.window), self.max_substitutions):
            yield "".join(
                "0" if pos in substitutions else "1" for pos in range(self.window)
            )


def _hash_seeds(words: np.ndarray, mask: str, starts: np.ndarray | slice) -> np.ndarray:
    """Hash the words selected by the mask at each start position."""
    factors = (
        mix(
            np.arange(len(mask), dtype=np.uint64)
            + np.uint64(crc32(mask.encode()) << 16)
        )
        | 1
    )
    mask_offsets = (offset for offset, bit in enumerate(mask) if bit == "1")
    return reduce(
        iadd, (words[offset:][starts] * factors[offset] for offset in mask_offsets)
    )


def _filter_valid_starts(
    words: TokenizedTexts, mask: str, starts: np.ndarray
) -> np.ndarray:
    """Return the start positions where the mask does not cross a text boundary."""
    text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
    return starts[starts + len(mask) <= text_ends]


def _find_seed_hits(
    words: TokenizedTexts,
    seeds: SpacedSeeds,
    seed_filter: Broadcast | None,
    crowded: Broadcast | None,
):
    """For each mask, yield the positions and hashes of the seeds that pass `seed_filter`.

    When indexing the benchmark itself, that Bloom filter is None and all seeds are returned.
    `crowded` is the Bloom filter of hot seeds, if any.
    """

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        return (
            np.arange(len(hashes))
            if seed_filter is None
            else probe_bloom_filter(seed_filter.value, hashes)
        )

    has_hot_seed = np.zeros(len(words.hashes), bool)
    for mask in seeds.masks:
        hashes = _hash_seeds(
            words.hashes, mask, slice(max(len(words.hashes) - len(mask) + 1, 0))
        )
        positions = _filter_valid_starts(words, mask, find_candidates(hashes))
        yield positions, hashes[positions]
        if crowded is not None:
            positions = _filter_valid_starts(
                words, mask, probe_bloom_filter(crowded.value, hashes)
            )
            has_hot_seed[
                (positions[:, None] - np.arange(seeds.window - len(mask) + 1)).clip(0)
            ] = True
    hot_window_starts = np.flatnonzero(has_hot_seed)
    for mask in seeds.exact_masks() if len(hot_window_starts) else ():
        positions = _filter_valid_starts(words, mask, hot_window_starts)
        if seed_filter is None and len(mask) < seeds.window:
            positions = np.intersect1d(
                positions, words.bounds[:-1][np.diff(words.bounds) == len(mask)]
            )
        hashes = _hash_seeds(words.hashes, mask, positions)
        candidates = find_candidates(hashes)
        yield positions[candidates], hashes[candidates]


def _extract_segments(
    batch: pa.RecordBatch,
    seeds: SpacedSeeds,
    seed_filter: Broadcast | None,
    crowded: Broadcast | None,
) -> pa.RecordBatch:
    """Extract the words within one window of any seed hit, as one row per contiguous segment."""
    words = tokenize_words(pc.utf8_lower(batch["text"]), letters_and_digits)
    positions, hashes = map(
        np.concatenate, zip(*_find_seed_hits(words, seeds, seed_filter, crowded))
    )
    sort_order = np.argsort(positions)
    positions = positions[sort_order]
    hashes = hashes[sort_order].view(np.int64)
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    run_starts, hit_counts = get_runs(
        mark_run_starts(text_indices)
        | (np.diff(positions, prepend=0) > 2 * seeds.window)
    )
    text_indices = text_indices[run_starts]
    start = np.maximum(positions[run_starts] - seeds.window, words.bounds[text_indices])
    end = np.minimum(
        positions[run_starts + hit_counts - 1] + seeds.window,
        words.bounds[text_indices + 1],
    )
    segment_indices, offsets = expand_indices(end - start)
    hits = pa.StructArray.from_arrays(
        [hashes, positions - np.repeat(start, hit_counts)], ["seed", "at"]
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(text_indices),
            "start": start - words.bounds[text_indices],
            "words": make_list_array(
                end - start,
                words.hashes[start[segment_indices] + offsets].view(np.int64),
            ),
            "seeds": make_list_array(hit_counts, hits),
        }
    )


def _scan_seed_segments(
    texts_df: DataFrame,
    seeds: SpacedSeeds,
    seed_filter: Broadcast | None = None,
    crowded: Broadcast | None = None,
) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield _extract_segments(batch, seeds, seed_filter, crowded)

    text = F.make_valid_utf8(null_to_empty("text"))
    return texts_df.select(row_key().alias("key"), text.alias("text")).mapInArrow(
        scan_batches, SEGMENTS_DDL
    )


def _warn_of_short_items(texts_df: DataFrame, seeds: SpacedSeeds) -> None:
    """Log how many items are too short to search, and how many can only match exactly."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = tokenize_words(pc.utf8_lower(batch["text"]), letters_and_digits)
            yield pa.record_batch({"words": np.diff(words.bounds)})

    word_counts_df = texts_df.select(
        F.make_valid_utf8(null_to_empty("text")).alias("text")
    ).mapInArrow(count_words, "words long")
    n_items, n_skipped, n_short = word_counts_df.selectExpr(
        "count(*)",
        f"count_if(words < {seeds.min_item_words})",
        f"count_if(words < {seeds.window})",
    ).first()
    message = "%d of %d benchmark items have fewer than %d words and are %s"
    if n_skipped:
        log.warning(message, n_skipped, n_items, seeds.min_item_words, "not searched")
    if n_short > n_skipped:
        log.warning(
            message,
            n_short - n_skipped,
            n_items,
            seeds.window,
            "found only if unchanged",
        )


def _build_benchmark_index(
    benchmark: DataFrame, seeds: SpacedSeeds, scratch: Scratch
) -> tuple[DataFrame, DataFrame, Broadcast | None]:
    """Return the item words, the seed occurrences to join, and a Bloom filter of any hot seeds.

    An occurrence's `context` hashes the window starting there, so it determines the seeds there.
    """
    texts_df = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
    _warn_of_short_items(texts_df, seeds)
    items_df = scratch.spill(_scan_seed_segments(texts_df, seeds))
    hot_seed_filter = None
    seed_counts_df = items_df.selectExpr("inline(seeds)").groupBy("seed").count()
    hot_seeds_df = scratch.spill(seed_counts_df.filter(F.col("count") > MOST_PLACES))
    if not hot_seeds_df.isEmpty():
        hot_seed_filter = broadcast_bloom_filter(hot_seeds_df.select("seed"))
        items_df = scratch.spill(
            _scan_seed_segments(texts_df, seeds, crowded=hot_seed_filter)
        )
    occurrences_df = items_df.selectExpr("key", "words", "inline(seeds)").selectExpr(
        "seed",
        f"xxhash64(slice(words, at + 1, {seeds.window})) AS context",
        "key AS item",
        "size(words) AS item_size",
        "at AS item_at",
    )
    joinable_df = (
        lookup_with_counts(occurrences_df, hot_seeds_df, "seed", "item")
        .filter("count IS NULL")
        .drop("count")
    )
    return (
        items_df.selectExpr("key AS item", "words AS item_words"),
        scratch.spill(joinable_df),
        hot_seed_filter,
    )


def _alignments(stretches: DataFrame, places: DataFrame) -> DataFrame:
    """Find each `shift` at which a document segment and a benchmark item share a seed.

    Joining through contexts pairs a document with an item once per window, however many masks hit.
    """
    hits_df = stretches.selectExpr("key", "start", "inline(seeds)")
    contexts_df = lookup(
        hits_df, places.select("seed", "context").distinct(), "seed", "key"
    )
    contexts_df = contexts_df.filter("context IS NOT NULL").drop("seed").distinct()
    return (
        lookup(contexts_df, places.drop("seed").distinct(), "context", "key")
        .selectExpr("key", "start", "item", "item_size", "int(at - item_at) AS shift")
        .distinct()
    )


def _verify_overlaps(seeds: SpacedSeeds) -> Column:
    """Return the `(start, end)` of every overlap in the aligned `words` and `item_words` arrays."""
    n_words = F.size("words")
    item_size = F.col("item_size")
    max_mismatches = F.when(
        item_size >= seeds.window, seeds.max_substitutions
    ).otherwise(0)
    min_length = F.greatest(
        F.least(item_size, F.lit(seeds.window)), F.lit(seeds.min_item_words)
    )
    mismatch_positions = F.transform(
        "words", lambda word, i: F.when(word != F.col("item_words")[i], i)
    )
    spans = let(
        F.concat(F.array(F.lit(-1)), F.array_compact(mismatch_positions)),
        lambda boundaries: F.transform(
            boundaries,
            lambda boundary, i: F.struct(
                (boundary + 1).alias("start"),
                F.coalesce(F.get(boundaries, i + max_mismatches + 1), n_words).alias(
                    "end"
                ),
            ),
        ),
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_length)


def find_overlaps(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment of a document (`key.doc_id`) with an overlapping `item_id`.

    `start` and `end` are word offsets. Words are runs of letters and digits, compared in lowercase.
    The masks are validated to hit every overlap, so there are no false negatives. See
    `flag_contaminated` for the limitations on items shorter than the window.
    """
    scratch = Scratch(docs_df.sparkSession)
    items_df, occurrences_df, hot_seed_filter = _build_benchmark_index(
        benchmark, seeds, scratch
    )
    seed_filter = broadcast_bloom_filter(occurrences_df.select("seed"))
    segments_df = scratch.spill(
        _scan_seed_segments(docs_df, seeds, seed_filter, hot_seed_filter)
    )
    alignments_df = scratch.spill(_alignments(segments_df, occurrences_df))
    aligned_df = alignments_df.join(segments_df, ["key", "start"]).selectExpr(
        "key",
        "item",
        "item_size",
        "greatest(-shift, 0) AS item_start",
        "start + greatest(shift, 0) AS start",
        "slice(words, greatest(shift, 0) + 1, item_size + least(shift, 0)) AS words",
    )
    return (
        lookup(aligned_df, items_df, "item", "key", census=alignments_df)
        .withColumn(
            "item_words", F.expr("slice(item_words, item_start + 1, size(words))")
        )
        .withColumn("overlap", F.explode(_verify_overlaps(seeds)))
        .groupBy("key", "item", "item_start", F.col("start").alias("offset"))
        .agg(F.min("overlap.start").alias("first"), F.max("overlap.end").alias("last"))
        .selectExpr(
            "key",
            "item.doc_id AS item_id",
            "offset + first AS start",
            "offset + last AS end",
        )
    )


def _with_overlaps(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    overlaps = F.sort_array(F.collect_set(F.struct("start", "end", "item_id")))
    overlaps_df = (
        find_overlaps(docs_df, benchmark, seeds)
        .groupBy("key")
        .agg(overlaps.alias("overlaps"))
    )
    return join_annotations(docs_df, Scratch(docs_df.sparkSession).spill(overlaps_df))


def flag_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add each row's `overlaps` with the `(item_id, text)` benchmark and a `contaminated` flag.

    Null or empty text on either side never matches, and neither does an empty benchmark. Text is
    never truncated. A passage shared by several items lists all of them. Duplicate rows are
    preserved, ids may be null, and the added columns overwrite input columns with the same name.
    Empty input returns no rows.

    Items shorter than `seeds.min_item_words` words (default 8) are skipped, even if quoted
    verbatim. Other items shorter than `seeds.window` (default 13) must match exactly and in full.
    A warning is logged with the number of items in each group.
    """
    return unpack_row(
        _with_overlaps(docs_df, benchmark, seeds),
        contaminated=F.isnotnull("overlaps"),
        overlaps=F.coalesce("overlaps", F.array()),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    return unpack_row(
        _with_overlaps(docs_df, benchmark, seeds).filter(F.isnull("overlaps"))
    )
