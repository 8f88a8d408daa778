"""Remove passages that also appear in an earlier document, using seed-and-extend matching.

Documents are joined on winnowed anchors. Each is paired with the earliest document containing the
anchor, which avoids an all-pairs comparison. Matches are extended in both directions and kept if
they reach the minimum length. Overlapping matches are then merged into maximal repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    get_byte_buffer,
    combine,
    mark_run_starts,
    get_runs,
    tokenize_words,
)
from tillbook.llm.repeats import BucketedSegments, SymbolSequence, remove_repeats

NO_WORD = 0


@dataclass(frozen=True)
class SeedAndExtendMatcher:
    """Matches runs of at least `length` words by extending seeds of `seed` words."""

    length: int
    seed: int
    symbol_type = np.uint64
    keep_first = True

    def read(self, texts: pa.Array) -> SymbolSequence:
        words = tokenize_words(texts)
        return SymbolSequence(
            words.hashes,
            words.bounds,
            np.append(words.starts, get_byte_buffer(texts)[1][-1]),
        )

    def _flanks(self, segments: BucketedSegments) -> np.ndarray:
        """Return words around each seed by (side, segment, distance), always ending in NO_WORD."""
        distances = np.arange(self.length - self.seed + 1)
        anchors = segments.anchors[:, None]
        positions = np.stack((anchors - 1 - distances, anchors + self.seed + distances))
        in_bounds = (positions >= segments.starts[:, None]) & (
            positions < segments.ends[:, None]
        )
        return np.where(
            in_bounds, segments.symbols.take(positions, mode="clip"), np.uint64(NO_WORD)
        )

    def match(self, segments: BucketedSegments) -> tuple[np.ndarray, np.ndarray]:
        """Extend each segment against the earliest in its group, and regroup at the mismatch.

        A document can only extend a match further if it has the same word at the mismatch. Segments
        that stop at the same word therefore form a new group, with its own earliest segment.
        """
        flanks = self._flanks(segments)
        min_extension = self.length - self.seed
        doc_ids = segments.doc_ids
        segment_idx, group = np.arange(len(segments.starts)), segments.buckets.view(
            np.uint64
        )
        # Number of words to the left and right of the seed shared by all members of a group.
        shared_len = np.zeros((len(segment_idx), 2), np.int64)
        starts, ends = [], []
        while len(segment_idx):
            order = np.lexsort((doc_ids[segment_idx], group))
            is_group_start = mark_run_starts(group[order])
            reference_idx = np.repeat(
                segment_idx[order[is_group_start]], get_runs(is_group_start)[1] - 1
            )
            segment_idx, group, shared_len = (
                column[order[~is_group_start]]
                for column in (segment_idx, group, shared_len)
            )

            words = flanks[:, segment_idx]
            extension = (
                (words == flanks[:, reference_idx]) & (words != NO_WORD)
            ).argmin(axis=2)
            is_repeat = (extension.sum(axis=0) >= min_extension) & (
                doc_ids[segment_idx] > doc_ids[reference_idx]
            )
            starts.append((segments.anchors[segment_idx] - extension[0])[is_repeat])
            ends.append(
                (segments.anchors[segment_idx] + self.seed + extension[1])[is_repeat]
            )

            side = np.repeat((0, 1), len(segment_idx))
            extension = extension.ravel()
            segment_idx, group, shared_len = (
                np.concatenate((x, x)) for x in (segment_idx, group, shared_len)
            )
            mismatch_word = flanks[side, segment_idx, extension]
            shared_len[np.arange(len(segment_idx)), side] = extension + 1
            group = combine(
                combine(group, (2 * extension + side).astype(np.uint64)), mismatch_word
            )
            is_active = (mismatch_word != NO_WORD) & (
                shared_len.sum(axis=1) <= min_extension
            )
            segment_idx, group, shared_len = (
                segment_idx[is_active],
                group[is_active],
                shared_len[is_active],
            )
        return np.concatenate(starts), np.concatenate(ends)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6, **tuning: int
) -> DataFrame:
    """Remove runs of at least `min_words` words also found in a document with a smaller `doc_id`.

    Returns each row's `doc_id`, `n_words`, removed word `spans` (end-exclusive) and remaining
    `text`. Words are split on ASCII whitespace and compared by 64-bit hash. Passages are matched
    against the original input, and texts are never truncated. `tuning` is passed to
    `remove_repeats` and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other, and each produces its own output row.
    Other columns are ignored, and empty input returns no rows.
    """
    return remove_repeats(
        docs, SeedAndExtendMatcher(min_words, seed_words), **tuning
    ).selectExpr("doc_id", "size AS n_words", "spans", "string(kept) AS text")
