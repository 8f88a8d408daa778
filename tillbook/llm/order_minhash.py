"""Order MinHash sketches (Marçais et al., 2019) and banded alignment over word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    mix,
    mark_run_starts,
    get_runs,
    sliding_reduce,
    tokenize_words,
    expand_indices,
)

MIN_BAND_WIDTH = 16


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles unique by adding a hash of their occurrence index."""
    is_run_start = mark_run_starts(np.sort(shingles))
    if is_run_start.all():
        return shingles
    _, occurrence = expand_indices(get_runs(is_run_start)[1])
    labelled = shingles.copy()
    labelled[np.argsort(shingles, kind="stable")] += mix(occurrence.astype(np.uint64))
    return labelled


def banded_edit_distance(shorter: np.ndarray, longer: np.ndarray, margin: int) -> int:
    """Compute edit distance within a band extending `margin` diagonals beyond the corner diagonals.

    The result is exact if the true distance is at most the length difference plus twice `margin`.
    """
    width = len(longer) - len(shorter) + 2 * margin + 1
    padded = np.pad(longer, margin)
    # Each cell stores its cost minus its band offset, so insertions reduce to a running minimum.
    row = np.where(np.arange(width) < margin, len(shorter) + len(longer) + 1, -margin)
    for i, shingle in enumerate(shorter):
        costs = row + (padded[i : i + width] != shingle)
        np.minimum(costs[:-1], row[1:] + 2, out=costs[:-1])
        row = np.minimum.accumulate(costs)
    end_offset = width - margin - 1
    return int(row[end_offset]) + end_offset


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and candidate generation for near-duplicate detection.

    Edit similarity is 1 - (edit distance / longer length), computed over shingle sequences. A pair
    at 0.8 collides in a given band with a probability of about 0.2, so with 32 bands the false
    negative rate is about 1e-3; at 0.9 it is about 1e-8.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 4
    bands: int = 32

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the hashed shingles of each lowercased text.

        A text with fewer than `shingle_words` words is treated as a single shingle.
        """
        words = tokenize_words(pc.utf8_lower(texts))
        hashes = mix(sliding_reduce(words.hashes, self.shingle_words, combine))
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                yield hashes[start : end - self.shingle_words + 1]
            else:
                seeded_hashes = np.append(GOLDEN_GAMMA, words.hashes[start:end])
                yield mix(sliding_reduce(seeded_hashes, len(seeded_hashes), combine))

    def sketches(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Hash the `picks` lowest-ranked labelled shingles, in text order, per sequence and band."""
        bands = np.arange(self.bands)
        salts = mix((bands + 1).astype(np.uint64) * GOLDEN_GAMMA)
        multipliers = (salts.astype(np.uint32) | 1)[:, None]
        selected = np.zeros((self.picks, len(sequences), self.bands), np.uint64)
        for seq_idx, shingles in enumerate(sequences):
            labelled = label_occurrences(shingles)
            ranks = multipliers * labelled.astype(np.uint32)
            positions = np.empty((min(self.picks, len(labelled)), self.bands), np.int64)
            for min_positions in positions:
                ranks.argmin(axis=1, out=min_positions)
                ranks[bands, min_positions] = 0xFFFFFFFF
            positions.sort(axis=0)
            selected[: len(positions), seq_idx] = labelled[positions]
        hashes = np.tile(salts, (len(sequences), 1))
        for shingle_hashes in selected:
            hashes = combine(hashes, shingle_hashes)
        return hashes.view(np.int64)

    def similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check exactly whether two sequences meet the similarity threshold, using widening bands."""
        shorter, longer = sorted((first, second), key=len)
        max_edits = floor((1 - self.similarity) * len(longer) + 1e-9)
        remaining_edits = max_edits - (len(longer) - len(shorter))
        if np.count_nonzero(shorter != longer[: len(shorter)]) <= remaining_edits:
            return True
        labelled = label_occurrences(shorter), label_occurrences(longer)
        if len(longer) - len(np.intersect1d(*labelled, assume_unique=True)) > max_edits:
            return False
        margin = MIN_BAND_WIDTH
        while margin < remaining_edits // 2:
            if banded_edit_distance(shorter, longer, margin) <= max_edits:
                return True
            margin *= 16
        return banded_edit_distance(shorter, longer, remaining_edits // 2) <= max_edits
