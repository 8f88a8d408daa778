"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes, which distinguishes most of them. The
remaining ties share a long prefix and are sorted with blind tries, which skip that prefix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    uint64_windows,
    sizes_to_offsets,
    mark_run_starts,
    get_runs,
)

KEY_BYTES = 8


def multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, max_depth: int
) -> None:
    """Sort the suffixes in each group marked by `is_group_start` to `max_depth` bytes, in place.

    Each pass does a three-way partition of every active group, and only the part equal to the pivot
    advances to the next key. On return, `is_group_start` marks groups that are equal to that depth.
    """
    key_windows = uint64_windows(data)
    rng = np.random.default_rng(0)
    indices = np.arange(len(suffixes))
    depth = np.zeros(len(suffixes), np.int64)
    while len(indices):
        group_starts, sizes = get_runs(is_group_start[indices])
        is_active = (sizes > 1) & (depth[group_starts] < max_depth)
        active_mask = np.repeat(is_active, sizes)
        sizes = sizes[is_active]
        indices = indices[active_mask]
        depth = depth[active_mask]
        group_starts = sizes_to_offsets(sizes)[:-1]
        unsorted = suffixes[indices]
        keys = key_windows[unsorted + depth].astype(np.uint64)
        pivot = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        partition = (
            np.repeat(3 * group_starts, sizes) + (keys >= pivot) + (keys > pivot)
        )
        order = np.argsort(partition, kind="stable")
        suffixes[indices], is_group_start[indices] = unsorted[order], mark_run_starts(
            partition[order]
        )
        depth = (depth + KEY_BYTES * (keys == pivot))[order]


class BlindTries:
    """One binary Patricia trie per group of strings, built in a single batch.

    A node stores no text, only the index of the bit at which its two subtries differ. Node `i` is
    created for string `i`, and its children are `links[2 * i]` and `links[2 * i + 1]`. A link holds
    a node index or, for a leaf, the bitwise complement of a string index. The first string of a
    group needs no node, so its first link holds the group's root.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        is_group_start: np.ndarray,
        length: int,
    ):
        self.data, self.starts = data, starts
        self.strings = sliding_window_view(data, length)
        self.firsts, sizes = get_runs(is_group_start)
        self.bits = np.zeros(len(starts), np.int64)
        self.links = np.zeros(2 * len(starts), np.int64)
        self.links[2 * self.firsts] = ~self.firsts
        # Identical strings share a single leaf.
        self.leaf_of = np.arange(len(starts))
        pending = np.flatnonzero(~is_group_start)
        links = np.repeat(2 * self.firsts, sizes - 1)
        while len(pending):
            pending, links = self._insert(pending, self._descend(pending, links))

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[string_ids] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _descend(self, string_ids: np.ndarray, links: np.ndarray) -> np.ndarray:
        """Traverse to a leaf for each string, reading only the bits at which nodes branch."""
        active = np.flatnonzero(self.links[links] >= 0)
        while len(active):
            nodes = self.links[links[active]]
            links[active] = 2 * nodes + self._bit(string_ids[active], self.bits[nodes])
            active = active[self.links[links[active]] >= 0]
        return links

    def _insert(
        self, string_ids: np.ndarray, links: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each string with its leaf, and insert a node at the first differing bit.

        If several strings diverge from a leaf at the same bit, one is inserted and the rest are
        returned for another traversal. Because all strings advance in lockstep, new nodes are
        always deeper than the leaf's existing ancestors.
        """
        leaves = ~self.links[links]
        diff = self.strings[self.starts[string_ids]] ^ self.strings[self.starts[leaves]]
        byte_idx = (diff != 0).argmax(axis=1)
        diff_byte = diff[np.arange(len(string_ids)), byte_idx]
        self.leaf_of[string_ids] = np.where(diff_byte, string_ids, leaves)
        bits = 8 * byte_idx + 8 - np.frexp(diff_byte)[1]
        order = np.lexsort((bits, links))
        order = order[diff_byte[order] != 0]
        string_ids = string_ids[order]
        links = links[order]
        bits = bits[order]

        is_inserted = mark_run_starts(links, bits)
        nodes = string_ids[is_inserted]
        parent_links = links[is_inserted]
        is_topmost = mark_run_starts(links[is_inserted])
        self.bits[nodes] = bits[is_inserted]
        side = self._bit(nodes, bits[is_inserted])
        self.links[2 * nodes + side] = ~nodes
        self.links[2 * nodes + 1 - side] = np.where(
            np.roll(is_topmost, -1), self.links[parent_links], np.roll(nodes, -1)
        )
        self.links[parent_links[is_topmost]] = nodes[is_topmost]
        return string_ids[~is_inserted], links[~is_inserted]

    def ranks(self) -> np.ndarray:
        """Return each string's leaf rank, numbering leaves left to right in group order."""
        levels, links = [], 2 * self.firsts
        while len(links := links[self.links[links] >= 0]):
            left = 2 * self.links[links]
            levels.append((links, left))
            links = np.concatenate((left, left + 1))
        leaf_counts = np.ones(len(self.links), np.int64)
        for links, left in reversed(levels):
            leaf_counts[links] = leaf_counts[left] + leaf_counts[left + 1]
        first_rank = np.zeros(len(self.links), np.int64)
        first_rank[2 * self.firsts] = self.firsts
        for links, left in levels:
            first_rank[left] = first_rank[links]
            first_rank[left + 1] = first_rank[links] + leaf_counts[left]
        leaf_ranks = np.zeros(len(self.starts), np.int64)
        leaf_ranks[~self.links[self.links < 0]] = first_rank[self.links < 0]
        return leaf_ranks[self.leaf_of]


def deep_shallow_sort(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each run of equal `buckets`, sorted by the first `depth` bytes.

    Also returns a mask of suffixes that match the previous suffix on all of those bytes. Every
    suffix must be at least `depth` bytes long.
    """
    shallow_depth = min(shallow_depth, depth - 1) // KEY_BYTES * KEY_BYTES
    suffixes = starts.copy()
    is_group_start = mark_run_starts(buckets)
    multikey_quicksort(data, suffixes, is_group_start, shallow_depth)
    _, sizes = get_runs(is_group_start)
    if len(tied_idx := np.flatnonzero(np.repeat(sizes > 1, sizes))):
        ranks = BlindTries(
            data,
            suffixes[tied_idx] + shallow_depth,
            is_group_start[tied_idx],
            depth - shallow_depth,
        ).ranks()
        order = np.argsort(ranks, kind="stable")
        suffixes[tied_idx], is_group_start[tied_idx] = suffixes[
            tied_idx[order]
        ], mark_run_starts(ranks[order])
    return suffixes, ~is_group_start
