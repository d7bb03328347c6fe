"""A task-local partition of a frequency-vector trie, used to find words at edit distance 1.

A word's path encodes its letter count for each letter group as the digits of one integer. A single
edit increments at most one of these counts and decrements at most one. Counts are capped at
``MAX_COUNT``, which can only reduce the distance between two paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanetrace.llm.arrays import (
    chain,
    flatten_bytes,
    counts_to_offsets,
    segment_ids,
    run_bounds,
)
from lanetrace.llm.stretches import expand_ranges, expand_ranges_in_chunks, chunk_slices

COUNT_BITS = 3
DIGIT_MASK = (1 << COUNT_BITS) - 1
MAX_COUNT = DIGIT_MASK - 1

# The count delta still allowed after zero, one and two changes. Every pair is found from its
# smaller path, so the increment always comes first.
_NEXT_COUNT_DELTA = (1, -1, None)

_HASH_BASE = 0x9E3779B97F4A7C15


class Leaves:
    """Words sorted by trie path. Words with the same path form a leaf."""

    def __init__(self, words: pa.Table):
        self.words = words.sort_by("path").combine_chunks()
        paths = self.words["path"].to_numpy()
        self.bounds = run_bounds(paths)
        self.paths = paths[self.bounds[:-1]]
        self.lengths = pc.utf8_length(self.words["word"]).to_numpy().astype(np.int64)
        self.starts = counts_to_offsets(self.lengths)
        concatenated = flatten_bytes(self.words["word"])[0].tobytes().decode()
        self.letters = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        size = len(self.letters) + 1
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            self.letters * np.full(size - 1, _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()

    def end_hashes(
        self, word_idx: np.ndarray, width: np.ndarray, use_suffix: bool
    ) -> np.ndarray:
        """Hash the prefix or suffix of length ``width`` of each given word."""
        start = (
            self.starts[word_idx + 1] - width if use_suffix else self.starts[word_idx]
        )
        return (self._sums[start + width] - self._sums[start]) * self._shifts[start]


class FrequencyTrie:
    """A trie with one level per letter group and one child per count."""

    def __init__(self, leaves: Leaves, n_groups: int):
        self.leaves = leaves
        self._shifts = [COUNT_BITS * level for level in reversed(range(n_groups))]
        self._children = []
        parents = np.zeros(1, np.int64)
        for shift in self._shifts:
            nodes = np.unique(leaves.paths >> shift)
            children = np.full((len(parents), DIGIT_MASK + 1), -1, np.int32)
            parent_idx = np.searchsorted(parents, nodes >> COUNT_BITS)
            children[parent_idx, nodes & DIGIT_MASK] = np.arange(len(nodes))
            self._children.append(children)
            parents = nodes

        # A single edit leaves one half of a word intact, so index each leaf by prefix and suffix.
        self._half = (
            np.maximum(np.minimum.reduceat(leaves.lengths, leaves.bounds[:-1]) - 1, 0)
            // 2
        )
        self._by_half = []
        for use_suffix in (False, True):
            keys = self._keys(
                leaves,
                np.arange(len(leaves.words)),
                segment_ids(leaves.bounds),
                use_suffix,
            )
            order = np.argsort(keys)
            self._by_half.append((use_suffix, keys[order], order))

    def reachable(self, paths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired indices of ``paths`` and of the leaves within their edit budget.

        Only leaves with an equal or greater path are visited. The search is depth-first and
        vectorized over all paths that have made the same changes.
        """
        counts = [
            (paths >> shift & DIGIT_MASK).astype(np.int8) for shift in self._shifts
        ]
        stack = [(0, 0, np.arange(len(paths)), np.zeros(len(paths), np.int32))]
        while stack:
            level, n_changes, path_idx, node_idx = stack.pop()
            if level == len(counts):
                yield path_idx, node_idx
                continue
            level_counts = counts[level][path_idx]
            for delta in {0, _NEXT_COUNT_DELTA[n_changes]} - {None}:
                # A count of -1 or above MAX_COUNT indexes the last column, which has no children.
                child_idx = self._children[level][node_idx, level_counts + delta]
                valid = np.flatnonzero(child_idx >= 0)
                if len(valid):
                    stack.append(
                        (
                            level + 1,
                            n_changes + abs(delta),
                            path_idx[valid],
                            child_idx[valid],
                        )
                    )

    def near_pairs(self, probes: Leaves) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired indices of the probes and trie words at an edit distance of exactly 1.

        Each pair is emitted once, for the probe with the smaller path, with ties broken by word.
        """
        for path_idx, leaf_idx in self.reachable(probes.paths):
            sizes = probes.bounds[path_idx + 1] - probes.bounds[path_idx]
            for pair_idx, probe_idx in expand_ranges_in_chunks(
                probes.bounds[path_idx], sizes
            ):
                yield from self._verified(probes, probe_idx, leaf_idx[pair_idx])

    def _keys(
        self,
        words: Leaves,
        word_idx: np.ndarray,
        leaf_idx: np.ndarray,
        use_suffix: bool,
    ) -> np.ndarray:
        return chain(
            words.end_hashes(word_idx, self._half[leaf_idx], use_suffix),
            leaf_idx.astype(np.uint64),
        )

    def _verified(
        self, probes: Leaves, probe_idx: np.ndarray, leaf_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        long_enough = probes.lengths[probe_idx] >= self._half[leaf_idx]
        probe_idx = probe_idx[long_enough]
        leaf_idx = leaf_idx[long_enough]
        for use_suffix, keys, order in self._by_half:
            probe_keys = self._keys(probes, probe_idx, leaf_idx, use_suffix)
            starts = np.searchsorted(keys, probe_keys)
            hits = np.flatnonzero(keys.take(starts, mode="clip") == probe_keys)
            sizes = np.searchsorted(keys, probe_keys[hits], "right") - starts[hits]
            for hit_idx, key_idx in expand_ranges_in_chunks(starts[hits], sizes):
                left_idx = probe_idx[hits[hit_idx]]
                right_idx = order[key_idx]
                hit_leaf = leaf_idx[hits[hit_idx]]
                is_match, prefix_len = _one_edit_apart(
                    probes, left_idx, self.leaves, right_idx
                )
                is_match &= (right_idx >= self.leaves.bounds[hit_leaf]) & (
                    right_idx < self.leaves.bounds[hit_leaf + 1]
                )
                is_match &= (prefix_len < self._half[hit_leaf]) == use_suffix
                left_idx = left_idx[is_match]
                right_idx = right_idx[is_match]
                left = probes.words.take(left_idx)
                right = self.leaves.words.take(right_idx)
                in_order = pc.or_(
                    pc.less(left["path"], right["path"]),
                    pc.less(left["word"], right["word"]),
                ).to_numpy()
                yield left_idx[in_order], right_idx[in_order]


def _one_edit_apart(
    left: Leaves, left_idx: np.ndarray, right: Leaves, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each word pair differs by exactly one edit, and its common prefix length."""
    min_len = np.minimum(left.lengths[left_idx], right.lengths[right_idx])
    max_len = np.maximum(left.lengths[left_idx], right.lengths[right_idx])
    prefix_len = min_len.copy()
    suffix_len = min_len.copy()
    scans = (
        (prefix_len, left.starts[left_idx], right.starts[right_idx], 1),
        (
            suffix_len,
            left.starts[left_idx + 1] - 1,
            right.starts[right_idx + 1] - 1,
            -1,
        ),
    )
    for chunk in chunk_slices(min_len):
        pair_idx, offset = expand_ranges(np.zeros_like(min_len[chunk]), min_len[chunk])
        pair_idx += chunk.start
        for match_len, left_start, right_start, step in scans:
            left_pos = left_start[pair_idx] + step * offset
            right_pos = right_start[pair_idx] + step * offset
            differs = left.letters[left_pos] != right.letters[right_pos]
            np.minimum.at(match_len, pair_idx[differs], offset[differs])
    return (max_len - min_len <= 1) & (prefix_len + suffix_len >= max_len - 1) & (
        prefix_len < max_len
    ), prefix_len
