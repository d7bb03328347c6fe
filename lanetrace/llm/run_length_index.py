"""A run-length compressed Burrows-Wheeler index over one shard of passages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lanetrace.llm.arrays import counts_to_offsets, segment_ids, run_bounds

_MAX_STEP_WIDTH = 1024


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform with suffix array samples at run boundaries.

    This is the r-index of Gagie, Navarro and Prezza (2020). Excluding the text, its size is
    proportional to the number of runs, which is small for repetitive text. Each passage in
    ``text`` ends with a unique negative sentinel, so matches cannot cross passage boundaries.
    """

    text: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Index one or more passages. Passage ``p`` starts at ``offsets[p] + p`` in the text."""
        text = np.insert(
            data.astype(np.int32), offsets[1:], np.arange(1 - len(offsets), 0)
        )
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        bounds = run_bounds(bwt)
        run_starts, run_ends = bounds[:-1], bounds[1:] - 1
        return cls(
            text,
            bwt[run_starts],
            np.diff(bounds),
            suffix_array[run_starts],
            suffix_array[run_ends],
        )

    def stream(self) -> tuple[np.ndarray, np.ndarray]:
        """Reconstruct the suffix array and the longest common prefix (LCP) array.

        The text is traversed backwards by LF mapping, with one traversal from the start of each
        run. Adjacent rows within a run are preceded by the same symbol, so an LF step keeps them
        adjacent and increases their LCP by one. The preceding row only changes at the start of a
        run. A traversal stops there, and the samples give the next one the positions to compare.
        """
        bounds = counts_to_offsets(self.run_lengths)
        run_starts = bounds[:-1]
        run_ids = segment_ids(bounds)
        symbol_order = np.argsort(self.run_symbols, kind="stable")
        rows = counts_to_offsets(self.run_lengths[symbol_order])[:-1]
        lf_offsets = np.empty_like(rows)
        lf_offsets[symbol_order] = rows - run_starts[symbol_order]
        samples = self.first_samples, self.last_samples
        first_pos, last_pos = (
            (sample[symbol_order] - 1) % len(self.text) for sample in samples
        )
        base_lcp = np.insert(
            _common_prefix_lengths(self.text, last_pos[:-1], first_pos[1:]), 0, 0
        )

        suffix_array, lcp = np.zeros((2, len(self.text)), np.int64)
        for step in range(len(self.text)):
            suffix_array[rows], lcp[rows] = first_pos - step, base_lcp + step
            runs = run_ids[rows]
            active = np.flatnonzero(rows != run_starts[runs])
            if not len(active):
                break
            rows = (rows + lf_offsets[runs])[active]
            first_pos = first_pos[active]
            base_lcp = base_lcp[active]
        return suffix_array, lcp

    def matching_statistics(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Return each position's LCP with the previous and the next suffix in sorted order.

        The larger of the two is the length of its longest match elsewhere. Only the positions
        selected by ``mask`` (default: all) are compared with each other.
        """
        suffix_array, lcp = self.stream()
        rows = (
            np.arange(len(suffix_array))
            if mask is None
            else np.flatnonzero(mask[suffix_array])
        )
        prev_lcp, next_lcp = result = np.zeros((2, len(suffix_array)), np.int64)
        pair_lcp = np.minimum.reduceat(np.append(lcp, 0), rows + 1)[:-1]
        prev_lcp[suffix_array[rows[1:]]] = next_lcp[suffix_array[rows[:-1]]] = pair_lcp
        return result


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the tied suffixes in each round."""
    ranks = np.zeros(len(text), np.int64)
    tied = rows = np.arange(len(text))
    keys, prefix_length = text.astype(np.int64), 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        bounds = run_bounds(keys[order])
        sizes = np.diff(bounds)
        ranks[tied] = group_ranks = np.repeat(rows[bounds[:-1]], sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        tied, rows = tied[is_tied], rows[is_tied]
        keys = group_ranks[is_tied] << 32 | ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(text))
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of distinct suffix positions."""
    padded = np.pad(text, (0, _MAX_STEP_WIDTH))
    lengths = np.zeros(len(left), np.int64)
    active, offset, step = np.arange(len(left)), 0, 8
    while len(active):
        windows = sliding_window_view(padded, step)
        mismatches = windows[left[active] + offset] != windows[right[active] + offset]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[active] = offset + first_mismatch
        active = active[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset = offset + step
        step = min(2 * step, _MAX_STEP_WIDTH)
    return lengths
