"""Vectorised expansion of index ranges, chunked to bound task memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from lanetrace.llm.arrays import counts_to_offsets, run_bounds

CHUNK_SIZE = 1 << 20


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the given ranges into parallel arrays of range IDs and indices."""
    offsets = counts_to_offsets(counts)
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def chunk_slices(counts: np.ndarray, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices whose counts sum to less than ``limit`` plus their last count."""
    for start, end in pairwise(
        run_bounds(counts_to_offsets(counts)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def expand_ranges_in_chunks(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of ``expand_ranges`` in chunks."""
    for chunk in chunk_slices(counts):
        range_ids, indices = expand_ranges(starts[chunk], counts[chunk])
        yield range_ids + chunk.start, indices
