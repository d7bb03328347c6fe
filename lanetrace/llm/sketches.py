"""Shingle sets and fast similarity sketches for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lanetrace.llm.arrays import (
    TokenizedTexts,
    assign_buckets,
    chain,
    distinct,
    counts_to_offsets,
    segment_ids,
    run_bounds,
    splitmix64,
)

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's ``width``-word shingles. A shorter, non-empty text is one shingle."""
        words = TokenizedTexts.of(texts, fold_case=True)
        hashes, is_valid = words.windows(width)
        is_valid[words.offsets[:-1][words.counts > 0]] = True
        hashes = hashes[is_valid]
        text_ids = segment_ids(words.offsets)[is_valid]
        for start, end in pairwise(run_bounds(text_ids).tolist()):
            hashes[start:end].sort()
        unique_idx = run_bounds(text_ids, hashes)[:-1]
        return cls(
            hashes[unique_idx],
            counts_to_offsets(np.bincount(text_ids[unique_idx], minlength=len(texts))),
        )

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> ShingleSets:
        """Load the sets from a column produced by ``to_arrow``."""
        lists = lists.combine_chunks()
        hashes = lists.flatten().to_numpy().view(np.uint64)
        return cls(hashes, counts_to_offsets(lists.value_lengths().to_numpy()))

    def to_arrow(self) -> pa.Array:
        """Convert the sets to an ``array<long>`` column."""
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[str]:
        """Return a 128-bit hex digest of each set."""
        bounds = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_hexdigest(self.hashes[start:end]) for start, end in bounds
        ]

    def sketches(self, n_bins: int, seed: int = 0) -> np.ndarray:
        """Compute a sketch of ``n_bins`` values per set (Dahlgaard, Knudsen and Thorup 2017).

        Each of the first ``n_bins`` passes assigns every shingle to a bin using a new hash. Each
        of the next ``n_bins`` passes assigns all shingles to one bin in turn, so no bin stays
        empty. A bin keeps the minimum value from the earliest pass that filled it. A set is
        skipped once all its bins are filled, which takes one or two passes for most documents.

        Two sets match in a bin with probability equal to their Jaccard similarity, and the
        fraction of matching bins obeys the same Chernoff bounds as for independent MinHash values.
        """
        empty = np.iinfo(np.uint64).max
        bins = np.full((len(self.sizes), n_bins), empty, np.uint64)
        pass_bits = (2 * n_bins).bit_length()
        pass_numbers = np.arange(1, 2 * n_bins + 1, dtype=np.uint64)
        hashes = self.hashes
        set_ids = segment_ids(self.offsets)
        is_active = self.sizes > 0
        for pass_idx, salt in enumerate(chain(pass_numbers, np.uint64(seed))):
            if not len(hashes):
                break
            salted_hashes = splitmix64(hashes ^ salt)
            bin_idx = (
                assign_buckets(salted_hashes, n_bins)
                if pass_idx < n_bins
                else pass_idx - n_bins
            )
            values = (salted_hashes & (empty >> pass_bits)) | (
                pass_idx << (64 - pass_bits)
            )
            np.minimum.at(bins.reshape(-1), set_ids * n_bins + bin_idx, values)
            is_active[is_active] = (bins[is_active] == empty).any(axis=1)
            shingle_mask = is_active[set_ids]
            hashes = hashes[shingle_mask]
            set_ids = set_ids[shingle_mask]
        return bins

    def band_keys(self, n_bands: int, band_rows: int, seed: int = 0) -> np.ndarray:
        """Hash each LSH band of each set's sketch."""
        bins = self.sketches(n_bands * band_rows, seed).reshape(-1, n_bands, band_rows)
        keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(band_rows):
            keys = chain(keys, bins[:, :, row])
        return keys.view(np.int64)

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes."""
        _, col_idx = distinct(self.hashes)
        is_shared = np.bincount(col_idx) > 1
        shared_mask = is_shared[col_idx]
        row_idx = segment_ids(self.offsets)[shared_mask]
        col_idx = (np.cumsum(is_shared) - 1)[col_idx[shared_mask]]
        n_sets = len(self.sizes)
        n_columns = is_shared.sum()
        intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
        for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
            width = min(_COLUMN_BATCH_SIZE, n_columns - start)
            in_batch = (col_idx >= start) & (col_idx < start + width)
            incidence = np.zeros((n_sets, width), np.float32)
            incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection_sizes, self.sizes)
        return intersection_sizes
