"""Hashed max-sketches for exact top-k search over a batch of documents (Bruch et al. 2023).

Each term hashes to two coordinates of its document's sketch, and each coordinate stores the maximum
impact of its terms. The minimum of a term's two coordinates is therefore an upper bound on its
impact, whether or not the document contains it, and a query's weighted sum of these minimums is an
upper bound on the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lanetrace.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    segment_ids,
    run_bounds,
    unpack,
)
from lanetrace.llm.stretches import expand_ranges, chunk_slices

MAX_IMPACT = 1_000_000

# Impacts are quantized to one byte per coordinate with this step size, rounding up.
_IMPACT_STEP = -(-MAX_IMPACT // 255)
_MIN_WIDTH = 64
_LOOKUP_BATCH_SIZE = 4 << 20


def _coordinates(terms: np.ndarray, width: np.ndarray | int) -> list[np.ndarray]:
    """Return each term's two sketch coordinates. ``width`` must be a power of two."""
    return [
        hash_bits.view(np.int64) & (width - 1) for hash_bits in (terms, terms >> 32)
    ]


def fold(
    terms: np.ndarray,
    impacts: np.ndarray,
    offsets: np.ndarray,
    coordinates_per_term: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated sketches and their offsets for the documents delimited by ``offsets``."""
    min_widths = np.maximum(np.diff(offsets) * coordinates_per_term, _MIN_WIDTH)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    sketch_offsets = counts_to_offsets(widths)
    doc_idx = segment_ids(offsets)
    sketches = np.zeros(sketch_offsets[-1], np.uint8)
    quantized = -(-impacts // _IMPACT_STEP)
    for coordinate in _coordinates(terms, widths[doc_idx]):
        np.maximum.at(
            sketches, sketch_offsets[doc_idx] + coordinate, quantized.astype(np.uint8)
        )
    return sketches, sketch_offsets


@dataclass(frozen=True)
class QueryBatch:
    """Weighted terms, split into queries by ``offsets``. ``terms`` indexes into ``vocabulary``."""

    numbers: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> QueryBatch:
        """Build a batch from rows with a ``query`` number and a list of weighted ``terms``."""
        term_lists = rows["terms"].combine_chunks()
        hashes, weights = (field.to_numpy() for field in term_lists.flatten().flatten())
        vocabulary, terms = np.unique(hashes.view(np.uint64), return_inverse=True)
        offsets = counts_to_offsets(term_lists.value_lengths().to_numpy())
        return cls(rows["query"].to_numpy(), offsets, vocabulary, terms, weights)


class DocumentBatch:
    """A batch of indexed documents."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["doc_id"].fill_null(0).to_numpy()
        self.lacks_id = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
        terms, offsets = flatten_bytes(rows["terms"])
        self._terms = terms.view(np.uint64)
        self._offsets = offsets // 8
        self._impacts = unpack(rows["impacts"], np.int32)
        sketches, sketch_offsets = flatten_bytes(rows["sketch"])
        widths = np.diff(sketch_offsets)
        self._by_width = []
        for width in np.unique(widths).tolist():
            doc_idx = np.flatnonzero(widths == width)
            sketch_matrix = np.lib.stride_tricks.sliding_window_view(sketches, width)[
                sketch_offsets[doc_idx]
            ]
            self._by_width.append((doc_idx, np.ascontiguousarray(sketch_matrix.T)))

    def upper_bounds(self, queries: QueryBatch) -> np.ndarray:
        """Compute an upper bound on the score of every query-document pair."""
        bounds = np.empty((len(queries.numbers), len(self.ids)), np.int64)
        weights = queries.weights.astype(np.int32)
        chunk_size = max(_LOOKUP_BATCH_SIZE // len(weights), 1)
        for doc_idx, sketches in self._by_width:
            first_coord, second_coord = _coordinates(queries.vocabulary, len(sketches))
            for start in range(0, len(doc_idx), chunk_size):
                chunk = sketches[:, start : start + chunk_size]
                quantized = np.minimum(chunk[first_coord], chunk[second_coord])[
                    queries.terms
                ]
                products = np.ascontiguousarray(quantized.T) * weights
                sums = np.add.reduceat(
                    products, queries.offsets[:-1], axis=1, dtype=np.int64
                )
                bounds[:, doc_idx[start : start + chunk_size]] = sums.T * _IMPACT_STEP
        return bounds

    def scores(
        self, queries: QueryBatch, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Compute each given pair's exact score by binary search over the document's sorted terms."""
        sizes = np.diff(queries.offsets)[query_idx]
        scores = np.empty(len(query_idx), np.int64)
        for chunk in chunk_slices(sizes, 1 << 16):
            pair_idx, term_idx = expand_ranges(
                queries.offsets[query_idx[chunk]], sizes[chunk]
            )
            query_terms = queries.vocabulary[queries.terms[term_idx]]
            term_doc_idx = doc_idx[chunk][pair_idx]
            pos = self._offsets[term_doc_idx]
            remaining = self._offsets[term_doc_idx + 1] - pos
            while (half := remaining >> 1).any():
                pos += half * (self._terms[pos + half] <= query_terms)
                remaining -= half
            term_scores = (
                (self._terms[pos] == query_terms)
                * self._impacts[pos]
                * queries.weights[term_idx]
            )
            scores[chunk] = np.add.reduceat(
                term_scores, counts_to_offsets(sizes[chunk])[:-1]
            )
        return scores


class TopKCollector:
    """Tracks the top ``k`` documents per query within a task.

    Once a query has ``k`` results, the lowest score becomes its threshold. A document whose upper
    bound is below the threshold is pruned. One whose bound equals it is kept, because it can still
    win the tie with a lower id.
    """

    def __init__(self, queries: QueryBatch, k: int):
        self._queries, self._k = queries, k
        self._thresholds = np.ones(len(queries.numbers), np.int64)
        self._found = np.zeros((4, 0), np.int64)
        self.n_rescored = 0

    def consider(self, documents: DocumentBatch) -> None:
        """Rescore documents by descending upper bound until the bounds fall below the thresholds."""
        bounds = documents.upper_bounds(self._queries)
        query_idx, doc_idx = np.nonzero(bounds >= self._thresholds[:, None])
        candidate_bounds = bounds[query_idx, doc_idx]
        order = np.lexsort([-candidate_bounds, query_idx])
        pending = np.stack(
            [
                _positions_in_runs(query_idx),
                query_idx,
                doc_idx[order],
                candidate_bounds[order],
            ]
        )
        depth = self._k
        while pending.size:
            within_depth = pending[0] < depth
            _, query_idx, doc_idx, _ = pending[:, within_depth]
            self._admit(documents, query_idx, doc_idx)
            pending = pending[
                :, ~within_depth & (pending[3] >= self._thresholds[pending[1]])
            ]
            depth *= 2

    def to_arrow(self) -> pa.RecordBatch:
        """Return the top-k results as rows of ``query``, ``doc_id`` and ``score``."""
        ids, is_null_id, neg_scores, query_idx = self._found
        doc_ids = pa.array(ids, mask=is_null_id.astype(bool))
        query_numbers = self._queries.numbers[query_idx]
        return pa.record_batch(
            {"query": query_numbers, "doc_id": doc_ids, "score": -neg_scores}
        )

    def _admit(
        self, documents: DocumentBatch, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> None:
        self.n_rescored += len(query_idx)
        scores = documents.scores(self._queries, query_idx, doc_idx)
        candidates = np.stack(
            [documents.ids[doc_idx], documents.lacks_id[doc_idx], -scores, query_idx]
        )
        merged = np.hstack(
            [self._found, candidates[:, scores >= self._thresholds[query_idx]]]
        )
        merged = merged[:, np.lexsort(merged)]
        ranks = _positions_in_runs(merged[3])
        _, _, neg_scores, full_query_idx = merged[:, ranks == self._k - 1]
        self._thresholds[full_query_idx] = -neg_scores
        self._found = merged[:, ranks < self._k]


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    bounds = run_bounds(sorted_values)
    return np.arange(len(sorted_values)) - bounds[segment_ids(bounds)]
