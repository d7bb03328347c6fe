"""Extract candidate duplicate passages, assigning identical windows to the same owner.

The anchor (minimizer) of a byte window is the minimum hash of its half-length substrings.
Identical windows have the same anchor, so a window whose anchor occurs once in the corpus is
unique. All other windows are assigned to their anchor's owner, one of the documents containing it.
Adjacent windows of duplicated text have the same owner and are shuffled together as one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lanetrace.llm.arrays import flatten_bytes, run_bounds, slice_batches
from lanetrace.operators.joins import Dimension
from lanetrace.session import get_max_broadcast_bytes
from lanetrace.workspace import Workspace

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 16
_WORD_ROW_BYTES = 64

_SEGMENTS_SCHEMA = "row_key string, anchor long, first long, last long, recurs boolean"
_PASSAGES_SCHEMA = "row_key string, start long, owner long, digest binary, content binary, n_windows long"


def find_shared_passages(
    texts: DataFrame,
    window_bytes: int,
    max_match_bytes: int,
    max_windows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return passages of ``texts`` that cover each occurrence of a repeated window exactly once.

    Each passage has a location (``row_key`` and ``start``), an ``owner``, a 128-bit ``digest``,
    and ``n_windows`` of at most ``max_windows``. Its ``content`` extends ``max_match_bytes`` bytes
    from the start of the last window, so that longer matches can also be checked.
    """
    raw_segments = texts.mapInArrow(
        lambda batches: _find_anchor_segments(batches, window_bytes), _SEGMENTS_SCHEMA
    )
    segments = workspace.store(raw_segments)
    anchors = segments.groupBy("anchor").agg(
        expr("min(xxhash64(row_key)) AS owner"), expr("sum(1 + int(recurs)) AS n_rows")
    )
    repeated_anchors = Dimension.of(anchors.where("n_rows > 1"))
    if not repeated_anchors.small:
        segments = _prefilter_by_anchor(segments, repeated_anchors.rows)
    segments_by_doc = (
        repeated_anchors.attach_to(
            segments, "anchor", "inner", sizes=repeated_anchors.rows
        )
        .groupBy("row_key")
        .agg(expr("sort_array(collect_set(struct(first, last, owner))) AS stretches"))
    )
    with_segments = texts.join(workspace.store(segments_by_doc), "row_key")
    return with_segments.mapInArrow(
        lambda batches: _build_passages(batches, max_match_bytes, max_windows),
        _PASSAGES_SCHEMA,
    )


def _prefilter_by_anchor(segments: DataFrame, anchors: DataFrame) -> DataFrame:
    """Prefilter ``segments`` with a Bloom-style bitmap of ``anchors``.

    The bitmap has a fixed size, so it can be broadcast. It drops most unique anchors before the
    shuffle, and a saturated bitmap only raises the false positive rate.
    """
    n_words = max(get_max_broadcast_bytes(segments.sparkSession) // _WORD_ROW_BYTES, 1)
    word_expr = f"pmod(xxhash64(anchor), {n_words}) AS word"
    bit_expr = "shiftleft(1L, hash(anchor) & 63)"
    bitmap = anchors.groupBy(expr(word_expr)).agg(expr(f"bit_or({bit_expr}) AS bits"))
    with_bits = segments.selectExpr("*", word_expr).join(broadcast(bitmap), "word")
    return with_bits.where(f"bits & {bit_expr} != 0").drop("word", "bits")


def _find_anchor_segments(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, flagging whether it recurs within the run."""
    ngram_bytes = max(1, window_bytes // 2)
    buffer_size = _WINDOW_BATCH_SIZE + window_bytes
    powers = np.cumprod(np.full(buffer_size, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(buffer_size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        split_points = np.union1d(offsets, offsets - window_bytes + 1)
        segments = []
        for chunk_start in range(0, len(data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
            chunk = data[chunk_start : chunk_start + buffer_size - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
            hashes = (
                prefix_sums[ngram_bytes:] - prefix_sums[:-ngram_bytes]
            ) * inverse_powers[: len(prefix_sums) - ngram_bytes]
            min_indices = _sliding_argmin(hashes, window_bytes - ngram_bytes + 1)
            chunk_splits = split_points[
                (split_points > chunk_start)
                & (split_points < chunk_start + len(min_indices))
            ]
            bounds = np.union1d(run_bounds(min_indices) + chunk_start, chunk_splits)
            segments.append(
                (
                    bounds[:-1],
                    bounds[1:] - 1,
                    hashes[min_indices[bounds[:-1] - chunk_start]],
                )
            )
        if not segments:
            continue
        first, last, anchor = map(np.concatenate, zip(*segments))
        doc_idx = np.searchsorted(offsets, first, "right") - 1
        within_doc = last + window_bytes <= offsets[doc_idx + 1]
        first = first[within_doc]
        last = last[within_doc]
        anchor = anchor[within_doc]
        doc_idx = doc_idx[within_doc]
        bounds = run_bounds(doc_idx, anchor)
        run_starts = bounds[:-1]
        doc_idx = doc_idx[bounds[:-1]]
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(doc_idx),
                "anchor": anchor[run_starts].view(np.int64),
                "first": first[run_starts] - offsets[doc_idx],
                "last": last[bounds[1:] - 1] - offsets[doc_idx],
                "recurs": np.diff(bounds) > 1,
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, by their upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _build_passages(
    batches: Iterator[pa.RecordBatch], max_match_bytes: int, max_windows: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments with the same owner into passages."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        doc_idx = batch["stretches"].value_parent_indices().to_numpy()
        first, last, owner = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        first = first + offsets[doc_idx]
        max_end = np.maximum.accumulate(last + offsets[doc_idx]) + 1
        bounds = run_bounds(doc_idx, owner, np.cumsum(first > np.roll(max_end, 1)))
        segment_indices = []
        starts = []
        window_counts = []
        contents = []
        for segment_idx, end in zip(
            bounds[:-1].tolist(), max_end[bounds[1:] - 1].tolist()
        ):
            for start in range(first[segment_idx], end, max_windows):
                segment_indices.append(segment_idx)
                starts.append(start)
                window_counts.append(min(max_windows, end - start))
                content_end = min(
                    start + window_counts[-1] + max_match_bytes - 1,
                    offsets[doc_idx[segment_idx] + 1],
                )
                contents.append(data[start:content_end].tobytes())
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(doc_idx[segment_indices]),
                "start": starts - offsets[doc_idx[segment_indices]],
                "owner": owner[segment_indices],
                "digest": list(map(xxhash.xxh3_128_digest, contents, window_counts)),
                "content": contents,
                "n_windows": window_counts,
            }
        )
