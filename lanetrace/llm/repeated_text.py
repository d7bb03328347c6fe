"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

An index of the whole corpus would not fit in one task, so passages are sharded to co-locate
identical windows (see ``passages``) and each shard is indexed independently. Identical passages
are indexed once. A skewed partition key (``owner``) with too many passages for one shard is salted
across several. Each of those shards emits one 128-bit fingerprint per distinct window, which is
used to find cross-shard matches.

The same matching statistics serve two length thresholds: one for removing text, and a shorter one
for only reporting it.
"""

from __future__ import annotations

import math
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, octet_length

from lanetrace.llm.arrays import (
    assign_buckets,
    flatten_bytes,
    segment_ids,
    pack,
    run_bounds,
    unpack,
    with_computed_columns,
)
from lanetrace.llm.documents import join_annotations, row_key, temp_column_name
from lanetrace.llm.passages import find_shared_passages
from lanetrace.llm.run_length_index import RunLengthIndex
from lanetrace.operators.joins import join_lookup
from lanetrace.session import (
    checkpoint,
    checkpoint_with_metrics,
    ship_package,
    get_num_partitions,
)
from lanetrace.workspace import Workspace

# Split skewed keys into parts much smaller than a shard to keep shard sizes balanced.
_PARTS_PER_SHARD = 3

_MARKS_SCHEMA = "digest binary, width long, first long, last long"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_WINDOW_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8", 2),
        ("digest", "<u8", 2),
        ("width", "<i4"),
        ("unmatched_at", "<i4"),
    ]
)


def remove_repeated_text(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 256 << 10,
    reported_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Adds ``removed``, the maximal removed spans as end-exclusive byte offsets, and ``kept_bytes``,
    the remaining UTF-8 text. The latter is binary because a span may end inside a character. All
    occurrences are removed, including overlapping ones and those within a single document. Matches
    never cross document boundaries. ``shard_bytes`` is the target size of each index and does not
    affect results.

    Also adds ``repeated``, the spans found by the same rule for ``reported_bytes`` (default: half
    of ``min_bytes``). These show duplicate passages that are too short to be removed.

    Null, empty and short texts are unchanged. Duplicate rows count as repeated text, regardless of
    their ids.
    """
    window_size = (min_bytes + 1) // 2 if reported_bytes is None else reported_bytes
    if shard_bytes < 1 or not 1 <= window_size <= min_bytes:
        raise ValueError(
            "sizes must be at least 1, and reported_bytes at most min_bytes"
        )
    ship_package(docs.sparkSession)
    texts = docs.where(octet_length("text") >= window_size)
    texts = texts.select(row_key().alias("row_key"), "text")
    spans_col = temp_column_name()
    with Workspace(docs.sparkSession) as workspace:
        max_windows = math.ceil(shard_bytes / 8)
        passages = find_shared_passages(
            texts, window_size, min_bytes, max_windows, workspace
        )
        passages = workspace.store(passages)
        matches = _mark_passages(
            passages, {window_size, min_bytes}, shard_bytes, workspace
        )
        occurrences = passages.select("row_key", "start", "digest")
        occurrences, matches = (
            df.withColumn("digest", F.hex("digest")) for df in (occurrences, matches)
        )
        span_expr = "array(start + first, start + last + width, width)"
        text_spans = join_lookup(occurrences, matches, "digest", "inner").groupBy(
            "row_key"
        )
        text_spans = text_spans.agg(
            expr(f"flatten(collect_set({span_expr}))").alias(spans_col)
        )
        text_spans = checkpoint(text_spans)
    return with_computed_columns(
        join_annotations(docs, text_spans),
        lambda batch: _remove_spans(
            batch["text"], batch[spans_col], window_size, min_bytes
        ),
        f"repeated {_SPANS_SCHEMA}, removed {_SPANS_SCHEMA}, kept_bytes binary",
    ).drop(spans_col)


def _mark_passages(
    passages: DataFrame, widths: set[int], shard_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the ranges of start offsets of duplicate windows in each distinct passage."""
    sizes = passages.selectExpr(
        "owner", "digest", "octet_length(content) AS n_bytes"
    ).distinct()
    loads, metrics = checkpoint_with_metrics(
        sizes.groupBy("owner").agg(expr(f"sum(n_bytes) / {shard_bytes} AS load")),
        n_shards="coalesce(ceil(sum(load)), 1)",
        n_buckets="coalesce(ceil(sum(IF(load > 1, load, NULL))), 1)",
    )
    n_parts = f"ceil({_PARTS_PER_SHARD} * load) AS n_parts"
    skewed_keys = loads.where("load > 1").selectExpr("owner", n_parts)
    distinct_passages = passages.groupBy("digest", "owner", "n_windows").agg(
        expr("count(*) > 1 AS is_copied"), first("content").alias("content")
    )
    salt = "pmod(xxhash64(digest), coalesce(n_parts, 1))"
    sharded = join_lookup(distinct_passages, skewed_keys, "owner").selectExpr(
        f"pmod(xxhash64(owner, {salt}), {metrics['n_shards']}) AS shard",
        "digest",
        "content",
        "n_windows",
        "is_copied",
        "n_parts IS NOT NULL AS is_spread",
    )
    # Assign shards to tasks round-robin. Hashing would give some tasks several and others none.
    n_tasks = get_num_partitions(passages.sparkSession)
    partitioned = sharded.selectExpr(
        "*", f"int(shard % {n_tasks}) AS task"
    ).repartitionById(n_tasks, "task")
    shard_results = partitioned.groupBy("shard", "task").applyInArrow(
        lambda shard: _search_shard(shard, widths, metrics["n_buckets"]),
        f"{_MARKS_SCHEMA}, bucket long, windows binary",
    )
    shard_results = workspace.store(shard_results)
    buckets = (
        shard_results.where("bucket IS NOT NULL")
        .select("bucket", "windows")
        .groupBy("bucket")
    )
    cross_shard_matches = buckets.applyInArrow(
        lambda bucket: _match_fingerprints(bucket), _MARKS_SCHEMA
    )
    return (
        shard_results.where("bucket IS NULL")
        .drop("bucket", "windows")
        .union(cross_shard_matches)
    )


def _search_shard(shard: pa.Table, widths: set[int], n_buckets: int) -> pa.Table:
    """Return a shard's match ranges, followed by distinct window fingerprints for salted keys."""
    data, offsets = flatten_bytes(shard["content"])
    passage_bounds = offsets + np.arange(len(offsets))
    passage_ids = segment_ids(passage_bounds)
    positions = np.arange(len(passage_ids)) - passage_bounds[passage_ids]
    # A passage's tail may overlap the next passage of its text. Exclude it to avoid self-matches.
    is_start = positions < shard["n_windows"].to_numpy()[passage_ids]
    prev_lcp, next_lcp = RunLengthIndex.of(data, offsets).matching_statistics(is_start)[
        :, is_start
    ]
    passage_ids, positions = passage_ids[is_start], positions[is_start]
    bytes_left = np.diff(offsets)[passage_ids] - positions
    longest_match = np.where(
        shard["is_copied"].to_numpy()[passage_ids],
        bytes_left,
        np.maximum(prev_lcp, next_lcp),
    )
    digests = unpack(shard["digest"], np.uint64).reshape(-1, 2)

    matches = []
    window_arrays = []
    content = data.tobytes()
    is_salted = shard["is_spread"].to_numpy()[passage_ids]
    for width in widths:
        is_matched = longest_match >= width
        matches.append(
            _as_marks(digests, width, passage_ids[is_matched], positions[is_matched])
        )
        emit_indices = np.flatnonzero(
            is_salted & (bytes_left >= width) & (prev_lcp < width)
        )
        fingerprints = b"".join(
            xxhash.xxh3_128_digest(content[start : start + width])
            for start in (
                offsets[passage_ids[emit_indices]] + positions[emit_indices]
            ).tolist()
        )
        window_arrays.append(windows := np.zeros(len(emit_indices), _WINDOW_DTYPE))
        windows["fingerprint"] = np.frombuffer(fingerprints, np.uint64).reshape(-1, 2)
        windows["digest"], windows["width"] = digests[passage_ids[emit_indices]], width
        windows["unmatched_at"] = np.where(
            is_matched[emit_indices], -1, positions[emit_indices]
        )

    windows = np.concatenate(window_arrays)
    bucket_ids = assign_buckets(windows["fingerprint"][:, 0], n_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    packed_buckets = {
        "bucket": bucket_ids[order][bounds[:-1]],
        "windows": pack(windows[order], bounds),
    }
    return pa.concat_tables(
        [*matches, pa.table(packed_buckets)], promote_options="default"
    )


def _match_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return match ranges for windows that are unique in their shard but also occur in another."""
    windows = unpack(bucket["windows"], _WINDOW_DTYPE)
    windows = windows[np.lexsort(windows["fingerprint"].T)]
    counts = np.diff(run_bounds(*windows["fingerprint"].T))
    windows = windows[np.repeat(counts > 1, counts) & (windows["unmatched_at"] >= 0)]
    windows = windows[
        np.lexsort([windows["unmatched_at"], windows["width"], *windows["digest"].T])
    ]
    bounds = run_bounds(windows["width"], *windows["digest"].T)
    first_windows = windows[bounds[:-1]]
    positions = windows["unmatched_at"].astype(np.int64)
    return _as_marks(
        first_windows["digest"], first_windows["width"], segment_ids(bounds), positions
    )


def _as_marks(
    digests: np.ndarray,
    widths: np.ndarray | int,
    passage_ids: np.ndarray,
    positions: np.ndarray,
) -> pa.Table:
    """Collapse consecutive match positions into one row per range. The input must be sorted."""
    bounds = run_bounds(passage_ids, positions - np.arange(len(positions)))
    passage_ids = passage_ids[bounds[:-1]]
    return pa.table(
        {
            "digest": pack(digests[passage_ids].ravel(), 2 * np.arange(len(bounds))),
            "width": np.broadcast_to(widths, len(digests))[passage_ids].astype(
                np.int64
            ),
            "first": positions[bounds[:-1]],
            "last": positions[bounds[1:] - 1],
        }
    )


def _remove_spans(
    texts: pa.Array, flat_spans: pa.Array, report_width: int, remove_width: int
) -> tuple[list, ...]:
    """Merge each text's flattened (start, end, width) spans and remove those of ``remove_width``."""
    cleaned = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    repeated = [[] for _ in cleaned]
    removed = [[] for _ in cleaned]
    for row in np.flatnonzero(flat_spans.is_valid()):
        spans = sorted(flat_spans[row].values.to_numpy().reshape(-1, 3).tolist())
        repeated[row], removed[row] = _merged(spans, report_width), _merged(
            spans, remove_width
        )
        bounds = [0, *chain.from_iterable(removed[row]), None]
        cleaned[row] = b"".join(
            cleaned[row][start:end] for start, end in batched(bounds, 2)
        )
    return repeated, removed, cleaned


def _merged(spans: list[list[int]], width: int) -> list[tuple[int, int]]:
    merged = []
    for start, end, _ in (span for span in spans if span[2] == width):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged
