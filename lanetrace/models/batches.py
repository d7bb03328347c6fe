"""Spark/NumPy helpers for unpacking sample blocks into arrays and summing vectors across tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.operators.samples import Samples

# A ``SampleBatch`` is several times the size of its blocks, so limit how many are unpacked at once.
BLOCKS_PER_BATCH = 128


def block_columns(samples: Samples) -> list[str]:
    """Return the columns required to build a ``SampleBatch``."""
    return list(
        dict.fromkeys(["first_idx", "anchors", *samples.features, *samples.labels])
    )


class SampleBatch:
    """Samples from a batch of blocks, with their rows concatenated into a single series.

    Histories are views into the series until they are indexed, so only the requested samples
    are materialised in memory.
    """

    def __init__(self, blocks: pa.RecordBatch | pa.Table, features: Sequence[str]):
        self._blocks = blocks
        self._inputs = self._series(features)
        lengths = np.asarray(pc.list_value_length(blocks[features[0]]), dtype=np.int64)
        offsets = np.cumsum(lengths) - lengths - np.asarray(blocks["first_idx"])
        anchor_counts = np.asarray(pc.list_value_length(blocks["anchors"]))
        self._anchors = self.per_sample("anchors") + np.repeat(offsets, anchor_counts)
        self._label_series: dict[tuple[str, ...], np.ndarray] = {}

    def __len__(self) -> int:
        return len(self._anchors)

    def chunks(self, size: int) -> Iterator[slice]:
        """Return slices covering all samples in chunks of at most ``size``."""
        return (slice(start, start + size) for start in range(0, len(self), size))

    def per_sample(self, column: str) -> np.ndarray:
        """Flatten a list column into a NumPy array."""
        return pc.list_flatten(self._blocks[column]).to_numpy(zero_copy_only=False)

    def histories(self, indices: slice | np.ndarray, n_steps: int) -> np.ndarray:
        """Return the selected samples' feature windows, shaped (samples, steps, features)."""
        n_features = self._inputs.shape[1]
        windows = sliding_window_view(self._inputs.ravel(), n_steps * n_features)[
            ::n_features
        ]
        return windows[self._anchors[indices] - n_steps + 1].reshape(
            -1, n_steps, n_features
        )

    def labels(
        self, indices: slice | np.ndarray, horizon: int, columns: tuple[str, ...]
    ) -> np.ndarray:
        """Return the values ``horizon`` rows after each selected anchor, shaped (samples, columns)."""
        if columns not in self._label_series:
            self._label_series[columns] = self._series(columns)
        return self._label_series[columns][self._anchors[indices] + horizon]

    def _series(self, columns: Sequence[str]) -> np.ndarray:
        return np.column_stack([self.per_sample(column) for column in columns])


def sample_chunks(
    blocks: pa.RecordBatch | pa.Table, features: Sequence[str], size: int
) -> Iterator[tuple[SampleBatch, slice]]:
    """Yield ``(batch, slice)`` pairs covering all samples in order, at most ``size`` per slice."""
    for start in range(0, len(blocks), BLOCKS_PER_BATCH):
        batch = SampleBatch(blocks.slice(start, BLOCKS_PER_BATCH), features)
        yield from ((batch, chunk) for chunk in batch.chunks(size))


def vector_rows(groups: pa.Array, vectors: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Build the record batch of ``group`` and ``vector`` that tasks emit for ``sum_vectors``."""
    return pa.record_batch(
        {"group": groups, "vector": pa.array(vectors, pa.list_(pa.float64()))}
    )


def sum_vectors(df: DataFrame) -> dict[Any, np.ndarray]:
    """Sum ``vector`` element-wise by a low-cardinality ``group``, collecting only the sums."""
    elements = df.selectExpr("group", "posexplode(vector) AS (place, value)")
    sums = elements.groupBy("group", "place").agg(expr("sum(value) AS value")).toArrow()
    sums_pdf = sums.sort_by("place").to_pandas()
    return {
        group: group_pdf["value"].to_numpy()
        for group, group_pdf in sums_pdf.groupby("group")
    }
