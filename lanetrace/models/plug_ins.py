"""Support for user-defined models supplied as plain Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from lanetrace.models.batches import (
    SampleBatch,
    block_columns,
    sum_vectors,
    vector_rows,
)
from lanetrace.operators.samples import Samples
from lanetrace.session import ship_package

MAX_IN_MEMORY_SAMPLES = 1_000_000

_CHUNK_SAMPLES = 4096


@dataclass(frozen=True, eq=False)
class PlugInModel:
    """A user-supplied ``estimator`` and the sample shape it expects."""

    history: int
    horizon: int
    features: tuple[str, ...]
    flat: bool
    estimator: Any

    @property
    def is_mergeable(self) -> bool:
        """Whether the estimator can be fitted from additive sufficient statistics."""
        return hasattr(self.estimator, "statistics")

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Predict labels for histories of shape (samples, steps, features)."""
        return self.estimator.predict(self._shaped(histories))

    def examples(
        self, blocks: pa.Table | pa.RecordBatch, labels: tuple[str, ...]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of estimator inputs and labels, skipping samples with missing values."""
        batch = SampleBatch(blocks, self.features)
        for chunk in batch.chunks(_CHUNK_SAMPLES):
            histories = batch.histories(chunk, self.history)
            targets = batch.labels(chunk, self.horizon, labels)
            is_complete = np.isfinite(histories).all(axis=(1, 2)) & np.isfinite(
                targets
            ).all(axis=1)
            if is_complete.any():
                yield self._shaped(histories[is_complete]), targets[is_complete]

    def statistics(self, blocks: pa.Table | pa.RecordBatch, labels: tuple[str, ...]):
        """Sum the estimator's statistics over ``blocks``. Return scalar 0 if there are no samples."""
        return sum(
            self.estimator.statistics(*chunk) for chunk in self.examples(blocks, labels)
        )

    def solved(self, statistics) -> PlugInModel | None:
        """Fit from summed ``statistics`` and return self, or None if there are no samples."""
        if not np.ndim(statistics):
            return None
        self.estimator.solve(statistics)
        return self

    def fitted(self, blocks: pa.Table, labels: tuple[str, ...]) -> PlugInModel | None:
        """Fit on all of ``blocks`` in memory and return self, or None if there are no samples."""
        examples = list(self.examples(blocks, labels))
        if not examples:
            return None
        self.estimator.fit(*map(np.concatenate, zip(*examples)))
        return self

    def _shaped(self, histories: np.ndarray) -> np.ndarray:
        return histories.reshape(len(histories), -1) if self.flat else histories


@dataclass(frozen=True)
class Candidate:
    """A model specification. ``make(h, t)`` returns a new estimator implementing ``predict(X)``.

    For distributed fitting on any number of samples, the estimator must implement
    ``statistics(X, y)``, returning a vector that is additive over samples, and ``solve(total)``.
    An estimator with only ``fit(X, y)`` receives all its samples in a single task, so exceeding
    ``max_samples`` raises an error.

    ``X`` contains the selected ``features`` (all by default). Its shape is
    (samples, steps, features), or (samples, steps * features) if ``flat`` is set.
    """

    make: Callable[[int, int], Any]
    features: Sequence[str] | None = None
    flat: bool = False
    max_samples: int = MAX_IN_MEMORY_SAMPLES

    def new_model(self, samples: Samples, history: int, horizon: int) -> PlugInModel:
        """Create an unfitted model. Raise ``ValueError`` if the samples are incompatible with it."""
        features = tuple(self.features or samples.features)
        samples.require(history, horizon, features)
        return PlugInModel(
            history, horizon, features, self.flat, self.make(history, horizon)
        )

    def require_room(self, n_samples: int) -> None:
        """Raise ``ValueError`` if ``n_samples`` exceeds the limit for an in-memory ``fit``."""
        if n_samples > self.max_samples:
            raise ValueError(
                f"fit(X, y) would get {n_samples} samples in one task; give the estimator"
                " statistics(X, y) and solve(total), or raise the candidate's max_samples"
            )

    def __call__(self, samples: Samples) -> PlugInModel | None:
        """Fit one model on all samples, or return None if there are no samples."""
        model = self.new_model(samples, samples.history, samples.horizon)
        key, labels = samples.key, samples.labels
        blocks_df = samples.blocks.select(key, *block_columns(samples))
        ship_package(blocks_df.sparkSession)

        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats = sum(model.statistics(batch, labels) for batch in batches)
            if np.ndim(stats):
                yield vector_rows(pa.array([0]), [stats])

        def fit_in_memory(blocks: pa.Table) -> pa.Table:
            sorted_blocks = blocks.sort_by(
                [(key, "ascending"), ("first_idx", "ascending")]
            )
            return pa.table(
                {"model": [cloudpickle.dumps(model.fitted(sorted_blocks, labels))]}
            )

        if model.is_mergeable:
            sums = sum_vectors(
                blocks_df.mapInArrow(
                    compute_partial_stats, "group bigint, vector array<double>"
                )
            )
            return model.solved(sums.get(0, 0))
        self.require_room(samples.count())
        rows = blocks_df.groupBy().applyInArrow(fit_in_memory, "model binary").collect()
        return cloudpickle.loads(rows[0].model) if rows else None
