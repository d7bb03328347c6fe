"""Linear baseline: least-squares regression of the labels on a flattened history.

A single pass aggregates any number of samples into a Gram matrix of second moments, whose size
depends only on the sample width. Fits and squared errors for shorter histories, other horizons or
feature subsets are all derived from that matrix, so a full comparison needs only one scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lanetrace.models.batches import (
    block_columns,
    sample_chunks,
    sum_vectors,
    vector_rows,
)
from lanetrace.operators.samples import Samples
from lanetrace.session import ARROW_BATCH_BYTES_CONF, set_default_conf, ship_package

_CHUNK_SAMPLES = 1024
_OPEN_GROUPS = 32

# Eigenvalues below this fraction of the scaled inputs' sum of squares are rounding noise.
_NOISE_FLOOR = 1e-14


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted linear model. ``weights`` has one row per label, ordered oldest time step first."""

    history: int
    horizon: int
    features: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Predict float64 labels for histories of shape (samples, steps, features)."""
        return (
            histories.reshape(len(histories), -1).astype(np.float64) @ self.weights.T
            + self.bias
        )


def least_squares(xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve for weights and bias from ``X'X`` and ``X'y``, where column 0 of ``X`` is all ones.

    An idle player makes the inputs collinear, in which case the minimum-norm solution is returned.
    """
    count, sums = xtx[0, 0], xtx[0, 1:]
    centered_xtx = xtx[1:, 1:] - np.outer(sums, sums) / count
    centered_xty = xty[1:] - np.outer(sums, xty[0]) / count
    scale = np.sqrt(np.diag(xtx)[1:])
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(centered_xtx / np.outer(scale, scale))
    eigenvectors /= scale[:, None]
    is_signal = eigenvalues > _NOISE_FLOOR * len(scale)
    signal_basis = eigenvectors[:, is_signal]
    weights = signal_basis @ (
        signal_basis.T @ centered_xty / eigenvalues[is_signal, None]
    )
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_signal])
    weights -= null_basis @ (null_basis.T @ weights)
    return weights.T, (xty[0] - sums @ weights) / count


@dataclass(frozen=True)
class Design:
    """Column layout of the design matrix: intercept, history, then each horizon's labels."""

    history: int
    horizons: tuple[int, ...]
    features: tuple[str, ...]
    labels: tuple[str, ...]

    @classmethod
    def of(cls, samples: Samples, horizons: Sequence[int] | None = None) -> Design:
        """Build the design for the samples' full history, defaulting to their longest horizon."""
        horizons = tuple(horizons or [samples.horizon])
        if not 1 <= min(horizons) <= max(horizons) <= samples.horizon:
            raise ValueError(f"the samples serve horizons from 1 to {samples.horizon}")
        return cls(samples.history, horizons, samples.features, samples.labels)

    @property
    def width(self) -> int:
        """The number of columns."""
        return (
            1
            + self.history * len(self.features)
            + len(self.horizons) * len(self.labels)
        )

    def inputs(self, history: int, features: Sequence[str]) -> list[int]:
        """Return column indices of the intercept and the last ``history`` steps of ``features``."""
        if not 1 <= history <= self.history:
            raise ValueError(f"the samples serve histories from 1 to {self.history}")
        steps = range(self.history - history, self.history)
        offsets = [self.features.index(name) for name in features]
        return [
            0,
            *(
                1 + step * len(self.features) + offset
                for step in steps
                for offset in offsets
            ),
        ]

    def outputs(self, horizon: int) -> list[int]:
        """Return the column indices of the labels for ``horizon``."""
        start = self.width - (len(self.horizons) - self.horizons.index(horizon)) * len(
            self.labels
        )
        return list(range(start, start + len(self.labels)))

    def products(self, blocks: pa.RecordBatch) -> np.ndarray:
        """Compute the Gram matrix's upper triangle, skipping samples with missing values."""
        gram = np.zeros((self.width, self.width))
        for batch, chunk in sample_chunks(blocks, self.features, _CHUNK_SAMPLES):
            histories = batch.histories(chunk, self.history)
            labels = [
                batch.labels(chunk, horizon, self.labels) for horizon in self.horizons
            ]
            count = len(histories)
            rows = np.hstack(
                [np.ones((count, 1)), histories.reshape(count, -1), *labels]
            )
            is_complete = np.isfinite(rows.sum(axis=1))
            rows = rows if is_complete.all() else rows[is_complete]
            gram += rows.T @ rows
        return gram[np.triu_indices(self.width)]


class Moments:
    """The Gram matrix of a set of samples, used to fit and evaluate linear models."""

    def __init__(self, design: Design, products: np.ndarray | float = 0.0):
        upper = np.zeros((design.width, design.width))
        upper[np.triu_indices(design.width)] = products
        self._design = design
        self._gram = upper + np.triu(upper, 1).T
        self.n_samples = int(upper[0, 0])

    def fit(
        self,
        history: int | None = None,
        horizon: int | None = None,
        features: Sequence[str] | None = None,
    ) -> LinearModel | None:
        """Fit a least-squares model, or return None if there are no samples.

        Defaults to the full history, the longest horizon and all features.
        """
        if not self.n_samples:
            return None
        history = history or self._design.history
        horizon = horizon or max(self._design.horizons)
        features = tuple(features or self._design.features)
        input_indices = self._design.inputs(history, features)
        rows = self._gram[input_indices]
        solution = least_squares(
            rows[:, input_indices], rows[:, self._design.outputs(horizon)]
        )
        return LinearModel(history, horizon, features, *solution)

    def mse(self, model: LinearModel | None) -> float | None:
        """Return the model's mean squared error over all samples and labels."""
        if model is None or not self.n_samples:
            return None
        label_indices = self._design.outputs(model.horizon)
        indices = self._design.inputs(model.history, model.features) + label_indices
        residual_coefs = np.hstack(
            [model.bias[:, None], model.weights, -np.eye(len(label_indices))]
        )
        sse = np.sum(
            residual_coefs @ self._gram[np.ix_(indices, indices)] * residual_coefs
        )
        return max(float(sse), 0.0) / (self.n_samples * len(label_indices))


def partial_moments(samples: Samples, design: Design, group_expr: str) -> DataFrame:
    """Sum moments within each task by the SQL expression ``group_expr``, as ``vector`` rows."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[pa.Scalar, np.ndarray] = {}
        for batch in batches:
            for group_key in pc.unique(batch["group"]):
                if group_key not in sums and len(sums) == _OPEN_GROUPS:
                    yield vector_rows(pa.array(list(sums)), list(sums.values()))
                    sums = {}
                products = design.products(
                    batch.filter(pc.equal(batch["group"], group_key))
                )
                sums[group_key] = sums.get(group_key, 0.0) + products
        if sums:
            yield vector_rows(pa.array(list(sums)), list(sums.values()))

    blocks_df = samples.blocks.selectExpr(
        f"{group_expr} AS group", *block_columns(samples)
    )
    ship_package(blocks_df.sparkSession)
    set_default_conf(blocks_df.sparkSession, ARROW_BATCH_BYTES_CONF)
    return blocks_df.mapInArrow(
        aggregate_partition, f"group {blocks_df.dtypes[0][1]}, vector array<double>"
    )


def moments_by_split(
    samples: Samples, splits: Sequence[str], horizons: Sequence[int] | None = None
) -> list[Moments]:
    """Compute the moments for each given value of the blocks' ``split`` column."""
    design = Design.of(samples, horizons)
    filtered_samples = samples.where(
        " OR ".join(f"split = '{split}'" for split in splits)
    )
    sums = sum_vectors(partial_moments(filtered_samples, design, "split"))
    return [Moments(design, sums.get(split, 0.0)) for split in splits]


def fit_linear(samples: Samples) -> LinearModel | None:
    """Fit a linear model on all samples without missing values, or return None if none exist."""
    design = Design.of(samples)
    return Moments(
        design, sum_vectors(partial_moments(samples, design, "0")).get(0, 0.0)
    ).fit()
