"""Fit a separate model for each batch of training tracks in a single job.

The variation in error across batches indicates how reliable a comparison on few tracks is.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lanetrace.functions.literals import text
from lanetrace.models.batches import block_columns
from lanetrace.models.linear import Design, Moments, moments_by_split, partial_moments
from lanetrace.models.plug_ins import Candidate, PlugInModel
from lanetrace.operators.joins import Dimension
from lanetrace.operators.keys import assign_holdout_splits
from lanetrace.operators.samples import Samples
from lanetrace.operators.tracks import Tracks
from lanetrace.session import (
    checkpoint,
    get_max_group_rows,
    ship_package,
    get_num_partitions,
)

KEYS_PER_BATCH = 20

_FITS_SCHEMA = pa.schema(
    {
        "batch_no": pa.int64(),
        "n_samples": pa.int64(),
        "train_mse": pa.float64(),
        "test_mse": pa.float64(),
    }
)
_TRIAL_SCHEMA = "batch_no bigint, model string, h int, t int"
_PICKLED_MODEL_SCHEMA = f"{_TRIAL_SCHEMA}, pickle binary"
_SQUARED_ERRORS_SCHEMA = f"{_TRIAL_SCHEMA}, n_train bigint, train double, n_validation bigint, validation double"


def _assign_batch_numbers(
    tracks: Tracks, keys_per_batch: int, amount: float | None
) -> Dimension:
    batch_no_expr = f"key_rank div {int(keys_per_batch)} AS batch_no"
    return Dimension.of(
        assign_holdout_splits(tracks, amount).selectExpr(
            tracks.key, "split", batch_no_expr
        )
    )


def _with_batch_columns(samples: Samples, batch_dim: Dimension) -> Samples:
    """Add ``split``, ``batch_no`` and ``stretch``, a segment index for very long tracks."""
    batched = replace(samples, blocks=batch_dim.attach_to(samples.blocks, samples.key))
    max_group_rows = get_max_group_rows(samples.blocks.sparkSession)
    return batched.with_column("stretch", f"own_from div {max_group_rows}")


def linear_fits_per_batch(
    tracks: Tracks,
    samples: Samples,
    keys_per_batch: int = KEYS_PER_BATCH,
    amount: float | None = None,
) -> DataFrame:
    """Fit a linear model per batch and evaluate it on that batch and on all test tracks.

    Models are fitted from aggregated moments, so a batch with very long tracks is still
    distributed across tasks. Test samples are also reduced to moments, so they are read once
    regardless of the number of models. Errors are null for a batch with no more samples than
    coefficients.
    """
    batch_dim = _assign_batch_numbers(tracks, keys_per_batch, amount)
    batched = _with_batch_columns(samples, batch_dim).saved()
    design = Design.of(samples)
    (test_moments,) = moments_by_split(batched, ["test"])
    n_coefficients = len(design.inputs(design.history, design.features))

    def fit_and_evaluate(
        key: tuple[pa.Scalar, ...], partials: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors = (
            vector.values.to_numpy() for batch in partials for vector in batch["vector"]
        )
        train_moments = Moments(design, sum(vectors))
        model = (
            train_moments.fit() if train_moments.n_samples > n_coefficients else None
        )
        row = (
            key[0],
            train_moments.n_samples,
            train_moments.mse(model),
            test_moments.mse(model),
        )
        yield pa.record_batch([[value] for value in row], _FITS_SCHEMA)

    train_df = batched.blocks.where("split = 'train'")
    partitioned_df = train_df.repartition(
        get_num_partitions(train_df.sparkSession), "batch_no", "stretch"
    )
    sorted_samples = replace(
        batched, blocks=partitioned_df.sortWithinPartitions("batch_no")
    )
    partials_df = partial_moments(sorted_samples, design, "batch_no")
    fits_df = partials_df.groupBy("group").applyInArrow(
        fit_and_evaluate, from_arrow_schema(_FITS_SCHEMA)
    )
    track_counts_df = (
        batch_dim.rows.where("split = 'train'")
        .groupBy("batch_no")
        .agg(expr("count(*) AS n_tracks"))
    )
    return track_counts_df.join(fits_df, "batch_no", "left").fillna({"n_samples": 0})


@dataclass(frozen=True)
class BatchFits:
    """Plug-in models that were each fitted on one batch of tracks. See ``fit_in_batches``."""

    blocks: DataFrame
    fits: DataFrame
    labels: tuple[str, ...]

    def model(
        self, batch_no: int, name: str, history: int, horizon: int
    ) -> PlugInModel | None:
        """Return one fitted model, or None if its batch has no training samples."""
        batch_fits_df = self.fits.where(
            f"batch_no = {batch_no} AND model = {text(name)}"
        )
        rows = batch_fits_df.where(f"h = {history} AND t = {horizon}").collect()
        return cloudpickle.loads(rows[0].pickle) if rows else None

    def errors(self) -> DataFrame:
        """Return each model's sample count and MSE on the training and validation splits."""
        labels = self.labels
        schema = to_arrow_schema(StructType.fromDDL(_SQUARED_ERRORS_SCHEMA))

        def sum_squared_errors(
            model: PlugInModel | None, blocks: pa.Table
        ) -> tuple[int, float | None]:
            if model is None:
                return len(pc.list_flatten(blocks["anchors"])), None
            count, total = 0, 0.0
            for inputs, targets in model.examples(blocks, labels):
                residuals = np.subtract(
                    model.estimator.predict(inputs), targets, dtype=float
                )
                count = count + len(targets)
                total = total + np.sum(residuals**2) / len(labels)
            return count, total

        def evaluate_models(blocks: pa.Table, fits: pa.Table) -> pa.Table:
            val_blocks = blocks.drop_columns("anchors").rename_columns(
                {"held": "anchors"}
            )
            rows = []
            for *trial, pickled_model, _ in (fit.values() for fit in fits.to_pylist()):
                model = cloudpickle.loads(pickled_model)
                rows.append(
                    [
                        *trial,
                        *sum_squared_errors(model, blocks),
                        *sum_squared_errors(model, val_blocks),
                    ]
                )
            return pa.table(list(zip(*rows)), schema=schema)

        segments_df = self.blocks.selectExpr("batch_no", "stretch AS copy").distinct()
        replicated_fits = self.fits.join(segments_df, "batch_no").groupBy(
            "batch_no", "copy"
        )
        cogrouped = self.blocks.groupBy("batch_no", "stretch").cogroup(replicated_fits)
        splits = ("train", "validation")
        return (
            cogrouped.applyInArrow(evaluate_models, _SQUARED_ERRORS_SCHEMA)
            .groupBy("batch_no", "model", "h", "t")
            .agg(
                *(expr(f"sum(n_{split}) AS n_{split}") for split in splits),
                *(
                    expr(f"try_divide(sum({split}), sum(n_{split})) AS {split}_mse")
                    for split in splits
                ),
            )
        )


def fit_in_batches(
    tracks: Tracks,
    samples: Samples,
    candidates: Mapping[str, Candidate],
    histories: Sequence[int],
    horizons: Sequence[int],
    keys_per_batch: int = KEYS_PER_BATCH,
    amount: float | None = None,
    seed: int = 42,
) -> BatchFits:
    """Fit one model for each combination of candidate, batch, history and horizon.

    All models use the same anchors and validation split. For mergeable estimators, a batch with
    very long tracks is aggregated per segment across tasks and then solved once. Estimators that
    only implement ``fit`` receive the whole batch in a single task.
    """
    trials = list(product(candidates, histories, horizons))
    if not trials:
        raise ValueError("there is nothing to fit")
    unfitted = {
        (name, h, t): candidates[name].new_model(samples, h, t) for name, h, t in trials
    }
    mergeable_trials = [trial for trial in trials if unfitted[trial].is_mergeable]
    in_memory_trials = [trial for trial in trials if trial not in mergeable_trials]
    key = samples.key
    labels = samples.labels
    schema = to_arrow_schema(StructType.fromDDL(_PICKLED_MODEL_SCHEMA))

    def serialize_results(
        batch_no: pa.Scalar, results: Mapping[tuple, Any]
    ) -> pa.Table:
        rows = [
            (batch_no.as_py(), *trial, cloudpickle.dumps(result))
            for trial, result in results.items()
        ]
        return pa.table(list(zip(*rows)), schema=schema)

    def compute_partial_stats(blocks: pa.Table) -> pa.Table:
        stats = {
            trial: unfitted[trial].statistics(blocks, labels)
            for trial in mergeable_trials
        }
        return serialize_results(blocks["batch_no"][0], stats)

    def fit_from_stats(
        group_key: tuple[pa.Scalar, ...], partials: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(mergeable_trials, 0)
        for _, *trial, pickled_stats in (
            row.values() for batch in partials for row in batch.to_pylist()
        ):
            totals[tuple(trial)] += cloudpickle.loads(pickled_stats)
        models = {
            trial: deepcopy(unfitted[trial]).solved(stats)
            for trial, stats in totals.items()
        }
        yield from serialize_results(group_key[0], models).to_batches()

    def fit_in_memory(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by([(key, "ascending"), ("first_idx", "ascending")])
        models = {
            trial: deepcopy(unfitted[trial]).fitted(blocks, labels)
            for trial in in_memory_trials
        }
        return serialize_results(blocks["batch_no"][0], models)

    spark = samples.blocks.sparkSession
    ship_package(spark)
    batched = _with_batch_columns(
        samples, _assign_batch_numbers(tracks, keys_per_batch, amount)
    )
    blocks_df = checkpoint(
        batched.where("split = 'train' AND size(anchors) > 0")
        .with_column(
            "held", f"filter(anchors, anchor -> {samples.is_validation(seed)})"
        )
        .with_column("anchors", "array_except(anchors, held)")
        .blocks.select(key, "batch_no", "stretch", "held", *block_columns(samples))
    )

    def group_blocks_by(*columns: str):
        return blocks_df.repartition(get_num_partitions(spark), *columns).groupBy(
            *columns
        )

    fit_dfs = []
    if mergeable_trials:
        partials_df = group_blocks_by("batch_no", "stretch").applyInArrow(
            compute_partial_stats, _PICKLED_MODEL_SCHEMA
        )
        fit_dfs.append(
            partials_df.groupBy("batch_no").applyInArrow(
                fit_from_stats, _PICKLED_MODEL_SCHEMA
            )
        )
    if in_memory_trials:
        batch_sizes_df = blocks_df.groupBy("batch_no").agg(
            expr("sum(size(anchors)) AS n_samples")
        )
        max_batch_size = batch_sizes_df.selectExpr(
            "coalesce(max(n_samples), 0)"
        ).first()[0]
        for name, _, _ in in_memory_trials:
            candidates[name].require_room(max_batch_size)
        fit_dfs.append(
            group_blocks_by("batch_no").applyInArrow(
                fit_in_memory, _PICKLED_MODEL_SCHEMA
            )
        )
    return BatchFits(blocks_df, checkpoint(reduce(DataFrame.union, fit_dfs)), labels)
