"""Batch inference with fitted models on packed samples."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from lanetrace.functions.literals import text
from lanetrace.functions.numbers import forecast_distance
from lanetrace.models.batches import BLOCKS_PER_BATCH, SampleBatch
from lanetrace.models.linear import LinearModel
from lanetrace.operators.samples import Samples, value_at_anchor
from lanetrace.session import ARROW_BATCH_BYTES_CONF, set_default_conf, ship_package

_CHUNK_SAMPLES = 1024


class Model(Protocol):
    """Interface for models that predict labels from feature histories."""

    history: int
    horizon: int
    features: tuple[str, ...]

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Predict a (samples, labels) array from histories of shape (samples, steps, features)."""


def replicate_per_model(samples: Samples, models: Mapping[str, Model]) -> Samples:
    """Replicate samples per model, adding its name (``model``), history (h) and horizon (t)."""
    for model in models.values():
        samples.require(model.history, model.horizon, model.features)
    if not all(isinstance(model, LinearModel) for model in models.values()):
        # These blocks are expensive to score for their size, so avoid size-based partitioning.
        samples = samples.evenly()
    settings = [
        {"model_no": model_idx, "h": model.history, "t": model.horizon}
        for model_idx, model in enumerate(models.values())
    ]
    if not settings:
        samples = samples.where("false")
        settings = [{"model_no": 0, "h": 1, "t": 1}]
    names_sql = ", ".join(map(text, models or [""]))
    return samples.for_settings(settings).with_column(
        "model", f"array({names_sql})[model_no]"
    )


def add_predictions(samples: Samples, models: Mapping[str, Model]) -> Samples:
    """Add ``predicted``, a flat label array in anchor order, to ``replicate_per_model`` output."""
    model_list = list(models.values())
    n_labels = len(samples.labels)

    @arrow_udf("array<double>")
    def predict(inputs: pa.Array) -> pa.Array:
        blocks = pa.RecordBatch.from_struct_array(inputs)
        model_indices = np.asarray(blocks["model_no"])
        counts = np.asarray(blocks["anchors"].value_lengths())
        predictions = np.empty((counts.sum(), n_labels))
        end_offsets = np.cumsum(counts)
        for model_idx in np.unique(model_indices):
            model = model_list[model_idx]
            block_indices = np.flatnonzero(model_indices == model_idx)
            for idx in np.split(
                block_indices,
                range(BLOCKS_PER_BATCH, len(block_indices), BLOCKS_PER_BATCH),
            ):
                batch = SampleBatch(blocks.take(idx), model.features)
                shifts = np.repeat(
                    end_offsets[idx] - np.cumsum(counts[idx]), counts[idx]
                )
                output_indices = shifts + np.arange(len(batch))
                for chunk in batch.chunks(_CHUNK_SAMPLES):
                    predictions[output_indices[chunk]] = model.predict(
                        batch.histories(chunk, model.history)
                    )
        offsets = np.concatenate([[0], end_offsets * n_labels]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    ship_package(samples.blocks.sparkSession)
    set_default_conf(samples.blocks.sparkSession, ARROW_BATCH_BYTES_CONF)
    inputs = expr(
        f"struct(model_no, first_idx, anchors, {', '.join(samples.features)})"
    )
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its output.
    prediction_col = predict.asNondeterministic()(inputs)
    return replace(
        samples, blocks=samples.blocks.withColumn("predicted", prediction_col)
    )


def explode_predictions(scored: Samples, *extra_exprs: str) -> DataFrame:
    """Explode the output of ``add_predictions`` into one row per sample. See ``forecast``."""
    labels = scored.labels
    exploded_df = scored.blocks.selectExpr(
        "*", "posexplode(anchors) AS (no, anchor)"
    ).selectExpr(
        "model",
        scored.key,
        "anchor",
        *(
            f"predicted[no * {len(labels)} + {i}] AS pred_{name}"
            for i, name in enumerate(labels)
        ),
        *(f"double({value_at_anchor(name, 't')}) AS true_{name}" for name in labels),
        *extra_exprs,
    )
    return exploded_df.selectExpr("*", f"{forecast_distance(labels)} AS error")


def forecast(
    samples: Samples, models: Mapping[str, Model], *extra_exprs: str
) -> DataFrame:
    """Return ``pred_*``, ``true_*`` and the Euclidean ``error`` for each model and sample.

    ``extra_exprs`` are additional SQL expressions over the block columns and ``anchor``.
    """
    return explode_predictions(
        add_predictions(replicate_per_model(samples, models), models), *extra_exprs
    )


def forecast_all_anchors(
    blocks: Samples, models: Mapping[str, Model], *extra_exprs: str
) -> DataFrame:
    """Like ``forecast``, but score every anchor that each model's history and horizon allow."""
    model_samples = replicate_per_model(blocks, models).at_every_anchor()
    return explode_predictions(add_predictions(model_samples, models), *extra_exprs)
