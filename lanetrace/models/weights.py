"""Model serialisation: the nested-list format used to store weights in tables and JSON files."""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lanetrace.models.linear import LinearModel
from lanetrace.models.plug_ins import PlugInModel
from lanetrace.models.recurrent import RecurrentModel
from lanetrace.operators.samples import POSITION_FEATURES
from lanetrace.sources.files import VersionLog

SavedModel = LinearModel | RecurrentModel | PlugInModel


def _to_validated_array(
    values: object, shape: tuple[int, ...], name: str, precision: str
) -> np.ndarray:
    try:
        array = np.array(values, precision)
    except (TypeError, ValueError) as error:
        raise ValueError(f"{name} is ragged") from error
    if array.shape != shape or not array.size:
        raise ValueError(f"{name} has the shape {array.shape}, not {shape}")
    if not np.isfinite(array).all():
        raise ValueError(f"{name} has null or non-finite values")
    return array


def build_model_from_weights(
    weights: Mapping,
    history: int,
    horizon: int,
    features: Sequence[str] = tuple(POSITION_FEATURES),
    n_labels: int = len(POSITION_FEATURES),
    precision: str = "float64",
) -> SavedModel:
    """Build a model from ``layers``, ``head_weights`` and ``head_bias`` (linear if no layers).

    Raises a descriptive ``ValueError`` if the weights are malformed.
    """

    def read_array(source: Mapping | None, name: str, *shape: int) -> np.ndarray:
        return _to_validated_array((source or {}).get(name), shape, name, precision)

    model_spec = history, horizon, tuple(features)
    bias = read_array(weights, "head_bias", n_labels)
    if not weights["layers"]:
        coefficients = read_array(
            weights, "head_weights", n_labels, history * len(features)
        )
        return LinearModel(*model_spec, coefficients, bias)
    layers, input_size = [], len(features)
    for layer in weights["layers"]:
        units = len((layer or {}).get("bias") or ()) // 4
        w_input = read_array(layer, "w_input", 4 * units, input_size)
        w_hidden = read_array(layer, "w_hidden", 4 * units, units)
        layers.append(
            np.column_stack([w_input, w_hidden, read_array(layer, "bias", 4 * units)])
        )
        input_size = units
    head = np.column_stack(
        [read_array(weights, "head_weights", n_labels, input_size), bias]
    )
    return RecurrentModel(*model_spec, tuple(layers), head)


def serialize_model(model: LinearModel | RecurrentModel) -> dict:
    """Convert a model to JSON-serialisable arguments for ``build_model_from_weights``."""
    is_linear = isinstance(model, LinearModel)
    head = np.column_stack([model.weights, model.bias]) if is_linear else model.head
    layers = []
    for layer in () if is_linear else model.layers:
        w_input, w_hidden, bias = np.split(layer, [-len(layer) // 4 - 1, -1], axis=1)
        layers.append(
            {
                "w_input": w_input.tolist(),
                "w_hidden": w_hidden.tolist(),
                "bias": bias.ravel().tolist(),
            }
        )
    return {
        "history": model.history,
        "horizon": model.horizon,
        "features": list(model.features),
        "n_labels": len(head),
        "precision": head.dtype.name,
        "weights": {
            "layers": layers,
            "head_weights": head[:, :-1].tolist(),
            "head_bias": head[:, -1].tolist(),
        },
    }


def save_model(
    spark: SparkSession, path: str, model: SavedModel, settings: Mapping | None = None
) -> None:
    """Save a model and its training settings, superseding any previous version."""
    version_log = VersionLog(spark, path, "json")
    payload = {"settings": dict(settings or {})}
    if isinstance(model, LinearModel | RecurrentModel):
        payload["model"] = serialize_model(model)
    else:
        payload["pickle"] = base64.b64encode(cloudpickle.dumps(model)).decode()
    version_log.add(version_log.count() + 1, json.dumps(payload).encode())


def load_model(spark: SparkSession, path: str) -> tuple[SavedModel, dict]:
    """Load the latest model and settings from ``path``, or raise ``FileNotFoundError``.

    Plug-in models are pickled and can execute code when loaded. Only load from trusted paths.
    """
    _, content = VersionLog(spark, path, "json").newest()
    if content is None:
        raise FileNotFoundError(f"no model is saved at {path}")
    payload = json.loads(content)
    if "pickle" in payload:
        return (
            cloudpickle.loads(base64.b64decode(payload["pickle"])),
            payload["settings"],
        )
    return build_model_from_weights(**payload["model"]), payload["settings"]
