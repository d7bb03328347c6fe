"""Tests for the saved pipeline of rules and a forecaster, from raw telemetry to map-unit forecasts."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lanetrace.models import stages
from lanetrace.models.recurrent import RecurrentSettings
from lanetrace.plans.bundles import apply_bundle, fit_bundle, split_telemetry
from tests.support import (
    assert_rows_equal,
    telemetry,
    collect_sorted_tuples,
    make_random_walks,
)

WALKS = make_random_walks({f"p{i}": 40 for i in range(10)})


@pytest.mark.parametrize(
    "network", [None, RecurrentSettings(units=3, epochs=1, batch_size=64)]
)
def test_reloaded_pipeline_gives_same_predictions_without_refitting(
    spark, tmp_path, monkeypatch, network
):
    outliers = {"name": "p0", "pos_x": 20_000.0}, {"name": "p00", "pos_x": 30_000.0}
    train_df, test_df = split_telemetry(
        telemetry(spark, *WALKS, *outliers, {"name": "p9", "pos_x": 4e4})
    )
    bundle = fit_bundle(train_df, f"{tmp_path}/bundle", 4, 2, network)
    for trainer_name in "fit_rules", "fit_linear", "RecurrentTrainer":
        monkeypatch.setattr(stages, trainer_name, None)
    predictions_df = apply_bundle(test_df, f"{tmp_path}/bundle")
    assert_rows_equal(predictions_df, apply_bundle(test_df, bundle), tolerance=0)
    assert (
        collect_sorted_tuples(predictions_df, "max_x", "normalized_name")
        == [(20_000.0, None)] * 70
    )
    assert (
        PipelineModel.load(f"{tmp_path}/bundle").stages[2].getOrDefault("history") == 4
    )


@pytest.mark.parametrize("train", [[], [*WALKS, {"name": "p0", "pos_z": float("inf")}]])
def test_empty_training_set_or_infinite_maximum_yields_no_predictions(
    spark, tmp_path, train
):
    fit_bundle(telemetry(spark, *train), f"{tmp_path}/bundle", 4, 2)
    predictions_df = apply_bundle(telemetry(spark, *WALKS), f"{tmp_path}/bundle")
    assert predictions_df.isEmpty() and {
        dtype for _, dtype in predictions_df.dtypes[4:]
    } == {"double"}
