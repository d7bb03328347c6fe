"""Tests for linear forecasters and per-batch fits against an in-memory least-squares reference."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lanetrace.models.baselines import (
    ConstantVelocityBaseline,
    LeastSquares,
    LastPositionBaseline,
)
from lanetrace.models.key_batches import fit_in_batches, linear_fits_per_batch
from lanetrace.models.linear import Design, LinearModel, fit_linear, least_squares
from lanetrace.models.plug_ins import Candidate
from lanetrace.models.scoring import forecast
from lanetrace.operators.cleaning import clean
from lanetrace.operators.samples import cut_samples
from lanetrace.operators.tracks import Tracks
from lanetrace.session import ARROW_BATCH_BYTES_CONF
from tests import brute_force
from tests.brute_force import samples_to_arrays, mse, load_samples
from tests.support import (
    assert_rows_equal,
    telemetry,
    make_ticks,
    collect_sorted_tuples,
    make_random_walks,
)

TRACK_LENGTHS = {
    "a": 150,
    "b": 30,
    "c": 7,
    "d": 3,
    "e": 40,
    "f": 25,
    "g": 2,
    "h": 2,
    "i": 30,
    "j": 20,
}


def errors(train, test):
    predict = brute_force.fit_least_squares(*train)
    return (
        len(train[1]),
        len(test[1]),
        mse(predict(train[0]), train[1]),
        mse(predict(test[0]), test[1]),
    )


def fit_per_batch(tracks_by_key, keys_per_batch, h, t):
    samples = brute_force.samples(tracks_by_key, h, t)
    test = samples_to_arrays([s for s in samples if s.split == "test"])
    n_train_keys = 4 * len(tracks_by_key) // 5
    for batch_no, start_rank in enumerate(range(0, n_train_keys, keys_per_batch)):
        batch_samples = [
            s
            for s in samples
            if s.split == "train" and s.key_rank // keys_per_batch == batch_no
        ]
        mse_values = (
            errors(samples_to_arrays(batch_samples), test)[2:]
            if len(batch_samples) > 2 * h + 1
            else (None, None)
        )
        yield batch_no, min(keys_per_batch, n_train_keys - start_rank), len(
            batch_samples
        ), *mse_values


def test_least_squares_returns_minimum_norm_weights_for_collinear_inputs():
    base_features = np.random.default_rng(0).random((50, 2))
    inputs = np.column_stack(
        [base_features, 1000 * base_features[:, 0], np.full(50, 0.3), np.zeros(50)]
    )
    design = np.column_stack([np.ones(50), inputs])
    weights, bias = least_squares(design.T @ design, design.T @ (base_features + 1))
    np.testing.assert_allclose(
        weights.T,
        np.linalg.lstsq(inputs - inputs.mean(axis=0), base_features)[0],
        atol=1e-9,
    )
    np.testing.assert_allclose(inputs @ weights.T + bias, base_features + 1)


def test_fit_linear_recovers_constant_velocity_and_returns_none_for_empty_input(spark):
    row_overrides = [
        {
            "name": f"p{speed}",
            "time": 6.0 + tick,
            "pos_x": 500.0 + speed * tick,
            "pos_z": 9e3 - speed**2 * tick,
        }
        for speed, tick in product(range(8), range(20))
    ]
    samples = cut_samples(Tracks.of(clean(telemetry(spark, *row_overrides))), 2, 3)
    unseen_history = np.array([[[0.5, 0.5], [0.5002, 0.499]]])
    np.testing.assert_allclose(
        fit_linear(samples).predict(unseen_history), [[0.5008, 0.496]], atol=1e-5
    )
    assert fit_linear(samples.where("false")) is None


def test_per_batch_fits_handle_skewed_undersized_and_empty_batches(spark, tight_limits):
    tracks = Tracks.of(clean(telemetry(spark, *make_random_walks(TRACK_LENGTHS))))
    expected = list(
        fit_per_batch(
            brute_force.tracks(make_ticks(*make_random_walks(TRACK_LENGTHS))), 2, 3, 2
        )
    )
    assert [row[2] for row in expected] == [172, 3, 57, 0]
    assert_rows_equal(
        linear_fits_per_batch(tracks, cut_samples(tracks, 3, 2), keys_per_batch=2),
        expected,
    )


def test_plugin_models_are_evaluated_on_same_validation_split(spark):
    tracks = Tracks.of(clean(telemetry(spark, *make_random_walks(TRACK_LENGTHS))))
    samples = cut_samples(tracks, 3, 2)
    validation_ids = set(
        collect_sorted_tuples(samples.where_anchor(samples.is_validation(42)).each())
    )
    candidates = {
        "still": Candidate(lambda h, t: LastPositionBaseline()),
        "moving": Candidate(lambda h, t: ConstantVelocityBaseline()),
        "from_z": Candidate(lambda h, t: LeastSquares(), features=["z"], flat=True),
    }
    metrics_df = fit_in_batches(
        tracks, samples, candidates, [1, 3], [2], keys_per_batch=4
    ).errors()
    metrics = {
        (row.model, row.h): row[4:]
        for row in metrics_df.where("batch_no = 0").collect()
    }

    batch_samples = [
        s
        for s in brute_force.samples(
            brute_force.tracks(make_ticks(*make_random_walks(TRACK_LENGTHS))), 3, 2
        )
        if s.key_rank < 4
    ]
    splits = [
        samples_to_arrays(
            [
                s
                for s in batch_samples
                if ((s.key, s.anchor) in validation_ids) == is_validation
            ]
        )
        for is_validation in (False, True)
    ]
    assert metrics["from_z", 3] == pytest.approx(
        errors(*((x[:, :, 1], y) for x, y in splits))
    )
    assert metrics["still", 3][2:] == pytest.approx(
        [mse(x[:, -1], y) for x, y in splits]
    )
    assert metrics["moving", 1] == metrics["still", 1]
    assert metrics["moving", 3][2] < metrics["still", 3][2]


def make_least_squares_candidate(**limits):
    """Build a candidate whose model has only ``fit`` and ``predict`` and is not importable by tasks."""

    class FitPredictModel:
        def fit(self, inputs, labels):
            self.weights = np.linalg.lstsq(np.c_[np.ones(len(inputs)), inputs], labels)[
                0
            ]

        def predict(self, inputs):
            return self.weights[0] + inputs @ self.weights[1:]

    return Candidate(lambda h, t: FitPredictModel(), flat=True, **limits)


def test_skewed_batch_fits_one_model_regardless_of_partitioning(spark, any_limits):
    tracks = Tracks.of(clean(telemetry(spark, *make_random_walks(TRACK_LENGTHS))))
    samples = cut_samples(tracks, 3, 2)
    validation_ids = set(
        collect_sorted_tuples(samples.where_anchor(samples.is_validation(42)).each())
    )
    all_samples = brute_force.samples(
        brute_force.tracks(make_ticks(*make_random_walks(TRACK_LENGTHS))), 3, 2
    )
    train, validation = (
        samples_to_arrays(
            [
                s
                for s in all_samples
                if s.key_rank < 2
                and ((s.key, s.anchor) in validation_ids) == is_validation
            ]
        )
        for is_validation in (False, True)
    )
    mergeable_candidate = Candidate(lambda h, t: LeastSquares(), flat=True)
    candidates = {
        "merged": mergeable_candidate,
        "plain": make_least_squares_candidate(),
    }
    fits = fit_in_batches(tracks, samples, candidates, [3], [2], keys_per_batch=2)
    metrics = {(row.batch_no, row.model): row[4:] for row in fits.errors().collect()}
    expected = brute_force.fit_least_squares(*train)(validation[0])
    for name in candidates:
        assert [sum(metrics[batch_no, name][:2]) for batch_no in range(3)] == [
            172,
            3,
            57,
        ]
        assert metrics[0, name] == pytest.approx(errors(train, validation))
        np.testing.assert_allclose(
            fits.model(0, name, 3, 2).predict(validation[0]), expected
        )


def test_non_mergeable_model_fits_all_samples_or_raises_above_max_samples(spark):
    tracks = Tracks.of(clean(telemetry(spark, *make_random_walks(TRACK_LENGTHS))))
    samples = cut_samples(tracks, 3, 2)
    histories = np.random.default_rng(0).random((4, 3, 2))
    actual_model = make_least_squares_candidate()(samples)
    expected_model = fit_linear(samples)
    np.testing.assert_allclose(
        actual_model.predict(histories), expected_model.predict(histories)
    )
    assert make_least_squares_candidate()(samples.where("false")) is None
    with pytest.raises(ValueError, match="samples in one task"):
        fit_in_batches(
            tracks,
            samples,
            {"plain": make_least_squares_candidate(max_samples=99)},
            [3],
            [2],
        )


def test_design_products_peak_memory_does_not_scale_with_block_count():
    design = Design(2, (1,), ("x",), ("x",))
    peak_bytes = []
    block = {"first_idx": 0, "anchors": list(range(1, 401)), "x": [0.5] * 402}
    for n_blocks in (300, 3000):
        blocks = pa.RecordBatch.from_pylist([block] * n_blocks)
        tracemalloc.start()
        products = design.products(blocks)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert (products[0], products[-1]) == (400 * n_blocks, 100 * n_blocks)
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_forecast_limits_arrow_batch_size_and_aligns_predictions_with_samples(spark):
    track_lengths = {f"p{i}": 3 + i % 4 for i in range(300)}
    samples = cut_samples(
        Tracks.of(clean(telemetry(spark, *make_random_walks(track_lengths)))), 1, 1
    )
    models = {
        str(scale): LinearModel(1, 1, ("x", "z"), scale * np.eye(2), np.zeros(2))
        for scale in (1, 2)
    }
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    predictions_df = forecast(samples, models, "x[int(anchor - first_idx)] AS last_x")
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "16m"
    assert (
        collect_sorted_tuples(predictions_df, "pred_x = int(model) * last_x")
        == [(True,)] * 2 * samples.count()
    )
