"""Tests for the recurrent network, its distributed training and saved experiments."""

import threading
import time
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from lanetrace.models import lstm, recurrent
from lanetrace.models.key_batches import fit_in_batches
from lanetrace.models.plug_ins import Candidate
from lanetrace.models.recurrent import RecurrentSettings, SmallNetwork, train_recurrent
from lanetrace.models.weights import load_model, save_model
from lanetrace.operators.cleaning import clean
from lanetrace.operators.samples import cut_samples
from lanetrace.operators.tracks import Tracks
from lanetrace.queries import runs
from lanetrace.sources.saved_runs import load_models
from lanetrace.sources.tables import Table
from tests.brute_force import samples_to_arrays, mse, load_samples
from tests.support import telemetry, collect_sorted_tuples, make_random_walks

TINY_SETTINGS = RecurrentSettings(units=3, epochs=4, batch_size=16, learning_rate=0.02)


@pytest.fixture
def rows(spark):
    return clean(telemetry(spark, *make_random_walks({f"p{i}": 40 for i in range(10)})))


@pytest.fixture
def samples(rows):
    return cut_samples(Tracks.of(rows), 4, 2)


@pytest.fixture
def multiplied(monkeypatch):
    """Record the operands of each np.matmul call made by the layers, in call order."""
    operands, original_matmul = [], np.matmul

    def record_matmul(left, right, out):
        operands.append((left, right))
        return original_matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", record_matmul)
    return operands


@pytest.mark.parametrize("dropout", [0, 0.4])
def test_gradients_match_finite_differences(dropout):
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.5, shape) for shape in ((12, 6), (12, 7), (2, 4))]
    histories = rng.random((5, 4, 2))
    labels = rng.random((5, 2))
    backpropagate = lstm.Backpropagation(weights, dropout)

    def evaluate():
        return backpropagate(histories, labels, np.random.default_rng(1))

    loss, gradients = evaluate()
    loss_without_dropout = mse(
        lstm.predict(weights[:-1], weights[-1], histories), labels
    )
    assert (loss == pytest.approx(loss_without_dropout)) == (dropout == 0)
    for matrix, gradient in zip(weights, gradients):
        for index in np.ndindex(matrix.shape):
            matrix[index] += 1e-7
            assert (evaluate()[0] - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            matrix[index] -= 1e-7


def test_truncating_vanishing_gradients_matches_full_backpropagation(monkeypatch):
    rng = np.random.default_rng(0)
    weights = [
        rng.uniform(-0.3, 0.3, shape).astype("f")
        for shape in ((32, 11), (32, 17), (2, 9))
    ]
    batch = rng.random((16, 80, 2), "f"), rng.random((16, 2), "f")

    def compute_gradient():
        _, layer_gradients = lstm.Backpropagation(weights, 0.2)(
            *batch, np.random.default_rng(1)
        )
        return np.concatenate(layer_gradients, axis=None)

    truncated = compute_gradient()
    monkeypatch.setattr(lstm._UnrolledLayer, "carried", lambda self: 1.0)
    np.testing.assert_allclose(
        truncated, compute_gradient(), atol=1e-7 * np.abs(truncated).max()
    )


@pytest.mark.parametrize("count", [1, 8, 37])
def test_inference_matches_training_forward_pass_without_training_buffers(
    monkeypatch, count
):
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, 0.5, shape) for shape in ((12, 6), (20, 9), (8, 8), (2, 3))
    ]
    histories = rng.random((count, 6, 2))
    with monkeypatch.context() as patch:
        patch.delattr(lstm, "_Step")
        patch.setattr(lstm, "_BYTES_AT_ONCE", 256)
        predictions = lstm.predict(weights[:-1], weights[-1], histories)
    assert lstm.Backpropagation(weights, 0)(histories, predictions, rng)[0] < 1e-28


def test_training_buffer_memory_stays_bounded_across_batch_sizes():
    rng = np.random.default_rng(0)
    units = 32
    steps = 80
    shapes = (4 * units, units + 3), (4 * units, 2 * units + 1), (2, units + 1)
    weights = [rng.uniform(-0.2, 0.2, shape).astype("f") for shape in shapes]
    histories = rng.random((64, steps, 2), "f")
    labels = rng.random((64, 2), "f")

    def compute_gradient(backpropagate, batch_slice):
        _, layer_gradients = backpropagate(
            histories[batch_slice], labels[batch_slice], np.random.default_rng(1)
        )
        return np.concatenate(layer_gradients, axis=None)

    reused_backprop = lstm.Backpropagation(weights, 0.2)
    batch_slices = (slice(64), slice(63), slice(1, 64))
    tracemalloc.start()
    try:
        gradients = [
            compute_gradient(reused_backprop, batch_slice)
            for batch_slice in batch_slices
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    hidden_state_bytes = 2 * steps * units * len(labels) * labels.itemsize
    assert peak_bytes < 10 * hidden_state_bytes
    for batch_slice, actual in zip(batch_slices, gradients):
        np.testing.assert_array_equal(
            actual, compute_gradient(lstm.Backpropagation(weights, 0.2), batch_slice)
        )


@pytest.mark.parametrize("steps, fades", [(5, False), (200, True)])
def test_weight_gradients_accumulate_per_layer_after_backward_pass(
    multiplied, steps, fades
):
    rng = np.random.default_rng(0)
    layer_shapes = [(32, 11), (32, 17)]
    weights = [
        rng.uniform(-0.3, 0.3, shape).astype("f") for shape in (*layer_shapes, (2, 9))
    ]
    batch = rng.random((6, steps, 2), "f"), rng.random((6, 2), "f")
    lstm.Backpropagation(weights, 0.2)(*batch, rng)

    shapes = [(len(left), right.shape[1]) for left, right in multiplied[2 * steps :]]
    backward_steps = shapes.count((8, 6))
    assert backward_steps > 0 and (backward_steps < steps) == fades
    assert (
        shapes
        == backward_steps * [(16, 6), (8, 6)]
        + backward_steps * layer_shapes[:1]
        + backward_steps * layer_shapes[1:]
    )


def test_wide_layer_backward_pass_uses_up_to_date_contiguous_weights(
    multiplied, monkeypatch
):
    rng = np.random.default_rng(0)
    shapes = ((512, 131), (512, 257), (2, 129))
    weights = [rng.uniform(-0.1, 0.1, shape).astype("f") for shape in shapes]
    batch = rng.random((80, 4, 2), "f"), rng.random((80, 2), "f")

    def compute_gradient(backpropagate):
        return np.concatenate(
            backpropagate(*batch, np.random.default_rng(1))[1], axis=None
        )

    reused_backprop = lstm.Backpropagation(weights, 0.2)
    compute_gradient(reused_backprop)
    for matrix in weights:
        matrix *= -2
    actual = compute_gradient(reused_backprop)
    assert multiplied and all(left.flags.c_contiguous for left, _ in multiplied)
    monkeypatch.setattr(lstm, "_LARGE_PRODUCT", np.inf)
    gradient_from_views = compute_gradient(lstm.Backpropagation(weights, 0.2))
    np.testing.assert_allclose(
        actual, gradient_from_views, atol=1e-7 * np.abs(actual).max()
    )


def test_models_trained_together_stop_early_independently(spark, samples, tmp_path):
    model_settings = {
        "eager": replace(TINY_SETTINGS, cutoff_loss=10.0, dropout=0.5),
        "patient": replace(TINY_SETTINGS, epochs=2),
    }
    joint_runs = train_recurrent(samples, model_settings, str(tmp_path))
    assert {name: len(run.losses) for name, run in joint_runs.items()} == {
        "eager": 1,
        "patient": 2,
    }
    standalone_run = train_recurrent(
        samples, {"alone": model_settings["patient"]}, str(tmp_path)
    )["alone"]
    np.testing.assert_allclose(
        joint_runs["patient"].state, standalone_run.state, atol=1e-6
    )

    save_model(spark, f"{tmp_path}/model", standalone_run.model, {"units": 3})
    reloaded, settings = load_model(spark, f"{tmp_path}/model")
    histories = np.random.default_rng(0).random((7, 4, 2), np.float32)
    np.testing.assert_array_equal(
        reloaded.predict(histories), standalone_run.model.predict(histories)
    )
    assert settings == {"units": 3}


def test_training_on_empty_input_returns_no_models(samples, tmp_path):
    assert (
        train_recurrent(
            samples.where("n_rows > 99"), {"m": TINY_SETTINGS}, str(tmp_path)
        )
        == {}
    )


def test_fits_one_network_per_track_batch(rows, samples):
    network = Candidate(
        lambda h, t: SmallNetwork(RecurrentSettings(8, 15, 16, 0.02, 0.0))
    )
    fits = fit_in_batches(
        Tracks.of(rows), samples, {"net": network}, [3], [2], keys_per_batch=4
    )
    errors = collect_sorted_tuples(fits.errors(), "batch_no", "validation_mse")
    assert [batch_no for batch_no, _ in errors] == [0, 1] and all(
        error < 0.002 for _, error in errors
    )
    losses = fits.model(1, "net", 3, 2).estimator.losses
    assert len(losses) == 15 and losses[-1].loss < losses[0].loss / 5
