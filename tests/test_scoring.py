"""Tests for saved models, their reports and forecast evaluation."""

import math
import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from lanetrace.models.weights import build_model_from_weights
from lanetrace.queries import scoring
from lanetrace.queries.catalog_sql import DECODED_NAMES
from lanetrace.queries.runs_sql import BEST_RUNS
from lanetrace.sources import saved_runs
from lanetrace.sources.tables import Table, read_table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    read_records,
    run_sql,
    collect_sorted_tuples,
)

LAYER = {"w_input": [[0.1, 0.2]] * 4, "w_hidden": [[0.3]] * 4, "bias": [0.0] * 4}
NETWORK = {"layers": [LAYER], "head_weights": [[1.0], [2.0]], "head_bias": [0.0, 0.0]}


def compute_expected_predictions(
    data_dir, model, split="test", history_length=80, horizon=20
):
    """Return each sample paired with a saved model's prediction, the label and the Euclidean error."""
    (weights,) = (
        row
        for row in read_records(data_dir, "saved_models")
        if row["file_name"] == f"{history_length}_{horizon}_{model}.pt"
    )
    samples = brute_force.load_samples(data_dir, split, history_length, horizon)
    predictions = brute_force.predict_with_saved_model(
        weights, brute_force.samples_to_arrays(samples)[0]
    )
    return [
        (sample, (*pred, *sample.label, math.dist(pred, sample.label)))
        for sample, pred in zip(samples, predictions)
    ]


@pytest.mark.parametrize(
    "damage",
    [
        {"head_bias": [0.0]},
        {"head_bias": [0.0, None]},
        {"head_weights": [[1.0], None]},
        {"head_weights": [[1.0], [math.inf]]},
        {"layers": []},
        {"layers": [None]},
        {"layers": [LAYER, LAYER]},
        {"layers": [{**LAYER, "w_hidden": [[0.3]] * 3 + [[0.3, 0.3]]}]},
    ],
)
def test_malformed_weights_are_rejected(damage):
    build_model_from_weights(NETWORK, 3, 1)
    with pytest.raises(ValueError):
        build_model_from_weights({**NETWORK, **damage}, 3, 1)


def test_missing_and_malformed_models_are_logged(spark, small_data_dir, caplog):
    models_df = read_table(spark, small_data_dir, "saved_models")
    malformed_df = models_df.selectExpr(
        "file_name", "layers", "head_weights", "slice(head_bias, 1, 1) AS head_bias"
    )
    assert (
        saved_runs.load_models(
            malformed_df, ["80_20_linear_regression.pt", "8_2_unheard_of.pt"]
        )
        == {}
    )
    assert (
        "unheard_of.pt is absent" in caplog.text
        and "regression.pt is skipped as misshapen" in caplog.text
    )


def test_runs_join_to_latest_valid_report(spark):
    file_names = [
        "8_2_a_0.1.pt",
        "8_2_b.pt",
        "0_2_c.pt",
        "10000_2_d.pt",
        "8_2_.pt",
        "8_2_e.PT",
        "8_2_f.pt\n",
    ]
    models_df = make_dataframe(
        spark, [(name,) for name in file_names], "file_name string"
    )
    bodies = [
        '{"test_error": [9]}',
        '{"test_error": [1, "2", null, 2e0], "training_error": 5}',
        '{"test_error": [',
    ]
    rows = [
        (report_id, "8_2_a_0.1.json", datetime(2024, 1, 1), body)
        for report_id, body in enumerate(bodies)
    ]
    reports_df = make_dataframe(
        spark,
        rows,
        "report_id bigint, file_name string, saved_at timestamp, body string",
    )
    assert collect_sorted_tuples(
        saved_runs.join_runs_with_metrics(models_df, reports_df, required=["8_2_b.pt"])
    ) == [
        ("8_2_a_0.1.pt", 8, 2, "a_0.1", 1, None, None, None, 2, 1.5),
        ("8_2_b.pt", 8, 2, "b", *[None] * 6),
    ]
    with pytest.raises(FileNotFoundError, match="8_2_z.pt"):
        saved_runs.join_runs_with_metrics(models_df, reports_df, required=["8_2_z.pt"])


def test_saved_recurrent_model_scores_every_sample(spark, small_data_dir, any_limits):
    expected = [
        (sample.key, sample.anchor, *result)
        for sample, result in compute_expected_predictions(
            small_data_dir, scoring.SCORED_RECURRENT_MODEL, None
        )
    ]
    assert_rows_equal(scoring.score_recurrent_model(spark, small_data_dir), expected)


def test_saved_runs_are_rescored_in_batches_and_ranked(
    spark, small_data_dir, monkeypatch, work_folder
):
    monkeypatch.setattr(saved_runs, "MODELS_AT_ONCE", 20)
    runs_by_window = defaultdict(list)
    for row in read_records(small_data_dir, "saved_models"):
        if name_match := re.fullmatch(r"(\d+)_(\d+)_(.+)\.pt", row["file_name"]):
            history_length, horizon = int(name_match[1]), int(name_match[2])
            errors = np.array(
                [
                    result[-1]
                    for _, result in compute_expected_predictions(
                        small_data_dir, name_match[3], "test", history_length, horizon
                    )
                ]
            )
            runs_by_window[history_length, horizon].append(
                (
                    name_match[0],
                    history_length,
                    horizon,
                    name_match[3],
                    len(errors),
                    np.mean(errors**2) / 2,
                    errors.mean(),
                )
            )
    expected = [
        (*run, rank)
        for runs in runs_by_window.values()
        for rank, run in enumerate(sorted(runs, key=lambda run: run[-1]), 1)
    ]
    assert_rows_equal(scoring.rescore_saved_runs(spark, small_data_dir), expected)
    skipped_files = {
        name
        for (name,) in collect_sorted_tuples(
            Table(spark, work_folder("skipped_runs"), "json").read()
        )
    }
    saved_files = {
        row["file_name"] for row in read_records(small_data_dir, "saved_models")
    }
    assert skipped_files and skipped_files == saved_files - {run[0] for run in expected}


def test_error_map_uses_best_model_per_family(spark, small_data_dir):
    expected = []
    for model in run_sql(
        small_data_dir, f"SELECT model FROM ({BEST_RUNS}) WHERE place = 1"
    )[0].to_pylist():
        scored = compute_expected_predictions(small_data_dir, model)
        max_error = max(result[-1] for _, result in scored)
        expected += [
            (
                model,
                sample.key,
                sample.anchor,
                *result[2:],
                abs(2 * result[-1] / max_error - 1),
            )
            for sample, result in scored
        ]
    assert_rows_equal(scoring.saved_model_error_map(spark, small_data_dir), expected)


def test_histogram_bins_recomputed_errors_for_each_best_model(spark, small_data_dir):
    expected = []
    for model in run_sql(small_data_dir, BEST_RUNS)["model"].to_pylist():
        errors = [
            result[-1]
            for _, result in compute_expected_predictions(small_data_dir, model)
        ]
        counts, edges = np.histogram(errors, bins=50)
        expected += [
            (model, i + 1, edges[i], edges[i + 1], n) for i, n in enumerate(counts)
        ]
    assert_rows_equal(scoring.error_histogram(spark, small_data_dir), expected)


def test_best_and_worst_forecasts_include_histories(spark, small_data_dir):
    expected = []
    for model in scoring.EXAMPLE_MODELS:
        for side, sign in (("best", 1), ("worst", -1)):
            ranked = sorted(
                compute_expected_predictions(small_data_dir, model),
                key=lambda scored: sign * scored[1][-1],
            )
            for rank, (sample, result) in enumerate(ranked[:5], 1):
                expected.append(
                    (
                        model,
                        side,
                        rank,
                        sample.key,
                        sample.anchor,
                        sample.history.tolist(),
                        *result,
                    )
                )
    assert_rows_equal(scoring.best_and_worst_forecasts(spark, small_data_dir), expected)


def test_random_forecast_example_matches_reference_and_depends_on_seed(
    spark, small_data_dir
):
    examples = collect_sorted_tuples(
        scoring.random_forecast_example(spark, small_data_dir)
    )
    assert tuple(row[0] for row in examples) == scoring.EXAMPLE_MODELS
    for model, n_samples, key, anchor, *actual in examples:
        scored = {
            (sample.key, sample.anchor): result
            for sample, result in compute_expected_predictions(small_data_dir, model)
        }
        assert (n_samples, *actual) == pytest.approx(
            (len(scored), *scored[key, anchor])
        )
    assert (
        collect_sorted_tuples(scoring.random_forecast_example(spark, small_data_dir))
        == examples
    )
    assert (
        collect_sorted_tuples(
            scoring.random_forecast_example(spark, small_data_dir, seed=1)
        )
        != examples
    )


def test_replay_frames_include_bounds_and_caption_for_each_forecast(spark, data_dir):
    decoded_by_name = {
        row["name"]: row for row in run_sql(data_dir, DECODED_NAMES).to_pylist()
    }
    expected = []
    for sample, result in compute_expected_predictions(data_dir, "linear_regression"):
        points = np.vstack([sample.history, result[:2], sample.label])
        (low, left), (high, right) = points.min(axis=0) - 0.1, points.max(axis=0) + 0.1
        last_row = sample.rows[-1] | decoded_by_name[sample.rows[-1]["name"]]
        metadata = (last_row[column] for column in ("time", "hp", "code", "icon_file"))
        expected.append(
            (sample.key, sample.anchor, *result[:2], left, right, low, high, *metadata)
        )
    frames_df = scoring.forecast_replay_frames(spark, data_dir)
    assert_rows_equal(frames_df.drop("caption"), expected)
    for caption, *values in collect_sorted_tuples(
        frames_df, "caption", "time", "hp", "code"
    ):
        caption_match = re.fullmatch(
            "time: {0}, hp: {0}, normalized_name: {0}".format(r"(nan|-?\d+\.\d\d)"),
            caption,
        )
        np.testing.assert_allclose(
            np.float64(caption_match.groups()), np.array(values, float), atol=0.00501
        )


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors_by_name = defaultdict(list)
    for sample, result in compute_expected_predictions(
        data_dir, "linear_regression", None
    ):
        errors_by_name[sample.rows[0]["name"]].append(result[-1])
    estimates = collect_sorted_tuples(scoring.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (name, len(errors)) for name, errors in errors_by_name.items()
    )
    for name, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n + 1), n)
            assert (
                sorted(errors_by_name[name])[min_rank - 1] - 1e-12
                <= estimate
                <= sorted(errors_by_name[name])[max_rank - 1] + 1e-12
            )
