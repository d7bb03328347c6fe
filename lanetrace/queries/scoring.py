"""Queries that score saved forecasting models and analyze their errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lanetrace.functions.fields import NAME_IN_KEY
from lanetrace.models.scoring import (
    replicate_per_model,
    forecast,
    explode_predictions,
    add_predictions,
)
from lanetrace.operators import evaluation
from lanetrace.operators.champions import build_champion_codes
from lanetrace.operators.joins import join_lookup
from lanetrace.operators.keys import filter_by_splits
from lanetrace.operators.roles import get_role_assignments
from lanetrace.operators.samples import Samples, value_at_anchor, cut_samples
from lanetrace.operators.zones import compute_zone_dwell
from lanetrace.plans.rescoring import rank_runs, compute_run_errors, find_skipped_files
from lanetrace.queries.inputs import read_champions, read_models, read_tracks
from lanetrace.queries.runs import best_saved_models
from lanetrace.schema import KEY
from lanetrace.session import checkpoint, new_work_folder
from lanetrace.sources.saved_runs import LINEAR_MODEL, load_models, runs
from lanetrace.sources.tables import Table, read_table

SCORED_RECURRENT_MODEL = "lstm_lr_0.001_bs_128_dr_0.2"
EXAMPLE_MODELS = (LINEAR_MODEL, "lstm_lr_0.0001_bs_64_dr_0.2")

_FORECAST_COLUMNS = ("pred_x", "pred_z", "true_x", "true_z", "error")


def _read_test_samples(
    spark: SparkSession, data_dir: str, *context_columns: str
) -> Samples:
    tracks, _ = filter_by_splits(read_tracks(spark, data_dir), ["test"])
    return cut_samples(tracks, context=context_columns)


def score_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved linear model's forecast and error for every sample."""
    samples = cut_samples(read_tracks(spark, data_dir))
    return forecast(samples, read_models(spark, data_dir, LINEAR_MODEL)).drop("model")


def score_recurrent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved recurrent model's forecast and error for every sample."""
    samples = cut_samples(read_tracks(spark, data_dir))
    return forecast(samples, read_models(spark, data_dir, SCORED_RECURRENT_MODEL)).drop(
        "model"
    )


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for every saved linear model on each dataset split."""
    runs_df = runs(read_table(spark, data_dir, "saved_models"))
    linear_runs_df = runs_df.where(f"model = '{LINEAR_MODEL}' AND size(layers) = 0")
    errors_df = compute_run_errors(
        read_tracks(spark, data_dir), linear_runs_df, ["train", "test", "unused"]
    )
    return errors_df.select(
        "file_name", "split", "h", "t", "n_samples", "mse", "mean_error", "max_error"
    )


def rescore_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models on the current test split and write a report of skipped files."""
    saved_models_df = read_table(spark, data_dir, "saved_models")
    ranking_df = rank_runs(read_tracks(spark, data_dir), runs(saved_models_df))
    skipped_table = Table(spark, new_work_folder(spark, "skipped_runs"), "json")
    skipped_table.replace(find_skipped_files(saved_models_df, ranking_df))
    return ranking_df


def forecast_error_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the linear model's errors by role and game minute."""
    tracks = read_tracks(spark, data_dir)
    models = read_models(spark, data_dir, LINEAR_MODEL)
    samples = cut_samples(tracks, context=["time"])
    forecasts_df = forecast(samples, models, f"{value_at_anchor('time')} AS time")
    return evaluation.error_by_role(
        forecasts_df, get_role_assignments(compute_zone_dwell(tracks.rows))
    )


def forecast_error_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of the linear model's errors, binned by true position."""
    return evaluation.error_grid(score_linear_model(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the linear model's error for each champion."""
    errors_df = score_linear_model(spark, data_dir).selectExpr(
        f"{NAME_IN_KEY} AS name", "error"
    )
    return evaluation.error_quantiles(errors_df, "name")


def _forecast_with_best_models(
    spark: SparkSession, data_dir: str, places: int
) -> DataFrame:
    top_runs = best_saved_models(spark, data_dir).where(f"place <= {places}").collect()
    saved_models_df = read_table(spark, data_dir, "saved_models")
    models = load_models(saved_models_df, [run.file_name for run in top_runs])
    return forecast(_read_test_samples(spark, data_dir), models)


def saved_model_error_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error at each true position for the linear and best recurrent models."""
    forecasts_df = _forecast_with_best_models(spark, data_dir, places=1)
    return evaluation.error_weights(forecasts_df.drop("pred_x", "pred_z"))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin errors on the current test split for the linear and top three recurrent models."""
    return evaluation.model_histograms(
        _forecast_with_best_models(spark, data_dir, places=3)
    )


def best_and_worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example model's five best and five worst test forecasts, with input histories."""
    samples = _read_test_samples(spark, data_dir).saved()
    models = read_models(spark, data_dir, *EXAMPLE_MODELS)
    extremes_df = evaluation.extreme_forecasts(forecast(samples, models))
    examples_df = evaluation.with_histories(checkpoint(extremes_df), samples)
    return examples_df.select(
        "model", "side", "place", KEY, "anchor", "history", *_FORECAST_COLUMNS
    )


def random_forecast_example(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return one random test forecast per example model, scoring only the selected samples."""
    models = read_models(spark, data_dir, *EXAMPLE_MODELS)
    sampled = evaluation.draw_one(
        replicate_per_model(_read_test_samples(spark, data_dir), models), "model", seed
    )
    forecasts_df = explode_predictions(add_predictions(sampled, models), "n_samples")
    return forecasts_df.select("model", "n_samples", KEY, "anchor", *_FORECAST_COLUMNS)


def forecast_replay_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replay frame for each test forecast: prediction, viewport, caption and icon."""
    context_exprs = (
        f"{value_at_anchor(column)} AS {column}" for column in ("time", "hp")
    )
    samples = _read_test_samples(spark, data_dir, "time", "hp")
    models = read_models(spark, data_dir, LINEAR_MODEL)
    forecasts_df = forecast(samples, models, *context_exprs, *evaluation.HISTORY_EXTENT)
    codes_df = build_champion_codes(read_champions(spark, data_dir))
    with_name_df = forecasts_df.withColumn("name", expr(NAME_IN_KEY))
    frames_df = evaluation.replay_frames(join_lookup(with_name_df, codes_df, "name"))
    viewport_columns = ("view_left", "view_right", "view_low", "view_high")
    return frames_df.select(
        KEY,
        "anchor",
        "pred_x",
        "pred_z",
        *viewport_columns,
        "time",
        "hp",
        "code",
        "icon_file",
        "caption",
    )
