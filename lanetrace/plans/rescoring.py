"""Evaluate saved forecasters using their stored reports or by rescoring on current tracks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lanetrace.functions.fields import parse_run_fields
from lanetrace.models.scoring import forecast_all_anchors
from lanetrace.operators.evaluation import error_summary
from lanetrace.operators.keys import filter_by_splits
from lanetrace.operators.samples import build_sample_blocks
from lanetrace.operators.tracks import Tracks
from lanetrace.session import checkpoint
from lanetrace.sources.saved_runs import (
    load_models_in_batches,
    run_problems,
    join_runs_with_metrics,
)
from lanetrace.sources.tables import Table


def load_runs(
    saved_models: DataFrame,
    reports: DataFrame,
    problems_path: str,
    required: Sequence[str] = (),
) -> DataFrame:
    """Join runs to their metrics and record missing or unreadable reports at ``problems_path``."""
    metrics = checkpoint(join_runs_with_metrics(saved_models, reports, required))
    Table(metrics.sparkSession, problems_path, "json").replace(
        run_problems(metrics, reports)
    )
    return metrics


def compute_run_errors(
    tracks: Tracks, runs: DataFrame, splits: Sequence[str]
) -> DataFrame:
    """Compute error metrics for each valid run on each given split, using the run's own h and t.

    Sample blocks are built once per batch of runs, sized for its maximum history and horizon.
    """
    tracks, split_expr = filter_by_splits(tracks, splits)
    summaries = []
    for models in load_models_in_batches(runs):
        max_history = max((model.history for model in models.values()), default=1)
        max_horizon = max((model.horizon for model in models.values()), default=1)
        blocks = build_sample_blocks(tracks, max_history, max_horizon).with_column(
            "split", split_expr
        )
        forecasts = forecast_all_anchors(blocks, models, "split")
        summaries.append(checkpoint(error_summary(forecasts, ["model", "split"])))
    errors_df = reduce(DataFrame.union, summaries).withColumnRenamed(
        "model", "file_name"
    )
    return errors_df.selectExpr("*", *parse_run_fields("file_name"))


def rank_runs(tracks: Tracks, runs: DataFrame) -> DataFrame:
    """Return each run's test errors and its rank (``place``) among runs with the same h and t."""
    rank_expr = (
        "row_number() OVER (PARTITION BY h, t ORDER BY round(mean_error, 9), file_name)"
    )
    return compute_run_errors(tracks, runs, ["test"]).selectExpr(
        "file_name",
        "h",
        "t",
        "model",
        "n_samples",
        "mse",
        "mean_error",
        f"{rank_expr} AS place",
    )


def find_skipped_files(saved_models: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the model files left unscored due to an invalid name, invalid shape or no samples."""
    return saved_models.select("file_name").join(scores, "file_name", "left_anti")
