"""Load saved training runs from a table of weights files and a table of their JSON reports.

A large report spans several rows with the same ``report_id``. Each row is a JSON object holding
part of the report's arrays.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from lanetrace.functions.fields import parse_run_fields, format_run_name
from lanetrace.functions.json_fields import (
    parse_json_object,
    extract_numbers,
    array_sum,
)
from lanetrace.models.weights import SavedModel, build_model_from_weights
from lanetrace.operators.joins import build_in_predicate, join_lookup
from lanetrace.operators.samples import HISTORY, HORIZON

log = logging.getLogger(__name__)

LINEAR_MODEL = "linear_regression"
RECURRENT_MODEL_MARKER = "lstm"

MODELS_AT_ONCE = 64

_IS_RUN = "h IS NOT NULL AND t IS NOT NULL AND model IS NOT NULL"
_PARSED_REPORT = parse_json_object(
    "body",
    "struct<training_size: variant, training_error: variant, "
    "validation_error: variant, test_error: variant>",
)
_IS_READABLE = f"{parse_json_object('body', 'struct<model_type: variant>')} IS NOT NULL"


def runs(models_df: DataFrame) -> DataFrame:
    """Select files named ``H_T_MODEL.pt`` and parse ``h``, ``t`` and ``model`` from the name."""
    return models_df.selectExpr("*", *parse_run_fields("file_name")).where(_IS_RUN)


def parse_report_metrics(reports_df: DataFrame) -> DataFrame:
    """Parse each row's ``training_size`` and three error arrays, which are empty if malformed."""
    parsed_df = reports_df.selectExpr(
        "report_id", "file_name", f"inline(array({_PARSED_REPORT}))"
    )
    error_columns = ("training_error", "validation_error", "test_error")
    return parsed_df.selectExpr(
        "report_id",
        "file_name",
        "try_cast(training_size AS BIGINT) AS training_size",
        *(f"{extract_numbers(name)} AS {name}" for name in error_columns),
    )


def join_runs_with_metrics(
    models_df: DataFrame, reports_df: DataFrame, required: Sequence[str] = ()
) -> DataFrame:
    """Join each run to the metrics of its latest parseable report, or nulls if it has none.

    Raises ``FileNotFoundError`` if a ``required`` file name has no matching run.
    """
    runs_df = runs(models_df).select("file_name", "h", "t", "model")
    if required:
        matched_rows = runs_df.where(
            build_in_predicate("file_name", required)
        ).collect()
        if missing := set(required) - {row.file_name for row in matched_rows}:
            raise FileNotFoundError(f"no saved model for {', '.join(sorted(missing))}")
    rank_expr = "row_number() OVER (PARTITION BY file_name ORDER BY saved_at DESC, report_id DESC)"
    valid_df = reports_df.where(f"endswith(file_name, '.json') AND {_IS_READABLE}")
    ranked_df = valid_df.selectExpr("report_id", f"{rank_expr} AS age")
    latest_df = join_lookup(
        reports_df, ranked_df.where("age = 1").drop("age"), "report_id", "left_semi"
    )

    def build_mean_expr(column: str) -> str:
        return f"try_divide(sum({array_sum(column)}), sum(size({column})))"

    weights_file_col = expr(r"regexp_replace(file_name, r'json\z', 'pt') AS file_name")
    metrics = parse_report_metrics(latest_df).groupBy(weights_file_col, "report_id")
    metrics = metrics.agg(
        expr("max(training_size) AS training_size"),
        expr(f"{build_mean_expr('training_error')} AS training_mse"),
        expr(f"{build_mean_expr('validation_error')} AS validation_mse"),
        expr("sum(size(test_error)) AS n_test"),
        expr(f"{build_mean_expr('test_error')} AS mean_test_error"),
    )
    return runs_df.join(metrics, "file_name", "left")


def run_problems(metrics_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """List runs without a report ('no_report') and malformed reports ('unreadable').

    ``metrics_df`` is the output of ``join_runs_with_metrics``.
    """
    no_report_df = metrics_df.where("report_id IS NULL")
    unreadable_df = reports_df.where(f"NOT ({_IS_READABLE})")
    return no_report_df.selectExpr(
        "'no_report' AS problem", "file_name", "report_id"
    ).union(
        unreadable_df.selectExpr("'unreadable' AS problem", "file_name", "report_id")
    )


def select_best_runs(
    metrics_df: DataFrame,
    places: int = 3,
    history: int = HISTORY,
    horizon: int = HORIZON,
) -> DataFrame:
    """Select the linear baseline and the top ``places`` recurrent runs by lowest test error."""
    family_expr = f"""CASE WHEN model = '{LINEAR_MODEL}' THEN 'linear'
        WHEN contains(model, '{RECURRENT_MODEL_MARKER}') AND mean_test_error IS NOT NULL
        THEN 'recurrent' END"""
    window_spec = (
        "PARTITION BY family ORDER BY round(mean_test_error, 9) NULLS LAST, file_name"
    )
    return (
        metrics_df.selectExpr("*", f"{family_expr} AS family")
        .where(f"h = {history} AND t = {horizon} AND family IS NOT NULL")
        .selectExpr(
            "family",
            f"row_number() OVER ({window_spec}) AS place",
            "file_name",
            "model",
            "mean_test_error",
        )
        .where(f"place <= {places}")
    )


def _iter_valid_models(rows: Iterable[Row]) -> Iterator[tuple[Row, SavedModel]]:
    for row in rows:
        try:
            yield row, build_model_from_weights(
                row.asDict(recursive=True), row.h, row.t
            )
        except ValueError as error:
            log.warning("%s is skipped as misshapen: %s", row.file_name, error)


def weights_file(model: str, history: int = HISTORY, horizon: int = HORIZON) -> str:
    """Return the name of a run's weights file."""
    return f"{format_run_name(history, horizon, model)}.pt"


def load_models(
    models_df: DataFrame, file_names: Sequence[str]
) -> dict[str, SavedModel]:
    """Load the given files, keyed by model name. Log and skip missing or malformed models."""
    rows = runs(models_df).where(build_in_predicate("file_name", file_names)).collect()
    for missing_file in sorted(set(file_names) - {row.file_name for row in rows}):
        log.warning("%s is absent", missing_file)
    models = {}
    for row, model in _iter_valid_models(rows):
        is_wrong_type = (
            row.model == LINEAR_MODEL
            if row.layers
            else RECURRENT_MODEL_MARKER in row.model
        )
        if is_wrong_type:
            log.warning(
                "%s is skipped as misshapen: it is another kind of model", row.file_name
            )
        else:
            models[row.model] = model
    return models


def load_models_in_batches(runs_df: DataFrame) -> Iterator[dict[str, SavedModel]]:
    """Yield the valid models from ``runs`` output in bounded batches, keyed by file name.

    Always yields a final batch, which may be empty.
    """
    batch = {}
    for row, model in _iter_valid_models(runs_df.toLocalIterator()):
        if len(batch) == MODELS_AT_ONCE:
            yield batch
            batch = {}
        batch[row.file_name] = model
    yield batch
