"""Queries that backfill the streaming jobs from stored tables and return their final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanetrace.queries.inputs import read_models
from lanetrace.queries.preparation import FIXED_COLUMNS
from lanetrace.schema import MOVEMENT_SCHEMA, TELEMETRY_SCHEMA
from lanetrace.session import new_work_folder
from lanetrace.sources.captures import PACKED_SCHEMA, decode_sources
from lanetrace.sources.saved_runs import LINEAR_MODEL
from lanetrace.sources.tables import read_table, create_small_dataframe, table_path
from lanetrace.streaming import forecasts, ingest, summaries
from lanetrace.streaming.jobs import StreamJob
from lanetrace.streaming.live_view import follow_captures
from lanetrace.streaming.replay import replay_as_stream


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamJob],
    *job_args,
    schema: str = MOVEMENT_SCHEMA,
) -> DataFrame:
    work_dir = new_work_folder(spark, start_job.__name__)
    telemetry_df = replay_as_stream(
        spark, table_path(data_dir, "champs"), schema, f"{work_dir}/arrivals"
    )
    return start_job(telemetry_df, *job_args, work_dir).result()


def _backfill_with_linear_model(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamJob], schema: str
) -> DataFrame:
    models = read_models(spark, data_dir, LINEAR_MODEL)
    if not models:
        return create_small_dataframe(spark, [], schema)
    return _run_backfill(spark, data_dir, start_job, models[LINEAR_MODEL])


def _replay_captures(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    packed_path = table_path(data_dir, "capture_files")
    return decode_sources(
        replay_as_stream(spark, packed_path, PACKED_SCHEMA, f"{work_dir}/arrivals")
    )


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined table incrementally from a stream of recording files."""
    work_dir = new_work_folder(spark, "ingest_captures")
    return ingest.ingest_captures(
        _replay_captures(spark, data_dir, work_dir), work_dir
    ).result()


def stream_captures_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's latest position and forecast from a stream of recording files."""
    work_dir = new_work_folder(spark, "follow_captures")
    model = read_models(spark, data_dir, LINEAR_MODEL).get(LINEAR_MODEL)
    return follow_captures(
        _replay_captures(spark, data_dir, work_dir), model, work_dir
    ).result()


def stream_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table from streaming telemetry, using fixed scale factors."""
    responses_df = read_table(spark, data_dir, "champion_responses")
    cleaned_df = _run_backfill(
        spark, data_dir, ingest.append_cleaned, responses_df, schema=TELEMETRY_SCHEMA
    )
    return cleaned_df.select(*FIXED_COLUMNS)


def stream_track_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's row count, time range and latest position from streaming telemetry."""
    return _run_backfill(spark, data_dir, summaries.follow_track_state).drop(
        "last_row_id"
    )


def stream_zone_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's rows per zone and game minute from streaming telemetry."""
    return _run_backfill(spark, data_dir, summaries.follow_zone_minutes)


def stream_track_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player a role, updating it as rows for their game arrive."""
    return _run_backfill(spark, data_dir, summaries.follow_roles)


def stream_live_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved linear model's forecast from each player's latest 80 rows."""
    return _backfill_with_linear_model(
        spark, data_dir, forecasts.follow_forecasts, forecasts.LIVE_FORECAST_SCHEMA
    )


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved linear model's errors per track, updating them as true positions arrive."""
    return _backfill_with_linear_model(
        spark, data_dir, forecasts.follow_forecast_errors, forecasts.TRACK_ERROR_SCHEMA
    )
