"""Streaming pipeline from incoming recordings to each player's latest position and forecast."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanetrace.models.scoring import Model
from lanetrace.schema import KEY
from lanetrace.streaming.forecasts import follow_forecasts
from lanetrace.streaming.ingest import IngestJob, ingest_captures, read_ingested_stream
from lanetrace.streaming.jobs import StreamJob, await_all
from lanetrace.streaming.summaries import follow_track_state


@dataclass(frozen=True)
class LiveView:
    """An ingest job and the downstream jobs that consume its combined table."""

    ingest: IngestJob
    state: StreamJob
    forecasts: StreamJob | None

    def read(self) -> DataFrame:
        """Return each track's row count, latest row and forecast (null for short tracks)."""
        tracks_df = self.state.read().selectExpr(
            KEY,
            "n_rows",
            "last_row_id.path AS last_path",
            "last_row_id.file_row AS last_file_row",
            "last_time",
            "pos_x",
            "pos_z",
        )
        if self.forecasts is None:
            return tracks_df.selectExpr(
                "*", "double(NULL) AS pred_x", "double(NULL) AS pred_z"
            )
        return tracks_df.join(
            self.forecasts.read().select(KEY, "pred_x", "pred_z"), KEY, "left"
        )

    def result(self) -> DataFrame:
        """Wait for all jobs to terminate, then read the view."""
        downstream_jobs = filter(None, (self.state, self.forecasts))
        await_all(
            self.ingest.decoding,
            self.ingest.rows,
            self.ingest.unusable,
            *downstream_jobs,
        )
        return self.read()


def follow_captures(
    decoded_df: DataFrame,
    model: Model | None,
    path: str,
    interval: str | None = None,
    n_batches: int = 3,
) -> LiveView:
    """Ingest the output of ``read_recording_stream`` and start the downstream jobs.

    Tracks are ordered by time, path and file row. Each job has its own checkpoint under ``path``.
    Without a model, only positions are tracked. Without an ``interval``, the stages run
    sequentially and a full combined table is processed in about ``n_batches`` micro-batches.
    """
    ingest_job = ingest_captures(decoded_df, path, interval)
    files_per_batch = None
    if not interval:
        files_per_batch = math.ceil(len(ingest_job.result().inputFiles()) / n_batches)
    stream_df = read_ingested_stream(decoded_df.sparkSession, path, files_per_batch)
    return LiveView(
        ingest_job,
        follow_track_state(stream_df, f"{path}/state", interval),
        model
        and follow_forecasts(stream_df, model, f"{path}/forecasts", interval=interval),
    )
