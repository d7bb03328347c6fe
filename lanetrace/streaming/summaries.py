"""Streaming per-track summaries. Rows are partially aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.functions.numbers import GAME_MINUTE
from lanetrace.operators.cleaning import clean
from lanetrace.operators.zones import compute_zone_dwell
from lanetrace.plans.roles import RoleTable
from lanetrace.schema import KEY
from lanetrace.streaming.jobs import StreamJob, for_each_batch, start_upsert_job


def follow_track_state(
    telemetry: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Maintain each track's row count, time span and latest position.

    Late-arriving rows never overwrite a more recent position.
    """
    state_df = (
        clean(telemetry)
        .where(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(time) AS first_time"),
            expr(
                "max(struct(time AS last_time, row_id AS last_row_id, pos_x, pos_z)) latest"
            ),
        )
        .select("*", "latest.*")
        .drop("latest")
    )
    return start_upsert_job(state_df, [KEY], path, interval)


def follow_zone_minutes(
    telemetry: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Maintain per-zone row counts for each track and game minute."""
    counts_df = compute_zone_dwell(
        clean(telemetry), by=[KEY, f"{GAME_MINUTE} AS game_minute"]
    )
    return start_upsert_job(
        counts_df.drop("first_row_id"), [KEY, "game_minute"], path, interval
    )


def follow_roles(
    telemetry: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Maintain each track's role. A game has roles only while it has exactly ten tracks."""
    role_table = RoleTable(telemetry.sparkSession, path)
    return StreamJob(
        for_each_batch(telemetry, path, interval, role_table.apply), role_table.read
    )
