"""Helpers for writing streams to tables.

Each job stores its table and checkpoint under one path and resumes from there on restart. By
default it processes the available data and stops; with an ``interval`` it keeps running. Jobs do
not use watermarks, because a recording can arrive arbitrarily late and must still be included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanetrace.sources.tables import KeyedTable, batch_label


@dataclass(frozen=True)
class StreamJob:
    """A started streaming ``query`` and a function to ``read`` its table's current snapshot."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def await_all(*jobs: StreamJob) -> None:
    """Wait for concurrent jobs to terminate. If one fails, stop the others."""
    active_queries = [job.query for job in jobs]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/progress")
        .trigger(**trigger)
        .start()
    )


def start_append_job(df: DataFrame, path: str, interval: str | None) -> StreamJob:
    """Append every row exactly once using Spark's built-in file sink."""
    table_path = f"{path}/rows"
    query = _start_query(
        df.writeStream.format("parquet").option("path", table_path), path, interval
    )
    return StreamJob(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(table_path)
    )


def for_each_batch(
    df: DataFrame,
    path: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` per micro-batch. Replays reuse the same label."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_label(batch_id))
    )
    return _start_query(writer.outputMode("update"), path, interval)


def start_upsert_job(
    updates_df: DataFrame, key_cols: Sequence[str], path: str, interval: str | None
) -> StreamJob:
    """Upsert the rows updated by a streaming aggregation in each micro-batch."""
    table = KeyedTable(updates_df.sparkSession, f"{path}/rows", key_cols)
    return StreamJob(
        for_each_batch(updates_df, path, interval, table.upsert), table.current
    )
