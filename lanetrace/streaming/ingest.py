"""Append-only streams: recordings to the combined table, telemetry to the cleaned table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators.champions import champion_ids, parse_champion_records
from lanetrace.operators.cleaning import clean
from lanetrace.operators.joins import Dimension
from lanetrace.operators.normalization import scale_fixed
from lanetrace.schema import MERGE_COLUMNS, telemetry_ddl
from lanetrace.sources import captures, files
from lanetrace.streaming.jobs import StreamJob, start_append_job, await_all

COMBINED_SCHEMA = f"path string, file_row bigint, {telemetry_ddl(MERGE_COLUMNS)}"


@dataclass(frozen=True)
class IngestJob:
    """A decoding job whose staging table feeds the ``rows`` and ``unusable`` append jobs."""

    decoding: StreamJob
    rows: StreamJob
    unusable: StreamJob

    def result(self) -> DataFrame:
        """Wait for the jobs to terminate, then read the combined table."""
        await_all(self.decoding, self.rows, self.unusable)
        return self.rows.read()


def ingest_captures(
    decoded_df: DataFrame, path: str, interval: str | None = None
) -> IngestJob:
    """Append the rows of each recording from ``read_recording_stream`` exactly once.

    The combined table is written to ``rows`` under ``path`` and contains only telemetry.
    """
    spark = decoded_df.sparkSession
    staging_path = f"{path}/decoded"
    if not interval and files.exists(spark, staging_path):
        # Spark stops a Python source after one batch, which may be a replay of an interrupted one.
        await_all(start_append_job(decoded_df, staging_path, interval))
    decoding_job = start_append_job(decoded_df, staging_path, interval)
    if not interval:
        await_all(decoding_job)
    staged_df = spark.readStream.schema(decoded_df.schema).parquet(
        f"{staging_path}/rows"
    )
    return IngestJob(
        decoding_job,
        start_append_job(captures.get_usable_rows(staged_df), path, interval),
        start_append_job(
            captures.get_unusable_files(staged_df), f"{path}/unusable", interval
        ),
    )


def read_ingested_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the combined table of the ingest job at ``path`` as a stream for downstream jobs.

    ``row_id`` is a struct of ``path`` and ``file_row``. It sorts in the same order as the IDs from
    a batch merge, regardless of which files arrive later.
    """
    read_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream_df = (
        spark.readStream.schema(COMBINED_SCHEMA)
        .options(**read_options)
        .parquet(f"{path}/rows")
    )
    return stream_df.selectExpr("struct(path, file_row) AS row_id", *MERGE_COLUMNS)


def append_cleaned(
    telemetry: DataFrame,
    responses_df: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamJob:
    """Clean, key and scale incoming telemetry. Champion IDs are fixed when the job starts."""
    champion_dim = Dimension.of(champion_ids(parse_champion_records(responses_df)))
    return start_append_job(scale_fixed(clean(telemetry), champion_dim), path, interval)
