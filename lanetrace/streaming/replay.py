"""Backfill a streaming job by replaying a table in a few bounded micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from lanetrace.sources.tables import Table

_FILES_PER_BATCH = 3


def replay_as_stream(
    spark: SparkSession,
    table_path: str,
    schema: str,
    staging_path: str,
    n_batches: int = 3,
) -> DataFrame:
    """Stream a Parquet table's rows unchanged in about ``n_batches`` micro-batches.

    Each batch consists of whole files. A table with enough files is read in place; otherwise, the
    columns in ``schema`` are first copied into smaller files under ``staging_path``.
    """
    df = spark.read.schema(schema).parquet(table_path)
    if len(df.inputFiles()) < n_batches:
        rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_BATCH))
        staging_table = Table(
            spark, staging_path, options={"maxRecordsPerFile": str(rows_per_file)}
        )
        if table_path not in staging_table.labels:
            staging_table.replace(df, label=table_path)
        df = staging_table.read()
        table_path = staging_table.folders[0]
    files_per_batch = math.ceil(len(df.inputFiles()) / n_batches)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(table_path)
    )
