"""Temporary storage for a job's large intermediate tables."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lanetrace.session import (
    SHUFFLE_CLEANUP_CONF,
    set_default_conf,
    checkpoint,
    new_work_folder,
)
from lanetrace.sources import files


class Workspace:
    """A temporary subdirectory of the shared directory, deleted when the ``with`` block exits.

    Materialized tables survive executor loss and, unlike checkpoints, are compressed and columnar.
    Because each step reads materialized data, Spark can release its shuffle files as soon as it
    finishes. Call ``session.checkpoint`` inside the block on any DataFrame needed afterwards.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark, "workspace")
        self._numbers = count()
        self._checkpoints: list[str] = []

    def __enter__(self) -> Workspace:
        set_default_conf(self._spark, SHUFFLE_CLEANUP_CONF)
        return self

    def __exit__(self, *error) -> None:
        for folder in (self._folder, *self._checkpoints):
            fs, hadoop_path = files.get_hadoop_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return an unused path in this workspace."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back."""
        path = self.new_path()
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(files.escape_glob(path))

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Like ``store``, but preserves partitioning and is suited to large binary values."""
        checkpointed_df = checkpoint(df)
        self._checkpoints.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed_df
