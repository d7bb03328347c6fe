"""The persisted table of cleaned telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanetrace.functions.literals import text
from lanetrace.plans.key_stats import KeyStatsCache
from lanetrace.schema import ALL_ROWS_FILTER, KEY, KEY_PARTS, TRACK_ORDER
from lanetrace.sources.tables import Table

CLEANED_NAME = "champs_cleaned"


class CleanedTable:
    """Cleaned telemetry, clustered for lookups by champion and by track.

    Rows are range partitioned and sorted by name, then key, then time. The key includes the name,
    so this sort order enables Parquet row group pruning for both kinds of lookup. A very long
    track can span multiple files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)
        self.key_stats = KeyStatsCache(spark, f"{path}/key_stats")

    def replace(self, rows: DataFrame, label: str = "all") -> None:
        """Overwrite the table with ``rows`` and invalidate the cached key counts."""
        sort_columns = ("name", KEY, *TRACK_ORDER)
        self.key_stats.clear()
        self.table.replace(
            rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
            label,
        )
        # A concurrent reader may have cached stale counts during the write.
        self.key_stats.clear()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.table.read()

    def champion(self, name: str) -> DataFrame:
        """Read the rows for one champion."""
        return self.read().where(f"name = {text(name)}")

    def track(self, key: str) -> DataFrame:
        """Read the rows for one track."""
        name = key.split("_", len(KEY_PARTS) - 1)[-1]
        return self.champion(name).where(f"{KEY} = {text(key)}")

    def key_counts(
        self, row_filter: str = ALL_ROWS_FILTER, refresh: bool = False
    ) -> DataFrame:
        """Return ``n_rows`` per key for rows matching ``row_filter``, caching the result."""
        return self.key_stats.counts(CLEANED_NAME, self.read, row_filter, refresh)
