"""Cached row counts per track, so that sizing an experiment doesn't rescan the telemetry."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanetrace.functions.literals import text
from lanetrace.operators.joins import count_rows_per_key
from lanetrace.schema import ALL_ROWS_FILTER, KEY
from lanetrace.sources.tables import Table, create_small_dataframe


class KeyStatsCache:
    """Row counts per key, with one cache entry for each table name and row filter."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def counts(
        self,
        table_name: str,
        load_rows: Callable[[], DataFrame],
        row_filter: str = ALL_ROWS_FILTER,
        refresh: bool = False,
    ) -> DataFrame:
        """Return ``n_rows`` per key. ``load_rows`` is only called on a cache miss or refresh."""
        cache_key = json.dumps([table_name, row_filter])
        if refresh or cache_key not in self._table.labels:
            counts_df = count_rows_per_key(
                load_rows().where(row_filter), KEY
            ).selectExpr(
                f"{text(table_name)} AS table_name",
                f"{text(row_filter)} AS row_filter",
                "*",
            )
            self._table.put(counts_df, cache_key)
        return self._table.read(cache_key).select(KEY, "n_rows")

    def entries(self) -> DataFrame:
        """Return all cache entries."""
        if self._table.labels:
            return self._table.read()
        schema = f"table_name string, row_filter string, {KEY} string, n_rows bigint"
        return create_small_dataframe(self._table.spark, [], schema)

    def clear(self) -> None:
        """Remove all cache entries."""
        self._table.clear()
