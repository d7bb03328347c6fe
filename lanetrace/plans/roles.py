"""Persist roles as a column of the cleaned table or in an incrementally updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanetrace.functions.numbers import fingerprint
from lanetrace.operators.cleaning import clean
from lanetrace.operators.joins import filter_by_changed_keys
from lanetrace.operators.roles import (
    compute_role_distribution,
    assign_track_roles,
    with_roles,
)
from lanetrace.operators.zones import merge_dwell, compute_zone_dwell
from lanetrace.plans.cleaned_table import CleanedTable
from lanetrace.schema import KEY
from lanetrace.session import checkpoint_with_metrics
from lanetrace.sources.tables import KeyedTable, Table


def store_roles(
    target: CleanedTable,
    clean_df: DataFrame | None = None,
    recalculate: bool = True,
    exclusive: bool = False,
) -> DataFrame:
    """Write roles to the cleaned table and return the stored role distribution.

    The table is rebuilt from ``clean_df``, which defaults to its current contents. If
    ``recalculate`` is false, nothing is written and the existing roles are reported.
    """
    if recalculate and clean_df is None:
        target.replace(
            with_roles(target.read(), exclusive), label=target.table.labels[0]
        )
    elif recalculate:
        target.replace(with_roles(clean_df, exclusive))
    stored_df = target.read()
    if "role" not in stored_df.columns:
        raise ValueError("the cleaned table has no roles yet; recalculate them first")
    return compute_role_distribution(stored_df)


class RoleTable:
    """A table with one role per track, updated incrementally from telemetry batches.

    Zone counts are additive, so each batch is aggregated per track and stored. Roles are then
    recomputed from those counts for the affected games, without rereading earlier telemetry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._dwell = Table(spark, f"{path}/dwell")
        self._roles = KeyedTable(spark, f"{path}/roles", [KEY])

    def apply(self, telemetry: DataFrame, batch_id: str | None = None) -> None:
        """Ingest a batch of raw telemetry. Reapplying a batch is a no-op.

        If ``batch_id`` is omitted, the batch is identified by a fingerprint of its zone counts.
        """
        self.finish()
        counts = compute_zone_dwell(clean(telemetry))
        if batch_id is None:
            counts, metrics = checkpoint_with_metrics(
                counts, name=fingerprint(*counts.columns)
            )
            batch_id = metrics["name"]
        if not self._dwell.has(batch_id):
            self._dwell.put(counts.sortWithinPartitions("game_id"), batch_id)
            self.finish()

    def finish(self) -> None:
        """Upsert roles for the latest batch of stored counts, unless already applied."""
        batch_ids = self._dwell.labels
        if not batch_ids or batch_ids[-1] in self._roles.labels:
            return
        counts = self._dwell.read(batch_ids[-1])
        if len(batch_ids) > 1:
            counts = merge_dwell(
                filter_by_changed_keys(self._dwell.read(), counts, "game_id")
            )
        self._roles.upsert(assign_track_roles(counts), batch_ids[-1])
        self._dwell.compact()

    def read(self) -> DataFrame:
        """Return a snapshot of the current roles that is unaffected by later batches."""
        return self._roles.current()
