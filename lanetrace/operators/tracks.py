"""Skew-aware ordering and indexing of tracks.

A window over the track key would sort a whole track in one task, and a replay that is recorded
repeatedly can make one track a large fraction of the table. Rows are therefore counted per track
first. Short tracks need a single shuffle by key. Long tracks are range partitioned across all
tasks, numbered within each partition, and offset by their row counts in preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lanetrace.functions.zones import UNIT_X, UNIT_Z
from lanetrace.operators.joins import (
    MAX_HOT_KEYS,
    find_hot_keys,
    build_in_predicate,
    count_rows_per_key,
)
from lanetrace.schema import ALL_ROWS_FILTER, KEY, TRACK_ORDER
from lanetrace.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_max_group_rows,
    get_num_partitions,
)

UNIT_POSITION = (f"{UNIT_X} AS x", f"{UNIT_Z} AS z")

BLOCK_ROWS = 512

_BLOCKS_PER_BATCH = 256


@dataclass(frozen=True)
class _BlockLayout:
    """Block-building strategies for ``Tracks.blocks``. Value ``v`` is read from column ``_v``."""

    key: str
    values: tuple[str, ...]
    size: int
    before: int
    after: int

    def from_whole_tracks(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Aggregate each track into an array and slice it into blocks. Tracks must be short."""
        length = f"(_block + 1) * {self.size} + {self.after} - {self._first_idx}"
        slice_expr = f"slice(_points, int({self._first_idx} + 1), int({length}))"
        # Repartition first: map-side aggregation would add work without reducing the shuffle size.
        return self._describe(
            rows.repartition(self.key)
            .groupBy(self.key)
            .agg(self._points(*order), F.expr("count(*) AS _n_rows"))
            .selectExpr(
                "*", f"explode(sequence(0, (_n_rows - 1) div {self.size})) AS _block"
            )
            .withColumn("_points", F.expr(slice_expr))
        )

    def from_indexed_rows(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every block that covers it, then aggregate by block."""
        first_block = f"greatest(idx - {self.after}, 0) div {self.size}"
        last_block = f"least(idx + {self.before}, _n_rows - 1) div {self.size}"
        replicated_df = rows.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS _block"
        )
        return self._describe(
            replicated_df.groupBy(self.key, "_n_rows", "_block").agg(
                self._points("idx")
            )
        )

    def from_sizes(self, sizes: DataFrame) -> DataFrame:
        """Build blocks with no values from track sizes, exploding in two steps for parallelism."""
        last_block = f"(_n_rows - 1) div {self.size}"
        batch_blocks = (
            f"sequence(_first, least(_first + {_BLOCKS_PER_BATCH - 1}, {last_block}))"
        )
        return self._describe(
            sizes.withColumnRenamed("n_rows", "_n_rows")
            .selectExpr(
                "*",
                f"explode(sequence(0, {last_block}, {_BLOCKS_PER_BATCH})) AS _first",
            )
            .repartition(get_num_partitions(sizes.sparkSession), self.key, "_first")
            .selectExpr("*", f"explode({batch_blocks}) AS _block")
        )

    @property
    def _first_idx(self) -> str:
        return f"greatest(_block * {self.size} - {self.before}, 0)"

    def _points(self, *order: str) -> Column:
        fields = ", ".join([*order, *(f"_{name}" for name in self.values)])
        return F.expr(f"sort_array(collect_list(struct({fields}))) AS _points")

    def _describe(self, blocks: DataFrame) -> DataFrame:
        return blocks.selectExpr(
            self.key,
            "_n_rows AS n_rows",
            f"{self._first_idx} AS first_idx",
            f"_block * {self.size} AS own_from",
            f"least((_block + 1) * {self.size}, _n_rows) - 1 AS own_to",
            *(f"_points._{name} AS {name}" for name in self.values),
        )


@dataclass(frozen=True)
class Tracks:
    """Rows grouped by ``key`` and ordered by ``order``, which must be unique within a key.

    ``sizes`` holds each track's ``n_rows``. ``is_long`` is a SQL predicate for tracks that must be
    split across tasks. It is None if there are none, and matches all rows if there are too many.
    """

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    sizes: DataFrame
    n_tracks: int
    is_long: str | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        row_filter: str = ALL_ROWS_FILTER,
        key: str = KEY,
        order: Sequence[str] = TRACK_ORDER,
    ) -> Tracks:
        """Build tracks from rows matching ``row_filter`` and detect skew. Null keys are dropped."""
        rows = rows.where(f"{key} IS NOT NULL AND ({row_filter})")
        sizes, metrics = checkpoint_with_metrics(
            count_rows_per_key(rows, key),
            n_tracks="count(*)",
            longest="coalesce(max(n_rows), 0)",
        )
        is_long = None
        if metrics["longest"] > get_max_group_rows(rows.sparkSession):
            hot_keys = find_hot_keys(sizes, key)
            is_long = (
                build_in_predicate(key, hot_keys)
                if len(hot_keys) < MAX_HOT_KEYS
                else ALL_ROWS_FILTER
            )
        return cls(rows, key, tuple(order), sizes, metrics["n_tracks"], is_long)

    def points(self, features: Sequence[str] = UNIT_POSITION) -> DataFrame:
        """Return each row's key, 0-based track ``idx``, order columns and SQL ``features``."""
        rows = self.rows.selectExpr(*dict.fromkeys([self.key, *self.order, *features]))
        window = f"PARTITION BY {self.key} ORDER BY {', '.join(self.order)}"
        return self._by_length(
            rows,
            lambda short_df: short_df.selectExpr(
                "*", f"row_number() OVER ({window}) - 1L AS idx"
            ),
            lambda long_df: self._index_by_ranges(long_df).drop("_n_rows"),
        )

    def blocks(
        self, value_exprs: Mapping[str, str], before: int, after: int
    ) -> DataFrame:
        """Split the tracks into overlapping blocks, with one array per named SQL expression.

        A block owns the indexes ``own_from`` to ``own_to`` of a track of ``n_rows`` rows. Its
        arrays start at ``first_idx`` and extend that range by ``before`` and ``after`` rows.
        Every window around an owned row therefore fits in one block, which avoids shuffling a
        value once for each window that contains it.
        """
        block_size = max(
            min(BLOCK_ROWS, get_max_group_rows(self.rows.sparkSession)), before + after
        )
        layout = _BlockLayout(self.key, tuple(value_exprs), block_size, before, after)
        if not value_exprs:
            return layout.from_sizes(self.sizes)
        rows = self.rows.selectExpr(
            self.key,
            *self.order,
            *(f"{expr} AS _{name}" for name, expr in value_exprs.items()),
        )
        return self._by_length(
            rows,
            lambda short_df: layout.from_whole_tracks(short_df, self.order),
            lambda long_df: layout.from_indexed_rows(self._index_by_ranges(long_df)),
        )

    def _by_length(
        self,
        rows: DataFrame,
        transform_short: Callable[[DataFrame], DataFrame],
        transform_long: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self.is_long is None:
            return transform_short(rows)
        short_df = transform_short(rows.where(f"NOT {self.is_long}"))
        return short_df.unionByName(transform_long(rows.where(self.is_long)))

    def _index_by_ranges(self, rows: DataFrame) -> DataFrame:
        # Range bounds are randomly sampled; checkpoint so both join sides see the same partitions.
        partitioned_df = checkpoint(
            rows.repartitionByRange(
                get_num_partitions(rows.sparkSession), self.key, *self.order
            )
            .sortWithinPartitions(self.key, *self.order)
            .selectExpr(
                "*",
                "spark_partition_id() AS _range",
                "monotonically_increasing_id() AS _place",
            )
        )
        track_window = f"PARTITION BY {self.key}"
        offsets_df = (
            partitioned_df.groupBy(self.key, "_range")
            .agg(F.expr("count(*) AS _count"), F.expr("min(_place) AS _first"))
            .selectExpr(
                self.key,
                "_range",
                f"sum(_count) OVER ({track_window} ORDER BY _range) - _count - _first AS _shift",
                f"sum(_count) OVER ({track_window}) AS _n_rows",
            )
        )
        if self.is_long != ALL_ROWS_FILTER:
            # Small enough to broadcast: at most one offset per hot key plus one per partition.
            offsets_df = broadcast(offsets_df)
        joined_df = partitioned_df.join(offsets_df, [self.key, "_range"])
        return joined_df.selectExpr("*", "_place + _shift AS idx").drop(
            "_range", "_place", "_shift"
        )
