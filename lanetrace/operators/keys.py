"""Key-ordered operations on tracks: ranking, row offsets, pagination and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from lanetrace.functions.literals import text
from lanetrace.operators.joins import (
    build_in_predicate,
    join_lookup,
    count_rows_per_key,
)
from lanetrace.operators.tracks import UNIT_POSITION, Tracks
from lanetrace.schema import ALL_ROWS_FILTER, KEY, TRACK_ORDER
from lanetrace.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_max_group_rows,
    get_num_partitions,
)

TRAIN_FRACTION = 0.8
TEST_FRACTION = 0.2

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_SPLIT = 1 << 33


def rank_by_key(
    counts_df: DataFrame, n_keys: int, key: str = KEY, *extra_columns: str
) -> DataFrame:
    """Add global ``key_rank`` and ``row_offset`` using cumulative sums over range partitions."""
    spark = counts_df.sparkSession
    select_exprs = ("*", "spark_partition_id() AS _range")
    if n_keys <= get_max_group_rows(spark):
        partitioned_df = counts_df.coalesce(1).selectExpr(
            *select_exprs, "0L AS _keys", "0L AS _rows"
        )
    else:
        partitioned_df = checkpoint(
            counts_df.repartitionByRange(get_num_partitions(spark), key).selectExpr(
                *select_exprs
            )
        )
        partitioned_df = partitioned_df.join(
            broadcast(_compute_partition_offsets(partitioned_df)), "_range"
        )
    window = f"PARTITION BY _range ORDER BY {key} ROWS UNBOUNDED PRECEDING"
    return partitioned_df.selectExpr(
        key,
        f"_keys + row_number() OVER ({window}) - 1 AS key_rank",
        "n_rows",
        f"_rows + sum(n_rows) OVER ({window}) - n_rows AS row_offset",
        *extra_columns,
    )


def _compute_partition_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return one row per partition with the key and row counts of all preceding partitions."""
    totals = partitioned_df.groupBy("_range").agg(
        expr("count(*) AS _keys"), expr("sum(n_rows) AS _rows")
    )
    totals = totals.toArrow().sort_by("_range")
    offsets = {"_range": totals["_range"]}
    for column in ("_keys", "_rows"):
        counts = totals[column].to_numpy()
        offsets[column] = np.cumsum(counts) - counts
    return partitioned_df.sparkSession.createDataFrame(pa.table(offsets))


def compute_key_offsets(df: DataFrame, row_filter: str = ALL_ROWS_FILTER) -> DataFrame:
    """Compute each key's ``key_rank``, ``n_rows`` and ``row_offset`` in key order, nulls first."""
    counts_df = count_rows_per_key(df.where(row_filter), KEY)
    counts_df, metrics = checkpoint_with_metrics(counts_df, n_keys="count(*)")
    return rank_by_key(counts_df, metrics["n_keys"])


def with_row_ids(recordings_df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to merged recordings, ordered by ``path`` and then ``file_row``."""
    file_ranges_df = recordings_df.groupBy("path").agg(
        expr("min(file_row) AS _lowest"),
        expr("max(file_row) - min(file_row) + 1 AS n_rows"),
    )
    file_ranges_df, metrics = checkpoint_with_metrics(
        file_ranges_df, n_files="count(*)"
    )
    offsets_df = rank_by_key(
        file_ranges_df, metrics["n_files"], "path", "_lowest"
    ).selectExpr("path", "row_offset - _lowest + 1 AS _shift")
    joined_df = join_lookup(recordings_df, offsets_df, "path")
    return joined_df.selectExpr("file_row + _shift AS row_id", *recordings_df.columns)


def _validate_pagination(offset: int, limit: int) -> None:
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")


def paginate_keys(
    df: DataFrame, offset: int, limit: int, row_filter: str = ALL_ROWS_FILTER
) -> DataFrame:
    """Return the ``compute_key_offsets`` rows for ``limit`` keys, starting at rank ``offset``."""
    _validate_pagination(offset, limit)
    page_filter = f"key_rank >= {offset} AND key_rank < {offset + limit}"
    return compute_key_offsets(df, row_filter).where(page_filter)


def paginate_tracks(
    df: DataFrame,
    offset: int,
    limit: int,
    row_filter: str = ALL_ROWS_FILTER,
    features: Sequence[str] = UNIT_POSITION,
) -> DataFrame:
    """Return all matching rows of ``limit`` tracks from rank ``offset``, with ``key_rank``."""
    filtered_df = df.where(f"{KEY} IS NOT NULL AND ({row_filter})")
    page_keys_df = paginate_keys(filtered_df, offset, limit).select(KEY, "key_rank")
    return Tracks.of(join_lookup(filtered_df, page_keys_df, KEY, "inner")).points(
        ["key_rank", *features]
    )


def paginate_rows(
    df: DataFrame,
    offset: int,
    limit: int,
    row_filter: str = ALL_ROWS_FILTER,
    features: Sequence[str] = UNIT_POSITION,
) -> DataFrame:
    """Return ``limit`` rows from ``offset`` in key and time order, numbered by ``row_no``.

    Early pages use a top-k scan. Deep pages use key offsets to find the overlapping tracks and
    sort only those, which avoids sorting the skipped rows.
    """
    _validate_pagination(offset, limit)
    end = offset + limit
    projected_df = df.where(row_filter).selectExpr(
        *dict.fromkeys([KEY, *TRACK_ORDER, *features])
    )
    if end <= get_max_group_rows(df.sparkSession):
        # Take the top k rows of each partition, then merge them in two stages of bounded size.
        # Spark only pushes a rank limit below the shuffle automatically for up to 1,000 rows.
        index_in_partition = monotonically_increasing_id() % _IDS_PER_SPLIT
        candidates_df = projected_df.sortWithinPartitions(KEY, *TRACK_ORDER).where(
            index_in_partition < end
        )
        bucket_expr = f"pmod(hash(row_id), {get_num_partitions(df.sparkSession)})"
        rank_expr = f"row_number() OVER (PARTITION BY _lane ORDER BY {', '.join([KEY, *TRACK_ORDER])})"
        candidates_df = candidates_df.selectExpr(
            "*", f"{bucket_expr} AS _lane"
        ).selectExpr("*", f"{rank_expr} AS _place")
        candidates_df = candidates_df.where(f"_place <= {end}").drop("_lane", "_place")
        top_k_df = candidates_df.orderBy(KEY, *TRACK_ORDER).limit(end)
        sorted_df = top_k_df.coalesce(1).sortWithinPartitions(KEY, *TRACK_ORDER)
        numbered_df = sorted_df.selectExpr(
            "monotonically_increasing_id() AS row_no", "*"
        )
    else:
        # Map null keys to '' so they match in joins. The prefix avoids collisions with real keys.
        group_key_expr = f"coalesce(concat('+', {KEY}), '') AS _group"
        overlaps_page = f"row_offset < {end} AND row_offset + n_rows > {offset}"
        page_keys_df = compute_key_offsets(projected_df).where(overlaps_page)
        keyed_df = projected_df.selectExpr(
            group_key_expr, *TRACK_ORDER, "struct(*) AS _row"
        )
        page_tracks_df = join_lookup(
            keyed_df,
            page_keys_df.selectExpr(group_key_expr, "row_offset"),
            "_group",
            "inner",
        )
        points_df = Tracks.of(page_tracks_df, key="_group").points(
            ["row_offset", "_row"]
        )
        numbered_df = points_df.selectExpr("row_offset + idx AS row_no", "_row.*")
    return numbered_df.where(f"row_no >= {offset} AND row_no < {end}")


def compute_split_sizes(
    n_tracks: int, sample_size: float | None = None
) -> tuple[int, int]:
    """Return the number of tracks in the train and test splits.

    A ``sample_size`` below 1 is a fraction of all tracks; otherwise it is a track count.
    If it is ``None``, all tracks are used.
    """
    if sample_size is not None and sample_size < 0:
        raise ValueError("the amount of tracks must not be negative")
    if sample_size is None or n_tracks == 0:
        fraction = 1.0
    else:
        fraction = sample_size if sample_size < 1 else min(1.0, sample_size / n_tracks)
    n_train = int(n_tracks * (TRAIN_FRACTION * fraction))
    return n_train, min(n_tracks - n_train, int(n_tracks * (TEST_FRACTION * fraction)))


def assign_holdout_splits(
    tracks: Tracks, sample_size: float | None = None
) -> DataFrame:
    """Assign each track a ``split`` in key order: first 'train', then 'test', then 'unused'."""
    n_train, n_test = compute_split_sizes(tracks.n_tracks, sample_size)
    return rank_by_key(tracks.sizes, tracks.n_tracks, tracks.key).selectExpr(
        tracks.key,
        "key_rank",
        f"""CASE WHEN key_rank < {n_train} THEN 'train'
                 WHEN key_rank < {n_train + n_test} THEN 'test' ELSE 'unused' END AS split""",
        "n_rows",
    )


def build_split_expr(tracks: Tracks, sample_size: float | None = None) -> str:
    """Build a SQL expression that derives the ``assign_holdout_splits`` split from the key alone.

    Splits are contiguous key ranges, so two boundary keys define them. This replaces a join with
    a comparison, which Spark applies before the tracks are shuffled.
    """
    n_train, n_test = compute_split_sizes(tracks.n_tracks, sample_size)
    boundaries_df = assign_holdout_splits(tracks, sample_size).where(
        f"key_rank IN ({n_train}, {n_train + n_test})"
    )
    key_by_rank = {row.key_rank: row[tracks.key] for row in boundaries_df.collect()}

    def build_upper_bound(rank: int) -> str:
        return (
            f"{tracks.key} < {text(key_by_rank[rank])}"
            if rank in key_by_rank
            else "true"
        )

    return (
        f"CASE WHEN {build_upper_bound(n_train)} THEN 'train' "
        f"WHEN {build_upper_bound(n_train + n_test)} THEN 'test' ELSE 'unused' END"
    )


def filter_by_splits(
    tracks: Tracks, splits: Sequence[str], sample_size: float | None = None
) -> tuple[Tracks, str]:
    """Return the tracks in ``splits`` and the split expression. Avoids sorting other tracks."""
    n_train, n_test = compute_split_sizes(tracks.n_tracks, sample_size)
    split_sizes = {
        "train": n_train,
        "test": n_test,
        "unused": tracks.n_tracks - n_train - n_test,
    }
    split_expr = build_split_expr(tracks, sample_size)
    split_filter = build_in_predicate(split_expr, splits)
    filtered_df = tracks.rows.where(split_filter)
    counts_df = tracks.sizes.where(split_filter)
    return (
        replace(
            tracks,
            rows=filtered_df,
            sizes=counts_df,
            n_tracks=sum(map(split_sizes.get, splits)),
        ),
        split_expr,
    )
