"""Queries that count, paginate and split player tracks."""

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators import coverage, keys
from lanetrace.queries.inputs import read_clean, read_tracks
from lanetrace.schema import ALL_ROWS_FILTER, KEY
from lanetrace.sources.tables import create_small_dataframe


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's positions, normalized to the unit square and indexed in time order."""
    return (
        read_tracks(spark, data_dir)
        .points()
        .select(KEY, "idx", "row_id", "time", "x", "z")
    )


def champion_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all champion positions between seconds 120 and 132, across all games."""
    time_slice_df = coverage.filter_time_range(
        read_clean(spark, data_dir), start=120, end=132
    )
    return time_slice_df.select("row_id", KEY, "name", "time", "pos_x", "pos_z")


def distinct_track_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tracks, those that pass the two-minute mark and those that reach level 6."""
    row_filters = [ALL_ROWS_FILTER, "time > 120", "level >= 6"]
    return coverage.count_distinct_tracks(read_clean(spark, data_dir), row_filters)


def approx_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and game counts per minute, for sizing an experiment."""
    return coverage.compute_minute_coverage(read_clean(spark, data_dir))


def track_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's padded bounding box, in map units."""
    return coverage.compute_bounding_boxes(read_clean(spark, data_dir))


def track_row_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's row count and starting offset in the table sorted by key."""
    return keys.compute_key_offsets(read_clean(spark, data_dir))


def rows_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of 20 keys, with their row counts after the first game minute."""
    page_df = keys.paginate_keys(
        read_clean(spark, data_dir), offset=20, limit=20, row_filter="time > 60"
    )
    return page_df.select("key_rank", KEY, "n_rows")


def row_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of 1,000 cleaned rows, sorted by key and time."""
    page_df = keys.paginate_rows(read_clean(spark, data_dir), offset=2000, limit=1000)
    return page_df.select("row_no", "row_id", KEY, "time", "x", "z")


def track_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of 20 tracks, with all rows in which the player is alive."""
    page_df = keys.paginate_tracks(
        read_clean(spark, data_dir), offset=20, limit=20, row_filter="hp > 0"
    )
    return page_df.select("key_rank", KEY, "idx", "row_id", "x", "z")


def holdout_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train/test split sizes for half of all tracks, and for 1, 100 and 1,000 tracks."""
    cleaned_df = read_clean(spark, data_dir)
    n_tracks = (
        coverage.count_distinct_tracks(cleaned_df, [ALL_ROWS_FILTER]).first().n_tracks
    )
    split_sizes = [
        (n, n_tracks, *keys.compute_split_sizes(n_tracks, n))
        for n in (0.5, 1.0, 100.0, 1000.0)
    ]
    return create_small_dataframe(
        spark,
        split_sizes,
        "amount double, n_tracks bigint, n_train bigint, n_test bigint",
    )


def track_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole tracks to disjoint train (80%) and test (20%) splits."""
    return keys.assign_holdout_splits(read_tracks(spark, data_dir))
