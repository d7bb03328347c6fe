"""Queries that build supervised learning samples from tracks."""

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators import samples
from lanetrace.operators.keys import filter_by_splits
from lanetrace.operators.samples import (
    POSITION_AND_HEALTH,
    value_at_anchor,
    cut_samples,
)
from lanetrace.queries.inputs import read_tracks
from lanetrace.schema import KEY

MIN_ALIGNED_LENGTH = 120
HISTORIES = (20, 40, 80)
HORIZONS = (5, 10, 20)


def history_horizon_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 80 positions, each labelled with the position 20 rows later."""
    return cut_samples(read_tracks(spark, data_dir)).rows(required=True)


def aligned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every sufficiently long track at the same indexes so tracks are weighted equally."""
    tracks = read_tracks(spark, data_dir)
    return samples.build_aligned_samples(tracks, min_length=MIN_ALIGNED_LENGTH).rows()


def sample_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build aligned samples for a 3x3 grid of history lengths and horizons with shared anchors."""
    tracks = read_tracks(spark, data_dir)
    grid = samples.build_aligned_samples(
        tracks, HISTORIES, HORIZONS, MIN_ALIGNED_LENGTH
    )
    return grid.rows("h", "t").select("h", "t", KEY, "anchor", "history", "label")


def shaped_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten z, x and health features into model inputs, adding time and hp at the anchor."""
    tracks = read_tracks(spark, data_dir)
    feature_samples = cut_samples(
        tracks, features=POSITION_AND_HEALTH, context=["time", "hp"]
    )
    context_exprs = (
        f"{value_at_anchor(column)} AS anchor_{column}" for column in ("time", "hp")
    )
    return feature_samples.with_features(["z", "x", "health"]).flat_rows(*context_exprs)


def sample_validation_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Split samples from the training tracks 80/20 into training and validation sets."""
    tracks, _ = filter_by_splits(read_tracks(spark, data_dir), ["train"])
    train_samples = cut_samples(tracks, features={}, labels={})
    return train_samples.each(
        f"IF({train_samples.is_validation(seed)}, 'validation', 'train') AS split"
    )
