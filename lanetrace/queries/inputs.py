"""Shared readers that load query inputs from a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lanetrace.models.weights import SavedModel
from lanetrace.operators.champions import parse_champion_records
from lanetrace.operators.cleaning import clean
from lanetrace.operators.rules import Rules
from lanetrace.operators.samples import POSITION_FEATURES, Samples, cut_samples
from lanetrace.operators.tracks import Tracks
from lanetrace.sources.saved_runs import load_models, weights_file
from lanetrace.sources.tables import read_table


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw telemetry."""
    return read_table(spark, data_dir, "champs")


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid telemetry rows and add the track key."""
    return clean(read_telemetry(spark, data_dir))


def read_tracks(spark: SparkSession, data_dir: str) -> Tracks:
    """Read the cleaned telemetry as ordered tracks."""
    return Tracks.of(read_clean(spark, data_dir))


def read_split_samples(
    spark: SparkSession, data_dir: str, features: Mapping[str, str] = POSITION_FEATURES
) -> Samples:
    """Build samples from all tracks and tag each with its track's ``split``."""
    tracks = read_tracks(spark, data_dir)
    return cut_samples(tracks, features=features).with_split(tracks)


def read_stored_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Read the manually maintained normalisation rules."""
    return Rules.parse(read_table(spark, data_dir, "normalization_rules"))


def read_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and alias for each champion name."""
    return parse_champion_records(read_table(spark, data_dir, "champion_responses"))


def read_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, SavedModel]:
    """Load the named models for the default history and horizon, skipping missing or invalid ones."""
    return load_models(
        read_table(spark, data_dir, "saved_models"), list(map(weights_file, names))
    )
