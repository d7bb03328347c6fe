"""Model bundles: saved pipelines that transform raw telemetry into forecasts in map units."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from lanetrace.functions.numbers import forecast_distance
from lanetrace.models.recurrent import RecurrentSettings
from lanetrace.models.stages import (
    Denormalizer,
    Forecaster,
    RuleNormalizer,
    TelemetryCleaner,
)
from lanetrace.operators.cleaning import validate_schema, clean, with_compound_key
from lanetrace.operators.joins import join_lookup
from lanetrace.operators.keys import assign_holdout_splits
from lanetrace.operators.samples import HISTORY, HORIZON
from lanetrace.operators.tracks import Tracks
from lanetrace.schema import KEY, POSITION, normalized

_ANCHOR_COLUMNS = "row_id", normalized("name")


def split_telemetry(telemetry: DataFrame) -> list[DataFrame]:
    """Split raw telemetry by track into train and test sets, keeping each track's invalid rows."""
    splits_df = assign_holdout_splits(Tracks.of(clean(telemetry))).selectExpr(
        KEY, "split AS _split"
    )
    joined_df = join_lookup(with_compound_key(telemetry), splits_df, KEY, "inner")
    return [
        joined_df.where(f"_split = '{split}'").select(telemetry.columns)
        for split in ("train", "test")
    ]


def build_bundle_pipeline(
    history: int = HISTORY,
    horizon: int = HORIZON,
    network: RecurrentSettings | None = None,
) -> Pipeline:
    """Build a pipeline that normalises, cleans, forecasts and denormalises to map units.

    The forecaster is linear unless ``network`` is given.
    """
    forecaster = Forecaster(
        history=history,
        horizon=horizon,
        anchorCols=_ANCHOR_COLUMNS,
        futureCols=POSITION,
        network=network and asdict(network),
    )
    normalizer = RuleNormalizer(inputCols=["name", *POSITION])
    denormalizer = Denormalizer(inputCols=POSITION)
    return Pipeline(stages=[normalizer, TelemetryCleaner(), forecaster, denormalizer])


def fit_bundle(
    telemetry: DataFrame,
    path: str,
    history: int = HISTORY,
    horizon: int = HORIZON,
    network: RecurrentSettings | None = None,
) -> PipelineModel:
    """Fit the bundle pipeline on raw telemetry and save it to ``path``, which must not exist."""
    validate_schema(telemetry)
    bundle = build_bundle_pipeline(history, horizon, network).fit(telemetry)
    bundle.save(path)
    return bundle


def apply_bundle(telemetry: DataFrame, bundle: PipelineModel | str) -> DataFrame:
    """Forecast every sample of raw telemetry in map units, given a fitted bundle or its path."""
    validate_schema(telemetry)
    model = PipelineModel.load(bundle) if isinstance(bundle, str) else bundle
    position_exprs = (
        f"{prefix}_pos_{axis} AS {prefix}_{axis}"
        for prefix in ("max", "true", "pred")
        for axis in "xz"
    )
    forecasts = model.transform(telemetry).selectExpr(
        KEY, "anchor", *_ANCHOR_COLUMNS, *position_exprs
    )
    return forecasts.selectExpr("*", f"{forecast_distance('xz')} AS error")
