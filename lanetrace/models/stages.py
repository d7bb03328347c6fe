"""Normalisation and forecasting as ``pyspark.ml`` stages that support pipeline persistence.

A scaled column stores its divisor in its metadata, as MLlib does with feature attributes. Every
stage propagates this metadata, so the last one can undo the scaling without access to the rules.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanetrace.models.linear import fit_linear
from lanetrace.models.recurrent import RecurrentSettings, RecurrentTrainer
from lanetrace.models.scoring import forecast
from lanetrace.models.shards import Schedule
from lanetrace.models.weights import SavedModel, load_model, save_model
from lanetrace.operators.cleaning import clean
from lanetrace.operators.joins import build_in_predicate
from lanetrace.operators.rules import Rules, RuleSet, fit_rules
from lanetrace.operators.samples import (
    HISTORY,
    HORIZON,
    Samples,
    value_at_anchor,
    cut_samples,
)
from lanetrace.operators.tracks import Tracks
from lanetrace.schema import POSITION, normalized
from lanetrace.session import checkpoint, new_work_folder
from lanetrace.sources import files
from lanetrace.sources.rule_files import RuleFile

DIVISOR = "divisor"


def _make_param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keyword arguments and persists fitted state with them."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)

    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Save any fitted state that is not stored in the stage's params."""

    def load_learned(self, spark: SparkSession, path: str) -> None:
        """Restore the fitted state written by ``save_learned``."""


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_learned(self.sparkSession, f"{path}/learned")
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _PersistableStage:
        stage = super().load(path)
        stage.load_learned(self.sparkSession, f"{path}/learned")
        return stage


class RuleNormalizer(_PersistableStage, HasInputCols, Estimator):
    """Fits a rule per raw telemetry column. The model applies the rules for ``inputCols``."""

    def _fit(self, telemetry_df: DataFrame) -> RuleNormalizerModel:
        model = self._copyValues(RuleNormalizerModel())
        rules = fit_rules(telemetry_df)
        model.rules = Rules(checkpoint(rules.definitions), checkpoint(rules.codes))
        return model


class RuleNormalizerModel(_PersistableStage, Model, HasInputCols):
    """Adds the ``normalized_*`` columns. The lookup tables in ``rules`` stay distributed.

    Unseen strings and columns with no usable fitted rule produce null.
    """

    rules: Rules

    def _transform(self, rows: DataFrame) -> DataFrame:
        input_cols = self.getInputCols() if self.isSet("inputCols") else []
        predicate = build_in_predicate("column_enum", input_cols or rows.columns)
        rules = Rules(
            self.rules.definitions.where(predicate), self.rules.codes.where(predicate)
        )
        rows = RuleSet.check(rules, rows, input_cols).apply(rows)
        for rule in (
            rules.entries().where("normalization_type = 'expression'").collect()
        ):
            rows = rows.withMetadata(
                normalized(rule.column_enum), {DIVISOR: repr(rule.max_value)}
            )
        return rows

    def save_learned(self, spark: SparkSession, path: str) -> None:
        RuleFile(spark, path).replace(self.rules)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.rules = RuleFile(spark, path).read()


class TelemetryCleaner(_PersistableStage, Transformer):
    """Drops invalid rows and adds the track key."""

    def _transform(self, telemetry_df: DataFrame) -> DataFrame:
        cleaned_df = clean(telemetry_df)
        for field in telemetry_df.schema:
            if field.metadata:
                cleaned_df = cleaned_df.withMetadata(field.name, field.metadata)
        return cleaned_df


class _ForecastStage(_PersistableStage):
    history = _make_param(
        "history", "rows that a forecast is made from", TypeConverters.toInt
    )
    horizon = _make_param(
        "horizon", "rows from the anchor to the label", TypeConverters.toInt
    )
    featureCols = _make_param(
        "featureCols", "columns of the history", TypeConverters.toListString
    )
    labelCols = _make_param(
        "labelCols", "columns to forecast", TypeConverters.toListString
    )
    anchorCols = _make_param(
        "anchorCols", "kept from the anchor's row", TypeConverters.toListString
    )
    futureCols = _make_param(
        "futureCols", "kept from the label's row", TypeConverters.toListString
    )
    network = _make_param(
        "network", "the fields of RecurrentSettings, or None for a linear model"
    )
    schedule = _make_param(
        "schedule", "the fields of the Schedule that trains a network"
    )

    def __init__(self, **params):
        super().__init__(**params)
        position_cols = list(map(normalized, POSITION))
        self._setDefault(
            history=HISTORY,
            horizon=HORIZON,
            featureCols=position_cols,
            labelCols=position_cols,
        )
        self._setDefault(
            anchorCols=[], futureCols=[], network=None, schedule=asdict(Schedule())
        )

    def _samples(self, rows: DataFrame, *context: str) -> Samples:
        history, horizon = map(self.getOrDefault, ("history", "horizon"))
        col_maps = (
            {c: c for c in self.getOrDefault(param)}
            for param in ("featureCols", "labelCols")
        )
        samples = cut_samples(
            Tracks.of(rows), history, horizon, *col_maps, sorted(set(context))
        )
        return samples.complete([horizon])


class Forecaster(_ForecastStage, Estimator):
    """Fits a linear or recurrent forecaster on all complete samples from cleaned, keyed rows."""

    def _fit(self, rows: DataFrame) -> ForecasterModel:
        model = self._copyValues(ForecasterModel())
        samples = self._samples(rows)
        if (network := self.getOrDefault("network")) is None:
            model.fitted = fit_linear(samples)
        else:
            checkpoint_dir = new_work_folder(rows.sparkSession, "training")
            trainer = RecurrentTrainer(
                samples, checkpoint_dir, Schedule(**self.getOrDefault("schedule"))
            )
            training = trainer.train(self.uid, RecurrentSettings(**network))
            model.fitted = training and training.model
        return model


class ForecasterModel(_ForecastStage, Model):
    """Outputs one row per complete sample, with ``pred_*`` and ``true_*`` columns.

    The output is empty if the model had no training samples.
    """

    fitted: SavedModel | None = None

    def _transform(self, rows: DataFrame) -> DataFrame:
        anchor_cols, future_cols = map(self.getOrDefault, ("anchorCols", "futureCols"))
        forecasts_df = forecast(
            self._samples(rows, *anchor_cols, *future_cols),
            {} if self.fitted is None else {self.uid: self.fitted},
            *(f"{value_at_anchor(name)} AS {name}" for name in anchor_cols),
            *(f"{value_at_anchor(name, 't')} AS true_{name}" for name in future_cols),
        )
        for name in self.getOrDefault("labelCols"):
            forecasts_df = forecasts_df.withMetadata(
                f"pred_{name}", rows.schema[name].metadata
            )
        return forecasts_df.drop("model")

    def save_learned(self, spark: SparkSession, path: str) -> None:
        if self.fitted is not None:
            save_model(spark, path, self.fitted)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        if files.exists(spark, path):
            self.fitted, _ = load_model(spark, path)


class Denormalizer(_PersistableStage, Transformer, HasInputCols):
    """Adds the divisor ``max_*`` and unscaled ``pred_*`` for each raw column in ``inputCols``."""

    def _transform(self, forecasts_df: DataFrame) -> DataFrame:
        for name in self.getInputCols():
            scaled_col = f"pred_{normalized(name)}"
            divisor = lit(forecasts_df.schema[scaled_col].metadata.get(DIVISOR)).cast(
                "double"
            )
            output_cols = {
                f"max_{name}": divisor,
                f"pred_{name}": col(scaled_col) * divisor,
            }
            forecasts_df = forecasts_df.withColumns(output_cols)
        return forecasts_df
