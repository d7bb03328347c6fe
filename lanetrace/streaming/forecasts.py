"""Streaming jobs that apply a position forecasting model.

State is stored in tables and updated with DataFrame operations. A per-key stateful function
would have to process all rows of a hot track in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetrace.functions.numbers import GAME_MINUTE
from lanetrace.models.scoring import (
    Model,
    replicate_per_model,
    forecast,
    add_predictions,
)
from lanetrace.operators.cleaning import clean
from lanetrace.operators.evaluation import SQUARED_ERROR
from lanetrace.operators.joins import Dimension, filter_by_changed_keys
from lanetrace.operators.samples import (
    POSITION_FEATURES,
    Samples,
    value_at_anchor,
    cut_samples,
)
from lanetrace.operators.tracks import Tracks
from lanetrace.schema import KEY, TRACK_ORDER
from lanetrace.session import checkpoint
from lanetrace.sources.tables import KeyedTable, PartitionedTable, batch_number
from lanetrace.streaming.jobs import StreamJob, for_each_batch

LIVE_FORECAST_SCHEMA = (
    f"{KEY} string, last_row_id bigint, last_time double, pred_x double, pred_z double"
)
TRACK_ERROR_SCHEMA = (
    f"{KEY} string, n_samples bigint, mse double, mean_error double, max_error double"
)

# Columns stored per track and minute, with the functions that merge their partial aggregates.
# Each sample is assigned to the minute of its label.
_MINUTE_AGGREGATIONS = {
    "n_rows": "sum",
    "last": "max",
    "batch": "min",
    "n_samples": "sum",
    "squares": "sum",
    "error": "sum",
    "max_error": "max",
}


def _points(telemetry: DataFrame, features: Mapping[str, str]) -> DataFrame:
    required_features = {**features, **POSITION_FEATURES}
    feature_exprs = (
        f"float({expr}) AS {name}" for name, expr in required_features.items()
    )
    return (
        clean(telemetry)
        .where(f"{KEY} IS NOT NULL")
        .selectExpr(KEY, *TRACK_ORDER, *feature_exprs)
    )


def _get_track_tails(
    points_df: DataFrame, state_df: DataFrame | None, length: int
) -> DataFrame:
    """Return the ``tail`` of each track in ``points_df``: its latest new and stored points."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {KEY} ORDER BY time DESC, row_id DESC)"
    )
    point_expr = f"struct({', '.join(points_df.drop(KEY).columns)})"
    tails_df = (
        points_df.selectExpr("*", f"{rank_expr} AS age")
        .where(f"age <= {length}")
        .groupBy(KEY)
        .agg(F.expr(f"collect_list({point_expr}) AS tail"))
    )
    if state_df is not None:
        joined_df = tails_df.join(
            state_df.selectExpr(KEY, "tail AS earlier"), KEY, "left"
        )
        tails_df = joined_df.selectExpr(
            KEY, "concat(tail, coalesce(earlier, array())) AS tail"
        )
    return tails_df.selectExpr(
        KEY, f"reverse(slice(sort_array(tail, false), 1, {length})) AS tail"
    )


def _with_forecast(tails_df: DataFrame, model: Model) -> DataFrame:
    """Add the ``predicted`` column, which is empty for tails shorter than the model's history."""
    history, models = model.history, {"live": model}
    blocks_df = tails_df.selectExpr(
        "*",
        "0L AS first_idx",
        f"IF(size(tail) = {history}, array({history - 1}L), array()) AS anchors",
        *(f"tail.{name} AS {name}" for name in model.features),
    )
    samples = Samples(
        blocks_df, KEY, history, model.horizon, model.features, tuple(POSITION_FEATURES)
    )
    scored_samples = add_predictions(replicate_per_model(samples, models), models)
    return scored_samples.blocks.select(KEY, "tail", "predicted")


def follow_forecasts(
    telemetry: DataFrame,
    model: Model,
    path: str,
    features: Mapping[str, str] = POSITION_FEATURES,
    interval: str | None = None,
) -> StreamJob:
    """Start a job that forecasts from the latest rows of each track with a full history window.

    Only that window is retained. A late row is included if it is newer than the window's oldest.
    """
    table = KeyedTable(telemetry.sparkSession, f"{path}/rows", [KEY])

    def process_batch(points_df: DataFrame, label: str) -> None:
        if not table.has(label):
            state_df = (
                filter_by_changed_keys(table.current(), points_df, KEY)
                if table.labels
                else None
            )
            tails_df = _get_track_tails(points_df, state_df, model.history)
            table.upsert(_with_forecast(tails_df, model), label)

    def read_forecasts() -> DataFrame:
        return (
            table.current()
            .where("size(predicted) > 0")
            .selectExpr(
                KEY,
                "element_at(tail, -1).row_id AS last_row_id",
                "element_at(tail, -1).time AS last_time",
                *(
                    f"get(predicted, {i}) AS pred_{axis}"
                    for i, axis in enumerate(POSITION_FEATURES)
                ),
            )
        )

    return StreamJob(
        for_each_batch(_points(telemetry, features), path, interval, process_batch),
        read_forecasts,
    )


@dataclass(frozen=True)
class PointPartitioning:
    """Partition layout for stored points: hash ``buckets`` of tracks and periods of ``minutes``.

    A job's layout must not change while it uses the same path.
    """

    buckets: int = 4
    minutes: int = 2

    @property
    def bucket(self) -> str:
        return f"pmod(hash({KEY}), {self.buckets}) AS bucket"

    def table(self, spark: SparkSession, path: str) -> PartitionedTable:
        """Return the partitioned table that stores a job's points."""
        return PartitionedTable(spark, path, ["bucket", "period"], [KEY, "time"])

    def placed(self, points_df: DataFrame) -> DataFrame:
        """Add the ``bucket`` and ``period`` partition columns."""
        return points_df.selectExpr(
            "*", self.bucket, f"{GAME_MINUTE} div {self.minutes} AS period"
        )

    def needed(self, plan_df: DataFrame) -> str:
        """Build a predicate that prunes partitions and batches the rescoring plan does not need."""
        lower_bounds = f"min(context_minute) div {self.minutes}", "min(context_batch)"
        by_bucket = plan_df.where("context_batch IS NOT NULL").groupBy(
            F.expr(self.bucket)
        )
        predicates = (
            f"bucket = {bucket} AND period >= {period} AND batch >= {batch_id}"
            for bucket, period, batch_id in by_bucket.agg(
                *map(F.expr, lower_bounds)
            ).collect()
        )
        return " OR ".join(predicates) or "false"


def _plan_rescoring(
    new_df: DataFrame, minutes_df: DataFrame, context_rows: int
) -> DataFrame:
    """Find where the stored errors become stale for each track in ``new_df``.

    If all new points follow the stored ones, the track is ``in_order`` and only the new points are
    scored. Otherwise it is rescored from their ``first_minute`` onward. Both cases need the stored
    points from ``context_minute`` onward, which covers ``context_rows`` rows before that minute.
    ``context_batch`` is the earliest batch containing those points, or null if none are needed.
    """
    first_exprs = (
        "min(struct(time, row_id)) AS first",
        f"min({GAME_MINUTE}) AS first_minute",
    )
    tracks_df = (
        new_df.groupBy(KEY).agg(*map(F.expr, first_exprs)).join(minutes_df, KEY, "left")
    )
    prior_rows = "IF(minute < first_minute, n_rows, 0)"
    rows_between = f"sum({prior_rows}) OVER (PARTITION BY {KEY} ORDER BY minute DESC) - {prior_rows}"
    return (
        tracks_df.selectExpr(
            "*", f"IF({rows_between} < {context_rows}, minute, NULL) AS needed"
        )
        .groupBy(KEY, "first_minute")
        .agg(
            F.expr("bool_and(last < first) IS NOT FALSE AS in_order"),
            F.expr("least(min(needed), first_minute) AS context_minute"),
            F.expr("min(IF(needed IS NULL, NULL, batch)) AS context_batch"),
        )
    )


def _score_pending_samples(
    points_df: DataFrame, model: Model, features: Mapping[str, str]
) -> DataFrame:
    """Return the error and label time of each sample whose label point is marked ``is_due``."""
    column_mappings = (
        {name: name for name in names} for names in (features, POSITION_FEATURES)
    )
    samples = cut_samples(
        Tracks.of(points_df),
        model.history,
        model.horizon,
        *column_mappings,
        context=["time", "is_due"],
    )
    pending_samples = samples.where_anchor(value_at_anchor("is_due", "t"))
    return forecast(
        pending_samples, {"monitored": model}, f"{value_at_anchor('time', 't')} AS time"
    )


def _recompute_minute_aggregates(
    new_df: DataFrame,
    history_df: DataFrame,
    minutes_df: DataFrame,
    model: Model,
    features: Mapping[str, str],
    layout: PointPartitioning,
) -> DataFrame:
    """Recompute the ``_MINUTE_AGGREGATIONS`` affected by ``new_df``, using the stored state."""
    plan = Dimension.of(
        _plan_rescoring(new_df, minutes_df, model.history + model.horizon - 1)
    )
    history_df = history_df.where(layout.needed(plan.rows))
    context_df = plan.attach_to(history_df, KEY, "inner").where(
        f"{GAME_MINUTE} >= context_minute"
    )
    is_due_expr = f"NOT in_order AND {GAME_MINUTE} >= first_minute AS is_due"
    points_df = checkpoint(
        context_df.selectExpr(*new_df.columns, is_due_expr).union(
            new_df.selectExpr("*", "true")
        )
    )
    partial_df = plan.attach_to(minutes_df, KEY, "inner").where(
        "in_order AND minute = first_minute"
    )
    return _aggregate_by_minute(
        points_df.where("is_due"),
        _score_pending_samples(points_df, model, features),
        partial_df,
    )


def _aggregate_by_minute(
    points_df: DataFrame, errors_df: DataFrame, *partial_dfs: DataFrame
) -> DataFrame:
    minute_expr = f"{GAME_MINUTE} AS minute"
    combined_df = points_df.selectExpr(
        KEY, minute_expr, "1L AS n_rows", "struct(time, row_id) AS last", "batch"
    )
    metric_exprs = (
        "1L AS n_samples",
        f"{SQUARED_ERROR} AS squares",
        "error",
        "error AS max_error",
    )
    for df in errors_df.selectExpr(KEY, minute_expr, *metric_exprs), *partial_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    agg_exprs = (
        F.expr(f"{func}({name}) AS {name}")
        for name, func in _MINUTE_AGGREGATIONS.items()
    )
    return combined_df.groupBy(KEY, "minute").agg(*agg_exprs)


def follow_forecast_errors(
    telemetry: DataFrame,
    model: Model,
    path: str,
    features: Mapping[str, str] = POSITION_FEATURES,
    interval: str | None = None,
    layout: PointPartitioning = PointPartitioning(),
) -> StreamJob:
    """Start a job that maintains the model's cumulative error metrics for each track.

    Errors are aggregated by track and game minute. In-order points only require scoring their own
    samples. A late row shifts every subsequent sample, so all points are retained and its track
    is rescored from that row's minute onward. Both cases read only the partitions and batches
    containing the required points, regardless of how much history is stored.
    """
    spark = telemetry.sparkSession
    points_table = layout.table(spark, f"{path}/points")
    errors_table = KeyedTable(spark, f"{path}/rows", [KEY])
    minutes_table = KeyedTable(spark, f"{path}/minutes", [KEY, "minute"])

    def process_batch(points_df: DataFrame, label: str) -> None:
        if errors_table.has(label):
            return
        batch_id = batch_number(label)
        new_df = checkpoint(points_df.selectExpr("*", f"{batch_id}L AS batch"))
        if not minutes_table.has(label):
            if minutes_table.labels:
                history_df = points_table.read().where(f"batch < {batch_id}")
                minutes_df = checkpoint(
                    filter_by_changed_keys(minutes_table.current(), new_df, KEY)
                )
            else:
                history_df = new_df.where("false")
                minutes_df = _aggregate_by_minute(
                    history_df, history_df.selectExpr("*", "0D AS error")
                )
            minutes_table.upsert(
                _recompute_minute_aggregates(
                    new_df, history_df, minutes_df, model, features, layout
                ),
                label,
            )
        if not points_table.has(label):
            points_table.put(layout.placed(new_df), label)
        totals = (
            filter_by_changed_keys(minutes_table.current(), new_df, KEY)
            .where("n_samples > 0")
            .groupBy(KEY)
        )
        totals = totals.agg(
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("sum(squares) / sum(n_samples) AS mse"),
            F.expr("sum(error) / sum(n_samples) AS mean_error"),
            F.expr("max(max_error) AS max_error"),
        )
        errors_table.upsert(totals, label)
        points_table.compact()

    query = for_each_batch(_points(telemetry, features), path, interval, process_batch)
    return StreamJob(query, errors_table.current)
