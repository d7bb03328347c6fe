"""Telemetry coverage statistics: track counts, per-minute coverage and bounding boxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lanetrace.functions.literals import double, text
from lanetrace.functions.numbers import GAME_MINUTE
from lanetrace.schema import KEY

# A theta sketch of 2**15 hashes is exact up to that many values, and within about 0.6% beyond.
_SKETCH_BITS = 15

# Game minute has low cardinality, so salt it to pre-aggregate sketches across this many tasks.
_SKETCH_SALTS = 256


def count_distinct_tracks(df: DataFrame, row_filters: Sequence[str]) -> DataFrame:
    """Return the exact number of tracks with a row matching each filter, in a single scan."""
    matches_df = (
        df.where(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(
            *(
                expr(f"bool_or({predicate}) AS passed_{i}")
                for i, predicate in enumerate(row_filters)
            )
        )
    )
    count_exprs = ", ".join(
        f"struct({text(predicate)} AS row_filter, count_if(passed_{i}) AS n_tracks)"
        for i, predicate in enumerate(row_filters)
    )
    return matches_df.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        "inline(counts)"
    )


def compute_minute_coverage(df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct tracks and games per minute. Totals have a null minute."""
    sketches_df = (
        df.where(f"{KEY} IS NOT NULL")
        .withColumn("salt", expr(f"spark_partition_id() % {_SKETCH_SALTS}"))
        .groupBy(expr(f"{GAME_MINUTE} AS game_minute"), "salt")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"theta_sketch_agg({KEY}, {_SKETCH_BITS}) AS tracks"),
            expr(f"theta_sketch_agg(game_id, {_SKETCH_BITS}) AS games"),
        )
    )
    # Build the grand total explicitly, because a rollup would omit it for empty input.
    exploded_df = sketches_df.withColumn(
        "game_minute", expr("explode(array(game_minute, NULL))")
    )
    zero_total_df = df.sparkSession.sql("SELECT 0L AS n_rows")
    partial_aggs_df = exploded_df.unionByName(zero_total_df, allowMissingColumns=True)
    return partial_aggs_df.groupBy("game_minute").agg(
        expr("sum(n_rows) AS n_rows"),
        *(
            expr(
                f"theta_sketch_estimate(theta_union_agg({column}, {_SKETCH_BITS})) AS approx_{column}"
            )
            for column in ("tracks", "games")
        ),
    )


def filter_time_range(
    df: DataFrame,
    champion_names: Sequence[str] | None = None,
    start: float | None = None,
    end: float | None = None,
) -> DataFrame:
    """Filter to ``start < time < end`` for the given champions (default: any non-null name)."""
    filtered_df = df.where(
        "name IS NOT NULL"
        if champion_names is None
        else col("name").isin(list(champion_names))
    )
    if start is not None:
        filtered_df = filtered_df.where(f"time > {double(start)}")
    if end is not None:
        filtered_df = filtered_df.where(f"time < {double(end)}")
    return filtered_df


def compute_bounding_boxes(
    df: DataFrame, padding: float = 0.05, key: str = KEY
) -> DataFrame:
    """Compute each key's bounding box, padded on every side by a fraction of the axis range."""
    bound_exprs = []
    for axis in ("x", "z"):
        min_expr = f"min(pos_{axis})"
        max_expr = f"max(pos_{axis})"
        margin = f"{double(padding)} * ({max_expr} - {min_expr})"
        bound_exprs += [
            f"{min_expr} - {margin} AS {axis}_min",
            f"{max_expr} + {margin} AS {axis}_max",
        ]
    grouped = df.where(f"{key} IS NOT NULL").groupBy(key)
    return grouped.agg(expr("count(*) AS n_rows"), *map(expr, bound_exprs))
