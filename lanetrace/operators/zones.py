"""Dwell time in role zones, and spatial joins between player positions and bounding boxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.functions.zones import ARENA, MapLayout, strictly_between
from lanetrace.operators.joins import join_lookup
from lanetrace.operators.tracks import UNIT_POSITION
from lanetrace.schema import KEY, KEY_PARTS

TRACK_COLUMNS = (KEY, *KEY_PARTS)
DWELL_COUNTS = ("n_rows", "top_rows", "mid_rows", "bot_rows", "jungle_rows")


def compute_zone_dwell(
    df: DataFrame, by: Sequence[str] = TRACK_COLUMNS, layout: MapLayout = ARENA
) -> DataFrame:
    """Compute each track's first row id and total and per-zone row counts. Supports streaming."""
    zone_counts = (
        f"count_if({predicate}) AS {zone}_rows"
        for zone, predicate in layout.zone_tests().items()
    )
    return (
        df.where(f"{KEY} IS NOT NULL")
        .groupBy(*map(expr, by))
        .agg(
            *map(
                expr,
                ("min(row_id) AS first_row_id", "count(*) AS n_rows", *zone_counts),
            )
        )
    )


def merge_dwell(partial_dwell: DataFrame) -> DataFrame:
    """Merge ``compute_zone_dwell`` results from multiple batches into per-track totals."""
    return partial_dwell.groupBy(*TRACK_COLUMNS).agg(
        expr("min(first_row_id) AS first_row_id"),
        *(expr(f"sum({column}) AS {column}") for column in DWELL_COUNTS),
    )


def join_zones(df: DataFrame, boxes: DataFrame, grid_size: int = 16) -> DataFrame:
    """Join each row to every box (``x1``, ``z1``, ``x2``, ``z2``) that strictly contains it.

    Boxes are exploded into the grid cells they overlap and equi-joined to the rows on cell id,
    so each row is only compared with nearby boxes.
    """

    def to_cell_index(coordinate: str) -> str:
        return f"int(least(greatest({coordinate} * {grid_size}, 0), {grid_size - 1}))"

    def explode_cells(axis: str) -> str:
        return f"explode(sequence({to_cell_index(axis + '1')}, {to_cell_index(axis + '2')})) AS cell_{axis}"

    has_area = " AND ".join(
        f"nanvl({axis}1, NULL) <> nanvl({axis}2, NULL)" for axis in "xz"
    )
    box_cells_df = (
        boxes.where(has_area)
        .selectExpr("*", explode_cells("x"))
        .selectExpr("*", explode_cells("z"))
        .selectExpr(*boxes.columns, f"cell_x * {grid_size} + cell_z AS _cell")
    )
    points_df = df.selectExpr("*", *UNIT_POSITION).selectExpr(
        "*", f"{to_cell_index('x')} * {grid_size} + {to_cell_index('z')} AS _cell"
    )
    is_inside = " AND ".join(
        strictly_between(axis, f"{axis}1", f"{axis}2") for axis in "xz"
    )
    return (
        join_lookup(points_df, box_cells_df, "_cell", "inner")
        .where(is_inside)
        .drop("_cell")
    )
