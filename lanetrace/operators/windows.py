"""Wide tables for temporal analysis: strided windows over players and over whole teams."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.operators.tracks import Tracks
from lanetrace.schema import ROLES, TEAMS
from lanetrace.session import checkpoint

STEPS = 5
STRIDE = 20

# Default value columns for player-level and team-level analysis.
PLAYER_VALUES = ("pos_x", "pos_z", "game_id", "hp", "max_hp", "max_mana", "armor", "ad")
TEAM_VALUES = ("ad", "armor", "max_hp", "pos_x", "pos_z")

# Tolerance for comparing snapshots, as means of equal values can differ by floating-point error.
MEAN_TOLERANCE = 1e-9


def build_strided_windows(
    tracks: Tracks,
    columns: Sequence[str] = PLAYER_VALUES,
    steps: int = STEPS,
    stride: int = STRIDE,
    name: str = "{column}_lag_{step}",
) -> DataFrame:
    """Build a window of ``steps`` rows, ``stride`` apart, at every ``stride``-th row of a track.

    Each window is one output row. Step 1 is the oldest, at ``start_idx``. The track must extend
    a full stride past a window's last step.
    """
    if steps < 1 or stride < 1:
        raise ValueError("steps and stride must be at least 1")
    span = steps * stride
    blocks = tracks.blocks(
        {"points": f"struct({', '.join(columns)})"}, before=0, after=span
    )
    min_start = f"(own_from + {stride - 1}) div {stride} * {stride}"
    max_start = f"least(own_to, n_rows - {span + 1})"
    downsampled_df = blocks.where(f"{min_start} <= {max_start}").selectExpr(
        tracks.key,
        f"sequence({min_start}, {max_start}, {stride}) AS starts",
        f"filter(points, (point, i) -> (first_idx + i) % {stride} = 0) AS on_stride",
    )
    step_exprs = ", ".join(
        f"on_stride[i + {step}].{column} AS {name.format(column=column, step=step + 1)}"
        for column, step in product(columns, range(steps))
    )
    windows_expr = (
        f"transform(starts, (start, i) -> struct(start AS start_idx, {step_exprs}))"
    )
    return downsampled_df.selectExpr(tracks.key, f"inline({windows_expr})")


def get_window_value_columns(windows: DataFrame) -> list[str]:
    """Return a window table's value columns, which follow its key and ``start_idx``."""
    return windows.columns[2:]


def build_team_snapshots(
    df: DataFrame, columns: Sequence[str] = TEAM_VALUES
) -> DataFrame:
    """Pivot rows with a ``role`` into one row per game and tick.

    Each ``VALUE_ROLE_TEAM`` column is a mean, so the two bottom-lane players are averaged together.
    """
    assigned_df = df.where(f"role IS NOT NULL AND team IN {TEAMS}")
    mean_exprs = (
        f"avg({column}) FILTER (WHERE team = {team} AND role = '{role}') "
        f"AS {column}_{role.lower()}_{team}"
        for column, role, team in product(columns, sorted(ROLES), TEAMS)
    )
    return assigned_df.groupBy("game_id", "time").agg(*map(expr, mean_exprs))


def build_team_windows(
    snapshots: DataFrame, steps: int = STEPS, stride: int = STRIDE
) -> DataFrame:
    """Build strided windows over each game's snapshots, with ``VALUE_ROLE_TEAM_STEP`` columns."""
    game_tracks = Tracks.of(checkpoint(snapshots), key="game_id", order=["time"])
    columns = [
        column for column in snapshots.columns if column not in ("game_id", "time")
    ]
    return build_strided_windows(
        game_tracks, columns, steps, stride, name="{column}_{step}"
    )
