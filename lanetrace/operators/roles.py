"""Infer player roles from zone dwell time.

Roles are assigned from one row per track (see ``compute_zone_dwell``). A corrupt game can have
any number of tracks, so each game is first limited to its few relevant candidates. Spark pushes
this rank limit below the shuffle, which bounds the rows held by any task.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.operators.joins import Dimension, join_lookup
from lanetrace.operators.zones import TRACK_COLUMNS, compute_zone_dwell
from lanetrace.schema import KEY, PLAYERS_PER_GAME
from lanetrace.session import checkpoint

# (role, score expression, slots per team), in assignment order.
_ROLE_SLOTS = (
    ("Jungle", "jungle_rows", 1),
    ("Mid", "mid_rows", 1),
    ("Bot", "bot_rows", 2),
    ("Top", "0L", 1),
)
_SLOTS_PER_TEAM = sum(n_slots for _, _, n_slots in _ROLE_SLOTS)


def compute_game_completeness(
    df: DataFrame, n_players: int = PLAYERS_PER_GAME
) -> DataFrame:
    """Count rows, tracks and teams per game, and flag games with exactly ``n_players`` tracks."""
    track_counts_df = (
        df.where(f"{KEY} IS NOT NULL").groupBy("game_id", "team", "name").count()
    )
    team_counts_df = track_counts_df.groupBy("game_id", "team").agg(
        expr("sum(count) AS n_rows"), expr("count(*) AS n_tracks")
    )
    return team_counts_df.groupBy("game_id").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_tracks) AS n_tracks"),
        expr("count(*) AS n_teams"),
        expr("max(n_tracks) AS largest_team"),
        expr(f"sum(n_tracks) = {n_players} AS complete"),
    )


def filter_complete_games(
    dwell_df: DataFrame, n_players: int = PLAYERS_PER_GAME
) -> DataFrame:
    """Filter to the tracks of games that have exactly ``n_players`` tracks."""
    rank_expr = "row_number() OVER (PARTITION BY game_id ORDER BY first_row_id)"
    return (
        dwell_df.selectExpr("*", f"{rank_expr} AS _no")
        .where(f"_no <= {n_players + 1}")
        .selectExpr("*", "count(*) OVER (PARTITION BY game_id) AS _seen")
        .where(f"_seen = {n_players}")
        .drop("_no", "_seen")
    )


def _get_role_candidates(dwell_df: DataFrame) -> DataFrame:
    """Return the tracks that rank in their team's top ``_SLOTS_PER_TEAM`` for any role score."""
    score_exprs = ", ".join(score_expr for _, score_expr, _ in _ROLE_SLOTS)
    window = "PARTITION BY game_id, team, _contest ORDER BY _score DESC, first_row_id"
    return (
        dwell_df.selectExpr(
            "*", f"posexplode(array({score_exprs})) AS (_contest, _score)"
        )
        .selectExpr("*", f"row_number() OVER ({window}) AS _place")
        .where(f"_place <= {_SLOTS_PER_TEAM}")
        .drop("_contest", "_score", "_place")
        .distinct()
    )


def _fill_role_slots(
    tracks_df: DataFrame, exclusive: bool, output_column: str = "role"
) -> DataFrame:
    """Assign each team's roles in ``_ROLE_SLOTS`` order. The lowest ``first_row_id`` breaks ties."""
    tracks_df = tracks_df.withColumn(output_column, expr("CAST(NULL AS STRING)"))
    for role, score_expr, n_slots in _ROLE_SLOTS:
        is_eligible = (
            "true" if role == "Mid" and not exclusive else f"{output_column} IS NULL"
        )
        order_by = f"{is_eligible} DESC, {score_expr} DESC, first_row_id"
        rank_expr = (
            f"row_number() OVER (PARTITION BY game_id, team ORDER BY {order_by})"
        )
        role_expr = (
            f"IF({is_eligible} AND {rank_expr} <= {n_slots}, '{role}', {output_column})"
        )
        tracks_df = tracks_df.withColumn(output_column, expr(role_expr))
    return tracks_df


def get_role_assignments(dwell_df: DataFrame, exclusive: bool = False) -> DataFrame:
    """Return the key and ``role`` of each track that is assigned a role, for complete games only.

    In each team, 'Jungle' has the most jungle rows, 'Mid' the most mid rows, the two 'Bot' players
    the most bottom rows among the rest, and 'Top' is the first remaining player. Unless
    ``exclusive`` is set, a jungler who also leads in mid rows becomes 'Mid', leaving no jungler.
    """
    return (
        _fill_role_slots(filter_complete_games(dwell_df), exclusive)
        .where("role IS NOT NULL")
        .select(KEY, "role")
    )


def assign_track_roles(dwell_df: DataFrame, exclusive: bool = False) -> DataFrame:
    """Return each track's game, team, name and ``role`` from ``get_role_assignments``, if any."""
    dwell_df = checkpoint(dwell_df)
    return dwell_df.select(*TRACK_COLUMNS).join(
        get_role_assignments(dwell_df, exclusive), KEY, "left"
    )


def compare_exclusive_roles(dwell_df: DataFrame) -> DataFrame:
    """Return each track's exclusive-mode ``role`` and whether it ``differs`` from the default."""
    dwell_df = checkpoint(dwell_df)
    comparison_df = _fill_role_slots(
        _fill_role_slots(filter_complete_games(dwell_df), False, "usual"), True
    ).select(KEY, "role", "usual")
    return dwell_df.join(comparison_df, KEY, "left").selectExpr(
        *TRACK_COLUMNS, "role", "NOT role <=> usual AS differs"
    )


def with_roles(df: DataFrame, exclusive: bool = False) -> DataFrame:
    """Add each track's ``role`` to cleaned rows, replacing any existing ``role`` column."""
    dwell_df = checkpoint(compute_zone_dwell(df))
    # Null-key rows are missing from the track counts and may be numerous, so treat null as a hot key.
    null_key_df = df.sparkSession.sql(f"SELECT string(NULL), {sys.maxsize}L")
    counts_df = dwell_df.select(KEY, "n_rows").union(null_key_df)
    roles_dim = Dimension.of(get_role_assignments(dwell_df, exclusive))
    return roles_dim.attach_to(df.drop("role"), KEY, sizes=counts_df)


def get_champion_roles(dwell_df: DataFrame) -> DataFrame:
    """Return each champion's latest role by ``game_id``, including incomplete games.

    If the champion has a role on several teams in that game, the team that appeared last is used.
    ``role_game_id`` and ``role_team`` identify the source game and team.
    """
    team_first_seen = "min(first_row_id) OVER (PARTITION BY game_id, team) AS team_seen"
    assigned_df = _fill_role_slots(
        _get_role_candidates(dwell_df), exclusive=False
    ).selectExpr("*", team_first_seen)
    latest_df = (
        assigned_df.where("role IS NOT NULL")
        .groupBy("name")
        .agg(expr("max(struct(game_id, team_seen, team, role)) AS latest"))
    )
    return latest_df.selectExpr(
        "name",
        "latest.role",
        "latest.game_id AS role_game_id",
        "latest.team AS role_team",
    )


def with_champion_roles(df: DataFrame) -> DataFrame:
    """Join the ``get_champion_roles`` columns to cleaned rows on ``name``."""
    return join_lookup(
        df.drop("role"), get_champion_roles(compute_zone_dwell(df)), "name"
    )


def compute_role_distribution(df: DataFrame) -> DataFrame:
    """Count rows and tracks per role, including the null role."""
    return (
        df.groupBy("role", KEY)
        .count()
        .groupBy("role")
        .agg(expr("sum(count) AS n_rows"), expr(f"count({KEY}) AS n_tracks"))
    )
