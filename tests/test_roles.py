"""Tests for zone matching and role assignment."""

from math import inf, nan

import pytest

from lanetrace.operators import roles
from lanetrace.operators.cleaning import clean
from lanetrace.operators.zones import compute_zone_dwell, join_zones
from lanetrace.plans.cleaned_table import CleanedTable
from lanetrace.plans.roles import RoleTable, store_roles
from lanetrace.sources.tables import KeyedTable
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    make_full_game,
    telemetry,
    collect_sorted_tuples,
)

DWELL_SCHEMA = (
    "compound_key string, game_id bigint, team bigint, name string, first_row_id bigint, "
    "jungle_rows bigint, mid_rows bigint, bot_rows bigint"
)

# (jungle, mid, bot) row counts per player, with players in first-seen order.
UNAMBIGUOUS_ZONE_COUNTS = [(0, 0, 0), (9, 1, 0), (1, 9, 0), (0, 0, 9), (0, 0, 8)]
CONFLICTING_ZONE_COUNTS = [(0, 0, 0), (9, 9, 0), (1, 2, 0), (0, 0, 9), (0, 0, 8)]
IDLE_ZONE_COUNTS = [(0, 0, 0)] * 5


def make_zone_counts(spark, teams):
    """Build a zone count DataFrame from counts keyed by (game, team), naming each team's players p0, p1, etc."""
    players = [
        (*team_key, f"p{i}", counts)
        for team_key, player_counts in teams.items()
        for i, counts in enumerate(player_counts)
    ]
    rows = [
        (f"{game_id}_{team}_{name}", game_id, team, name, first_row_id, *counts)
        for first_row_id, (game_id, team, name, counts) in enumerate(players)
    ]
    return make_dataframe(spark, rows, DWELL_SCHEMA)


def collect_roles(roles_df):
    return [role for _, role in collect_sorted_tuples(roles_df, "compound_key", "role")]


def test_mid_can_overwrite_jungle_unless_roles_are_exclusive(spark):
    counts_df = make_zone_counts(
        spark,
        {
            (1, 100): UNAMBIGUOUS_ZONE_COUNTS,
            (1, 200): CONFLICTING_ZONE_COUNTS,
            (2, 100): IDLE_ZONE_COUNTS,
            (2, 300): UNAMBIGUOUS_ZONE_COUNTS,
        },
    )
    assert collect_roles(roles.assign_track_roles(counts_df))[:15] == [
        *("Top", "Jungle", "Mid", "Bot", "Bot"),
        *("Top", "Mid", None, "Bot", "Bot"),
        *("Mid", "Bot", "Bot", "Top", None),
    ]
    assert collect_roles(roles.assign_track_roles(counts_df, exclusive=True))[5:15] == [
        *("Top", "Jungle", "Mid", "Bot", "Bot"),
        *("Jungle", "Mid", "Bot", "Bot", "Top"),
    ]


def test_assigns_roles_only_in_ten_player_games_regardless_of_team_size(spark):
    teams = {
        (1, 100): UNAMBIGUOUS_ZONE_COUNTS[1:4],
        (1, 200): UNAMBIGUOUS_ZONE_COUNTS + IDLE_ZONE_COUNTS[:2],
        (2, 100): UNAMBIGUOUS_ZONE_COUNTS,
        (3, 100): UNAMBIGUOUS_ZONE_COUNTS * 40,
    }
    assert collect_roles(roles.assign_track_roles(make_zone_counts(spark, teams))) == [
        *("Jungle", "Mid", "Bot"),
        *("Top", "Jungle", "Mid", "Bot", "Bot", None, None),
        *[None] * 205,
    ]


def test_champion_role_comes_from_highest_game_id_and_last_team(spark):
    teams = {
        (9, 100): UNAMBIGUOUS_ZONE_COUNTS + IDLE_ZONE_COUNTS * 30,
        (10, 200): UNAMBIGUOUS_ZONE_COUNTS[1:3],
        (10, 100): [(0, 0, 0)],
    }
    assert collect_sorted_tuples(
        roles.get_champion_roles(make_zone_counts(spark, teams))
    ) == [
        ("p0", "Mid", 10, 100),
        ("p1", "Mid", 10, 200),
        ("p2", "Mid", 9, 100),
        ("p3", "Bot", 9, 100),
        ("p4", "Bot", 9, 100),
    ]


def test_zone_boundaries_are_exclusive(spark):
    positions = [
        (1000, 9000),
        (7500, 7500),
        (9000, 1000),
        (4000, 7500),
        (2550, 9000),
        (5355, 7500),
    ]
    df = clean(
        telemetry(
            spark, *({"pos_x": float(x), "pos_z": float(z)} for x, z in positions)
        )
    )
    assert collect_sorted_tuples(
        compute_zone_dwell(df),
        "n_rows",
        "top_rows",
        "mid_rows",
        "bot_rows",
        "jungle_rows",
    ) == [(6, 1, 1, 1, 2)]


def test_join_zones_matches_only_interior_points_for_any_corner_order(
    spark, any_limits
):
    corners = [
        (0.6, 0.6, 0.4, 0.4),
        (-inf, -5.0, inf, 5.0),
        (0.5, 0.0, 0.9, 1.0),
        (0.5, 0.0, 0.5, 1.0),
        (None, 0.0, 1.0, 1.0),
        (0.0, 0.0, nan, 1.0),
    ]
    schema = "box_id int, x1 double, z1 double, x2 double, z2 double"
    boxes_df = make_dataframe(
        spark, [(box_id, *box) for box_id, box in enumerate(corners)], schema
    )
    df = clean(
        telemetry(spark, *[{"pos_x": 7500.0, "pos_z": 7500.0}] * 20, {"pos_x": 7501.0})
    )
    expected = [(row_id, box_id) for row_id in range(1, 21) for box_id in (0, 1)] + [
        (21, 1),
        (21, 2),
    ]
    assert (
        collect_sorted_tuples(join_zones(df, boxes_df), "row_id", "box_id") == expected
    )


def test_store_roles_is_idempotent(spark, tmp_path):
    table = CleanedTable(spark, str(tmp_path))
    table.replace(clean(telemetry(spark, *make_full_game(1), {"name": None})))
    with pytest.raises(ValueError, match="no roles"):
        store_roles(table, recalculate=False)
    expected = [
        (None, 1, 0),
        ("Bot", 4, 4),
        ("Jungle", 2, 2),
        ("Mid", 2, 2),
        ("Top", 2, 2),
    ]
    for recalculate in (True, True, False):
        assert (
            collect_sorted_tuples(store_roles(table, recalculate=recalculate))
            == expected
        )
    assert table.read().columns.count("role") == 1


def test_incremental_updates_are_idempotent_and_recover_from_failure(
    spark, tmp_path, monkeypatch
):
    raw_df = telemetry(
        spark,
        *make_full_game(1),
        *make_full_game(2),
        *make_full_game(3),
        {"game_id": 2, "name": "extra"},
    )
    first_batch_df = raw_df.where("row_id <= 29")
    second_batch_df = raw_df.where("row_id > 29")
    role_table = RoleTable(spark, str(tmp_path))
    role_table.apply(first_batch_df)
    assert collect_sorted_tuples(
        role_table.read().where("role = 'Mid'"), "game_id"
    ) == [(1,), (1,), (2,), (2,)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        role_table.apply(second_batch_df)
    role_table = RoleTable(spark, str(tmp_path))
    role_table.apply(first_batch_df)
    role_table.apply(second_batch_df)

    assert_rows_equal(
        role_table.read(), roles.assign_track_roles(compute_zone_dwell(clean(raw_df)))
    )
    changes = KeyedTable(spark, f"{tmp_path}/roles", ["compound_key"])
    assert len(changes.labels) == 2
    assert set(collect_sorted_tuples(changes.read(changes.labels[1]), "game_id")) == {
        (2,),
        (3,),
    }
