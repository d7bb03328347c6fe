"""Queries for map zones and the player roles derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lanetrace.operators import roles, zones
from lanetrace.plans.cleaned_table import CLEANED_NAME, CleanedTable
from lanetrace.plans.roles import RoleTable, store_roles
from lanetrace.queries.inputs import read_clean, read_telemetry
from lanetrace.schema import KEY
from lanetrace.session import new_work_folder
from lanetrace.sources.tables import read_table


def zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to every analyst-defined bounding box that contains it."""
    boxes = read_table(spark, data_dir, "map_zones")
    matches = zones.join_zones(read_clean(spark, data_dir), boxes)
    return matches.select("row_id", "box_id", "zone_name")


def zone_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's rows in the top, mid, bot and jungle zones."""
    return zones.compute_zone_dwell(read_clean(spark, data_dir))


def game_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, tracks and teams per game, and flag games with exactly ten players."""
    return roles.compute_game_completeness(read_clean(spark, data_dir))


def track_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player's team role based on zone dwell time."""
    return roles.assign_track_roles(zone_dwell(spark, data_dir))


def track_roles_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign roles with the jungler excluded from mid, and flag differences from the default."""
    return roles.compare_exclusive_roles(zone_dwell(spark, data_dir))


def role_by_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's role in its latest game and the number of rows labelled with it."""
    labelled = roles.with_champion_roles(read_clean(spark, data_dir)).where(
        "name IS NOT NULL"
    )
    grouped = labelled.groupBy("name", "role", "role_game_id", "role_team")
    return grouped.agg(expr("count(*)")).toDF(
        "name", "role", "game_id", "team", "n_rows"
    )


def assign_and_store_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write roles to the cleaned table and return row and track counts per role."""
    target = CleanedTable(spark, new_work_folder(spark, CLEANED_NAME))
    return store_roles(target, read_clean(spark, data_dir))


def incremental_role_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each game's first 30 seconds, then the rest, and report how the roles change."""
    telemetry = read_telemetry(spark, data_dir)
    role_table = RoleTable(spark, new_work_folder(spark, "roles"))
    role_table.apply(telemetry.where("time <= 30"), "opening")
    previous_roles = role_table.read().selectExpr(
        KEY, "role AS role_before", "true AS known"
    )
    role_table.apply(telemetry.where("(time <= 30) IS NOT TRUE"), "rest")
    outcome_expr = "IF(known, IF(role <=> role_before, 'same', 'changed'), 'new')"
    return (
        role_table.read()
        .join(previous_roles, KEY, "left")
        .selectExpr(KEY, "role_before", "role", f"{outcome_expr} AS outcome")
    )
