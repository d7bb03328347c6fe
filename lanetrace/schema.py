"""The telemetry data model: each row holds one player's state at one tick."""

from collections.abc import Iterable

# Scale factors that normalize position, game time and health to roughly [0, 1].
MAP_WIDTH = 15000
TIME_SCALE = 1800
HP_SCALE = 5000

# Ticks up to this second are recorded while the game is still loading.
WARM_UP_SECONDS = 5

PLAYERS_PER_GAME = 10
TEAMS = (100, 200)
ROLES = ("Top", "Jungle", "Mid", "Bot")

# A track is one player in one game. Its rows are ordered by time, with row_id breaking ties.
KEY = "compound_key"
KEY_PARTS = ("game_id", "team", "name")
TRACK_ORDER = ("time", "row_id")
POSITION = ("pos_x", "pos_z")

ALL_ROWS_FILTER = "1=1"

# The columns of a recording, with their Spark types.
TELEMETRY_TYPES = {
    "game_id": "bigint",
    "time": "double",
    "name": "string",
    "hp": "double",
    "max_hp": "double",
    "mana": "double",
    "max_mana": "double",
    "armor": "double",
    "mr": "double",
    "ad": "double",
    "ap": "double",
    "level": "bigint",
    "atk_range": "double",
    "visible": "bigint",
    "team": "bigint",
    "pos_x": "double",
    "pos_z": "double",
    "q_name": "string",
    "q_cd": "double",
    "w_name": "string",
    "w_cd": "double",
    "e_name": "string",
    "e_cd": "double",
    "r_name": "string",
    "r_cd": "double",
    "d_name": "string",
    "d_cd": "double",
    "f_name": "string",
    "f_cd": "double",
}

# The columns that every recorder version writes, and that merging keeps by default.
MERGE_COLUMNS = ("name", "pos_x", "pos_z", "time", "hp", "team", "game_id")


def telemetry_ddl(columns: Iterable[str] = TELEMETRY_TYPES) -> str:
    """Return the DDL schema string for the given telemetry columns."""
    return ", ".join(f"{column} {TELEMETRY_TYPES[column]}" for column in columns)


TELEMETRY_SCHEMA = f"row_id bigint, {telemetry_ddl()}"

# The subset of columns read by the track, zone, role and position jobs.
MOVEMENT_SCHEMA = f"row_id bigint, {telemetry_ddl([*KEY_PARTS, 'time', *POSITION])}"


def normalized(column: str) -> str:
    """Return the column name for the scaled or encoded version of ``column``."""
    return f"normalized_{column}"
