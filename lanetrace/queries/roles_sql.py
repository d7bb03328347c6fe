"""DuckDB reference SQL for the queries in ``roles``."""

from lanetrace.queries.inputs_sql import CLEAN, TRACKS

ZONE_COUNTS = """
    count(*) AS n_rows,
    count(*) FILTER (x < 0.17 AND z > 0.17 OR x > 0.17 AND x < 0.83 AND z > 0.83) AS top_rows,
    count(*) FILTER (least(x, z) > 0.35700000000000004e0 AND greatest(x, z) < 0.643) AS mid_rows,
    count(*) FILTER (x > 0.17 AND z < 0.17 OR x > 0.83 AND z > 0.17 AND z < 0.83) AS bot_rows,
    count(*) FILTER (least(x, z) > 0.19 AND greatest(x, z) < 0.8099999999999999e0) - mid_rows
        AS jungle_rows"""

_DWELL = f"SELECT compound_key, game_id, team, name, min(row_id) AS first_row_id, {ZONE_COUNTS}"


def _roles(rows: str = "true", players: str = "= 10", mid_from: str = "true") -> str:
    """Build a subquery that assigns track roles from the ``points`` matching the ``rows`` filter."""
    return f"""(
    WITH dwell AS ({_DWELL} FROM points WHERE {rows} GROUP BY compound_key, game_id, team, name),
    junglers AS (
        SELECT *, count(*) OVER (PARTITION BY game_id) {players} AS has_roles,
               row_number() OVER (side ORDER BY jungle_rows DESC, first_row_id) = 1 AS jungle
        FROM dwell WINDOW side AS (PARTITION BY game_id, team)
    ),
    mids AS (
        SELECT *, {mid_from} AND row_number() OVER (
            PARTITION BY game_id, team, {mid_from} ORDER BY mid_rows DESC, first_row_id) = 1 AS mid
        FROM junglers
    ),
    bots AS (
        SELECT *, NOT (jungle OR mid) AND row_number() OVER (
            PARTITION BY game_id, team, jungle OR mid ORDER BY bot_rows DESC, first_row_id) <= 2
            AS bot
        FROM mids
    )
    SELECT compound_key, game_id, team, name, first_row_id,
           CASE WHEN NOT has_roles THEN NULL WHEN mid THEN 'Mid' WHEN jungle THEN 'Jungle'
                WHEN bot THEN 'Bot'
                WHEN row_number() OVER (
                    PARTITION BY game_id, team, jungle OR mid OR bot ORDER BY first_row_id) = 1
                THEN 'Top' END AS role
    FROM bots
)"""


ROLES = f"roles AS {_roles()}"

ZONE_MATCHES = f"""
WITH {CLEAN}
SELECT row_id, box_id, zone_name
FROM clean JOIN map_zones
  ON pos_x / 15000 > least(x1, x2) AND pos_x / 15000 < greatest(x1, x2)
 AND pos_z / 15000 > least(z1, z2) AND pos_z / 15000 < greatest(z1, z2)
WHERE NOT (isnan(x1) OR isnan(x2) OR isnan(z1) OR isnan(z2))"""

ZONE_DWELL = (
    f"WITH {TRACKS} {_DWELL} FROM points GROUP BY compound_key, game_id, team, name"
)

GAME_COMPLETENESS = f"""
WITH {TRACKS}
SELECT game_id, count(*) AS n_rows, count(DISTINCT compound_key) AS n_tracks,
       count(DISTINCT team) AS n_teams, max(team_size) AS largest_team, n_tracks = 10 AS complete
FROM (SELECT *, count(DISTINCT name) OVER (PARTITION BY game_id, team) AS team_size FROM points)
GROUP BY game_id"""

TRACK_ROLES = f"WITH {TRACKS}, {ROLES} SELECT * EXCLUDE (first_row_id) FROM roles"

EXCLUSIVE_ROLES = f"""
WITH {TRACKS}, {ROLES}
SELECT strict.* EXCLUDE (first_row_id), strict.role IS DISTINCT FROM roles.role AS differs
FROM {_roles(mid_from="NOT jungle")} AS strict JOIN roles USING (compound_key)"""

CHAMPION_ROLES = f"""
WITH {TRACKS},
seen AS (
    SELECT *, min(first_row_id) OVER (PARTITION BY game_id, team) AS team_seen
    FROM {_roles(players="> 0")}
),
latest AS (
    SELECT * FROM seen
    WHERE role IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY game_id DESC, team_seen DESC) = 1
)
SELECT name, role, latest.game_id, latest.team, count(*) AS n_rows
FROM clean LEFT JOIN latest USING (name)
WHERE name IS NOT NULL
GROUP BY ALL"""

ROLE_DISTRIBUTION = f"""
WITH {TRACKS}, {ROLES}
SELECT role, count(*) AS n_rows, count(DISTINCT compound_key) AS n_tracks
FROM clean LEFT JOIN roles USING (compound_key)
GROUP BY role"""

ROLE_CHANGES = f"""
WITH {TRACKS}, {ROLES}
SELECT roles.compound_key, early.role AS role_before, roles.role,
       CASE WHEN early.name IS NULL THEN 'new'
            WHEN early.role IS NOT DISTINCT FROM roles.role THEN 'same'
            ELSE 'changed' END AS outcome
FROM roles LEFT JOIN {_roles(rows="time <= 30")} AS early USING (compound_key)"""
