"""Common table expressions shared by the DuckDB reference queries."""

from lanetrace.schema import TELEMETRY_TYPES

NUMERIC_COLUMNS = [
    column for column, dtype in TELEMETRY_TYPES.items() if dtype != "string"
]
STRING_COLUMNS = [
    column for column, dtype in TELEMETRY_TYPES.items() if dtype == "string"
]

_NAN_TO_NULL = ", ".join(
    f"if(isnan({column}), NULL, {column}) AS {column}"
    for column, dtype in TELEMETRY_TYPES.items()
    if dtype == "double"
)

CLEAN = f"""
telemetry AS (SELECT * REPLACE ({_NAN_TO_NULL}) FROM champs),
clean AS (
    SELECT *, game_id || '_' || team || '_' || name AS compound_key
    FROM telemetry
    WHERE name IS DISTINCT FROM '' AND time > 5
      AND pos_x > 0 AND pos_x < 15000 AND pos_z > 0 AND pos_z < 15000
)"""

TRACKS = f"""{CLEAN},
points AS (
    SELECT *, pos_x / 15000 AS x, pos_z / 15000 AS z,
           row_number() OVER (PARTITION BY compound_key ORDER BY time, row_id) - 1 AS idx,
           count(*) OVER (PARTITION BY compound_key) AS n_rows
    FROM clean
    WHERE compound_key IS NOT NULL
),
holdout AS (
    SELECT compound_key, row_number() OVER (ORDER BY compound_key) - 1 AS key_rank,
           CASE WHEN key_rank < 4 * count(*) OVER () // 5 THEN 'train'
                WHEN key_rank < 4 * count(*) OVER () // 5 + count(*) OVER () // 5 THEN 'test'
                ELSE 'unused' END AS split,
           count(*) AS n_rows
    FROM points
    GROUP BY compound_key
)"""

SAMPLES = f"""{TRACKS},
series AS (
    SELECT compound_key, list([x::FLOAT, z::FLOAT] ORDER BY idx) AS steps
    FROM points
    GROUP BY compound_key
),
samples AS (
    SELECT compound_key, idx AS anchor, steps[idx - 78 : idx + 1] AS history,
           steps[idx + 21] AS label, name, time, hp, split, points.n_rows
    FROM points JOIN series USING (compound_key) JOIN holdout USING (compound_key)
    WHERE idx >= 79 AND idx + 20 < points.n_rows
)"""

CHAMPIONS = """
answers AS (
    SELECT champion_id, CASE WHEN json_valid(body) THEN body::JSON END AS body
    FROM champion_responses
    WHERE status = 200
),
records AS (
    SELECT body ->> 'name' AS name, champion_id,
           CASE WHEN json_type(body, '$.alias') = 'VARCHAR' AND (body ->> 'alias') <> ''
                THEN body ->> 'alias' ELSE name END AS alias
    FROM answers
    WHERE json_type(body, '$.name') = 'VARCHAR' AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY champion_id DESC, alias DESC) = 1
),
codes AS (
    SELECT name, code, (SELECT min(alias) FROM records WHERE champion_id = code) AS alias
    FROM (SELECT alias AS name, min(champion_id) AS code FROM records GROUP BY alias)
)"""
