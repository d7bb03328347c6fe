"""DuckDB reference SQL for the queries in ``preparation``."""

from lanetrace.queries.inputs_sql import (
    CHAMPIONS,
    CLEAN,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
)


def _unpivot_string_columns(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT row_id, '{column}' AS column_enum, {column} AS category FROM {table}"
        for column in STRING_COLUMNS
    )


_DICTIONARY = f"""{CLEAN},
loaded AS (SELECT * FROM telemetry WHERE time > 5),
dictionary AS (
    SELECT column_enum, category,
           row_number() OVER (PARTITION BY column_enum ORDER BY min(row_id))::INT AS code
    FROM ({_unpivot_string_columns("loaded")})
    WHERE category IS NOT NULL
    GROUP BY column_enum, category
)"""

_MAXIMA = " UNION ALL ".join(
    f"SELECT '{column}' AS column_enum, max({column})::DOUBLE AS max_value FROM loaded"
    for column in NUMERIC_COLUMNS
)
_MAX_SCALED_EXPRS = ", ".join(
    f"{c} / (SELECT nullif(max({c}), 0) FROM telemetry WHERE time > 5) AS normalized_{c}"
    for c in NUMERIC_COLUMNS
)
_CODES = ", ".join(
    f"(SELECT code FROM dictionary WHERE column_enum = '{c}' AND category = {c}) AS normalized_{c}"
    for c in STRING_COLUMNS
)

CLEAN_ROWS = f"WITH {CLEAN} SELECT * FROM clean"

VALIDATION_COUNTS_PER_GAME = f"""
WITH {CLEAN}
SELECT game_id,
       CASE WHEN name = '' THEN 'empty_name'
            WHEN time IS NULL OR time <= 5 THEN 'bad_time'
            WHEN pos_x IS NULL OR pos_z IS NULL THEN 'no_position'
            WHEN least(pos_x, pos_z) <= 0 OR greatest(pos_x, pos_z) >= 15000 THEN 'off_map'
            WHEN game_id IS NULL OR team IS NULL OR name IS NULL THEN 'kept_without_key'
            ELSE 'kept' END AS verdict,
       count(*) AS n_rows, min(row_id) AS first_row_id
FROM telemetry
GROUP BY ALL"""

SCALED_BY_MAXIMA = f"WITH {CLEAN} SELECT row_id, {_MAX_SCALED_EXPRS} FROM clean"

ENCODED_CATEGORIES = f"WITH {_DICTIONARY} SELECT row_id, {_CODES} FROM clean"

FITTED_RULES = f"""
WITH {_DICTIONARY}
SELECT column_enum, 'expression' AS normalization_type,
       '({{column_name}} / {{max_value}})' AS normalization_expression, max_value,
       NULL::VARCHAR AS category, NULL::INT AS code
FROM ({_MAXIMA})
WHERE max_value IS NOT NULL
UNION ALL
SELECT column_enum, 'case', NULL, NULL, category, code FROM dictionary"""

UNSEEN_CATEGORIES = f"""
WITH {CLEAN},
known AS (
    SELECT column_enum, CASE WHEN json_valid(cases) THEN json_keys(cases) ELSE [] END AS listed
    FROM normalization_rules
    WHERE normalization_type = 'case'
)
SELECT column_enum, category, count(*) AS n_rows, min(row_id) AS first_row_id
FROM ({_unpivot_string_columns("clean")}) JOIN known USING (column_enum)
WHERE category IS NOT NULL AND NOT list_contains(listed, category)
GROUP BY ALL"""

CLEANED_WITH_FIXED_SCALES = f"""
WITH {CLEAN}, {CHAMPIONS}
SELECT row_id, compound_key, pos_x / 15000 AS normalized_pos_x, pos_z / 15000 AS normalized_pos_z,
       time / 1800 AS normalized_time, hp / 5000 AS normalized_hp, code AS normalized_name
FROM clean LEFT JOIN codes USING (name)"""

TOP_NAME_AND_TRACK = f"""
WITH {CLEAN},
keyed AS (
    SELECT 'name' AS lookup, name AS wanted, * FROM clean
    UNION ALL
    SELECT 'key', compound_key, * FROM clean
),
busiest AS (
    SELECT lookup, wanted
    FROM keyed
    WHERE wanted IS NOT NULL
    GROUP BY lookup, wanted
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, wanted) = 1
)
SELECT lookup, row_id, compound_key, name, time, pos_x, pos_z
FROM keyed JOIN busiest USING (lookup, wanted)"""

CACHED_KEY_COUNTS = f"""
WITH {CLEAN}
SELECT 'champs_cleaned' AS table_name, '1=1' AS row_filter, compound_key, count(*) AS n_rows
FROM clean
GROUP BY compound_key
UNION ALL
SELECT 'champs_cleaned', 'time > 120', compound_key, count(*)
FROM clean
WHERE time > 120
GROUP BY compound_key"""
