"""DuckDB equivalents of the ``tracks`` queries."""

from lanetrace.queries.inputs_sql import CLEAN, TRACKS

TRACK_POINTS = f"WITH {TRACKS} SELECT compound_key, idx, row_id, time, x, z FROM points"

TIME_SLICE = f"""
WITH {CLEAN}
SELECT row_id, compound_key, name, time, pos_x, pos_z
FROM clean
WHERE name IS NOT NULL AND time > 120 AND time < 132"""

TRACKS_PER_FILTER = f"""
WITH {CLEAN}
SELECT '1=1' AS row_filter, count(DISTINCT compound_key) AS n_tracks FROM clean
UNION ALL
SELECT 'time > 120', count(DISTINCT compound_key) FROM clean WHERE time > 120
UNION ALL
SELECT 'level >= 6', count(DISTINCT compound_key) FROM clean WHERE level >= 6"""

BOUNDING_BOXES = f"""
WITH {TRACKS}
SELECT compound_key, count(*) AS n_rows,
       min(pos_x) - 0.05 * (max(pos_x) - min(pos_x)) AS x_min,
       max(pos_x) + 0.05 * (max(pos_x) - min(pos_x)) AS x_max,
       min(pos_z) - 0.05 * (max(pos_z) - min(pos_z)) AS z_min,
       max(pos_z) + 0.05 * (max(pos_z) - min(pos_z)) AS z_max
FROM points
GROUP BY compound_key"""

ROW_OFFSETS = f"""
WITH {CLEAN}
SELECT compound_key, row_number() OVER keys - 1 AS key_rank, count(*) AS n_rows,
       (sum(count(*)) OVER keys - count(*))::BIGINT AS row_offset
FROM clean
GROUP BY compound_key
WINDOW keys AS (ORDER BY compound_key NULLS FIRST)"""

KEY_PAGE = f"""
WITH {CLEAN}
SELECT row_number() OVER (ORDER BY compound_key NULLS FIRST) - 1 AS key_rank, compound_key,
       count(*) AS n_rows
FROM clean
WHERE time > 60
GROUP BY compound_key
QUALIFY key_rank BETWEEN 20 AND 39"""

ROW_PAGE = f"""
WITH {CLEAN}
SELECT row_number() OVER (ORDER BY compound_key NULLS FIRST, time, row_id) - 1 AS row_no,
       row_id, compound_key, time, pos_x / 15000 AS x, pos_z / 15000 AS z
FROM clean
QUALIFY row_no BETWEEN 2000 AND 2999"""

TRACK_PAGE = f"""
WITH {CLEAN}
SELECT dense_rank() OVER (ORDER BY compound_key) - 1 AS key_rank, compound_key,
       row_number() OVER (PARTITION BY compound_key ORDER BY time, row_id) - 1 AS idx,
       row_id, pos_x / 15000 AS x, pos_z / 15000 AS z
FROM clean
WHERE compound_key IS NOT NULL AND hp > 0
QUALIFY key_rank BETWEEN 20 AND 39"""

HOLDOUT_SIZES = f"""
WITH {CLEAN},
shares AS (
    SELECT amount, (SELECT count(DISTINCT compound_key) FROM clean) AS n_tracks
    FROM unnest([0.5, 1, 100, 1000]::DOUBLE[]) AS requested(amount)
)
SELECT amount, n_tracks, floor(n_tracks * (0.8::DOUBLE * share))::BIGINT AS n_train,
       least(n_tracks - n_train, floor(n_tracks * (0.2::DOUBLE * share))::BIGINT) AS n_test
FROM (SELECT *, if(amount < 1, amount, least(1, amount / n_tracks)) AS share FROM shares)"""

HOLDOUT = f"WITH {TRACKS} SELECT * FROM holdout"
