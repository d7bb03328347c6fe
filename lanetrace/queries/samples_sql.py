"""DuckDB reference SQL for the queries in ``samples``."""

from lanetrace.queries.inputs_sql import SAMPLES, TRACKS

_ALIGNED = f"""{SAMPLES},
aligned AS (
    SELECT compound_key, anchor, history, label
    FROM samples
    WHERE n_rows >= 120 AND anchor <= (SELECT min(n_rows) FROM holdout WHERE n_rows >= 120) - 22
)"""

ALL_SAMPLES = f"WITH {SAMPLES} SELECT compound_key, anchor, history, label FROM samples"

ALIGNED_SAMPLES = f"WITH {_ALIGNED} SELECT * FROM aligned"

SAMPLE_GRID = f"""
WITH {_ALIGNED},
grid AS (
    SELECT *, unnest([5, 10, 20]) AS t
    FROM (SELECT compound_key, anchor, unnest([20, 40, 80]) AS h FROM aligned)
)
SELECT h, t, compound_key, anchor, steps[anchor - h + 2 : anchor + 1] AS history,
       steps[anchor + t + 1] AS label
FROM grid JOIN series USING (compound_key)"""

FLAT_INPUTS = f"""
WITH {TRACKS}
SELECT compound_key, idx AS anchor,
       flatten(list([z, x, hp / 5000]::FLOAT[]) OVER (track ROWS 79 PRECEDING)) AS inputs,
       lead(x::FLOAT, 20) OVER track AS label_x, lead(z::FLOAT, 20) OVER track AS label_z,
       time AS anchor_time, hp AS anchor_hp
FROM points
WINDOW track AS (PARTITION BY compound_key ORDER BY idx)
QUALIFY idx >= 79 AND label_x IS NOT NULL"""
