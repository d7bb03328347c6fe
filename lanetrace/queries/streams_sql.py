"""DuckDB equivalents of the ``streams`` queries whose final output has no batch counterpart."""

from lanetrace.queries.inputs_sql import TRACKS
from lanetrace.queries.roles_sql import ZONE_COUNTS
from lanetrace.queries.scoring_sql import ERROR_MEASURES, FORECASTS

TRACK_STATE = f"""
WITH {TRACKS}
SELECT compound_key, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
       arg_max(pos_x, idx) AS pos_x, arg_max(pos_z, idx) AS pos_z
FROM points
GROUP BY compound_key"""

ZONE_MINUTES = f"""
WITH {TRACKS}
SELECT compound_key, floor(time / 60)::BIGINT AS game_minute, {ZONE_COUNTS}
FROM points
GROUP BY compound_key, game_minute"""

ERRORS_PER_TRACK = f"""
WITH {FORECASTS}
SELECT compound_key, count(*) AS n_samples, {ERROR_MEASURES}
FROM forecasts
GROUP BY compound_key"""
