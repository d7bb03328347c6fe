"""DuckDB equivalents of the ``scoring`` queries that use only linear models."""

from lanetrace.queries.inputs_sql import SAMPLES
from lanetrace.queries.roles_sql import ROLES
from lanetrace.queries.runs_sql import RUNS

ERROR_MEASURES = (
    "avg(error * error / 2) AS mse, avg(error) AS mean_error, max(error) AS max_error"
)

FORECASTS = f"""{SAMPLES}, {RUNS},
linear AS MATERIALIZED (
    SELECT * FROM runs
    WHERE model = 'linear_regression' AND len(layers) = 0 AND len(head_bias) = 2
      AND [len(weights) FOR weights IN head_weights] = [2 * h, 2 * h]
      AND len([w FOR w IN flatten(head_weights) || head_bias IF isfinite(w)]) = 4 * h + 2
),
all_forecasts AS (
    SELECT file_name, h, t, split, time, compound_key, idx AS anchor,
           flatten(steps[idx - h + 2 : idx + 1])::DOUBLE[] AS inputs,
           list_dot_product(inputs, head_weights[1]) + head_bias[1] AS pred_x,
           list_dot_product(inputs, head_weights[2]) + head_bias[2] AS pred_z,
           steps[idx + t + 1][1]::DOUBLE AS true_x, steps[idx + t + 1][2]::DOUBLE AS true_z,
           sqrt((pred_x - true_x) ** 2 + (pred_z - true_z) ** 2) AS error
    FROM points JOIN series USING (compound_key) JOIN holdout USING (compound_key)
    JOIN linear ON idx >= h - 1 AND idx + t < points.n_rows
),
forecasts AS (SELECT * FROM all_forecasts WHERE file_name = '80_20_linear_regression.pt')"""

LINEAR_FORECASTS = f"""
WITH {FORECASTS}
SELECT compound_key, anchor, pred_x, pred_z, true_x, true_z, error FROM forecasts"""

ERRORS_PER_RUN_AND_SPLIT = f"""
WITH {FORECASTS}
SELECT file_name, split, h, t, count(*) AS n_samples, {ERROR_MEASURES}
FROM all_forecasts
GROUP BY ALL"""

ERRORS_PER_ROLE_AND_MINUTE = f"""
WITH {FORECASTS}, {ROLES}
SELECT role, floor(time / 60)::BIGINT AS game_minute, count(*) AS n_samples,
       count(DISTINCT compound_key) AS n_tracks, {ERROR_MEASURES}
FROM forecasts JOIN roles USING (compound_key)
GROUP BY ALL"""

ERROR_GRID = f"""
WITH {FORECASTS}
SELECT least(floor(true_x * 50), 49)::INT AS cell_x, least(floor(true_z * 50), 49)::INT AS cell_z,
       count(*) AS n_samples, avg(error) AS mean_error, max(error) AS max_error,
       avg(pred_x - true_x) AS bias_x, avg(pred_z - true_z) AS bias_z
FROM forecasts
GROUP BY ALL"""
