"""DuckDB reference SQL for the queries in ``runs``."""

RUNS = r"""
runs AS (
    SELECT * EXCLUDE (parts), try_cast(parts.h AS INT) AS h, try_cast(parts.t AS INT) AS t,
           parts.model
    FROM (SELECT *, regexp_extract(file_name, '(?s)^([0-9]{1,4})_([0-9]{1,4})_(.+)\.pt$',
                                   ['h', 't', 'model']) AS parts
          FROM saved_models)
    WHERE h > 0 AND t > 0
)"""


def _numbers(field: str) -> str:
    is_number = "json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"[item::DOUBLE FOR item IN json_extract(body, '$.{field}[*]') IF {is_number}] AS {field}"


_REPORTS = f"""
reports AS (
    SELECT *, {_numbers("training_error")}, {_numbers("validation_error")}, {_numbers("test_error")}
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM run_reports)
    WHERE json_type(body) = 'OBJECT'
)"""

_METRICS = f"""{RUNS}, {_REPORTS},
metrics AS (
    SELECT runs.file_name, h, t, model, report_id,
           try_cast(body ->> 'training_size' AS BIGINT) AS training_size,
           list_avg(training_error) AS training_mse, list_avg(validation_error) AS validation_mse,
           len(test_error) AS n_test, list_avg(test_error) AS mean_test_error
    FROM runs LEFT JOIN reports ON reports.file_name = runs.file_name[:-3] || 'json'
    QUALIFY row_number() OVER (
        PARTITION BY runs.file_name ORDER BY reports.saved_at DESC, report_id DESC) = 1
)"""

RUN_METRICS = f"WITH {_METRICS} SELECT * FROM metrics"

RUN_PROBLEMS = f"""
WITH {_METRICS}
SELECT 'no_report' AS problem, file_name, report_id FROM metrics WHERE report_id IS NULL
UNION ALL
SELECT 'unreadable', file_name, report_id FROM run_reports ANTI JOIN reports USING (report_id)"""

BEST_RUNS = f"""
WITH {_METRICS}
SELECT if(model = 'linear_regression', 'linear', 'recurrent') AS family,
       row_number() OVER (
           PARTITION BY family ORDER BY round(mean_test_error, 9) NULLS LAST, file_name
       )::INT AS place,
       file_name, model, mean_test_error
FROM metrics
WHERE h = 80 AND t = 20
  AND (model = 'linear_regression' OR model LIKE '%lstm%' AND mean_test_error IS NOT NULL)
QUALIFY place <= 3"""

ERROR_HISTOGRAMS = f"""
WITH {_REPORTS},
bins AS (
    SELECT report_id, file_name, test_error, unnest(range(1, 51))::INT AS bin,
           if(list_min(test_error) = list_max(test_error), 0.5, 0) AS margin,
           list_min(test_error) - margin AS lo, list_max(test_error) + margin AS hi
    FROM reports
    WHERE len(test_error) > 0
)
SELECT report_id, file_name, bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low,
       lo + bin * (hi - lo) / 50 AS bin_high,
       len([e FOR e IN test_error IF least(1 + floor((e - lo) / (hi - lo) * 50), 50) = bin]) AS n
FROM bins"""
