"""DuckDB reference SQL for the queries in ``catalog`` that do not parse HTML."""

from lanetrace.queries.inputs_sql import CHAMPIONS, CLEAN

CHAMPION_RECORDS = f"WITH {CHAMPIONS} SELECT * FROM records"

DECODED_NAMES = f"""
WITH {CLEAN}, {CHAMPIONS}
SELECT name, n_rows, code, alias, lower(alias) || '.png' AS icon_file,
       file_name IS NOT NULL AS icon_stored
FROM (SELECT name, count(*) AS n_rows FROM clean WHERE name IS NOT NULL GROUP BY name)
LEFT JOIN codes USING (name)
LEFT JOIN stored_icons ON file_name = lower(alias) || '.png'"""
