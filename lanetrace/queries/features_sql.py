"""DuckDB reference SQL for the queries in ``features``."""

from itertools import product

from lanetrace.queries.inputs_sql import CLEAN, NUMERIC_COLUMNS, TRACKS
from lanetrace.queries.roles_sql import ROLES

_FEATURES = [
    column for column in NUMERIC_COLUMNS if column not in ("visible", "pos_x", "pos_z")
]
_PLAYER_STEPS = {
    f"{column}_lag_{step}": f"lead({column}, {20 * (step - 1)}) OVER track"
    for column in (
        "pos_x",
        "pos_z",
        "game_id",
        "hp",
        "max_hp",
        "max_mana",
        "armor",
        "ad",
    )
    for step in range(1, 6)
}
_TEAM_MEANS = {
    f"{column}_{role}_{team}": f"avg(if(lower(role) = '{role}' AND team = {team}, {column}, NULL))"
    for column, role, team in product(
        ("ad", "armor", "max_hp", "pos_x", "pos_z"),
        ("bot", "jungle", "mid", "top"),
        (100, 200),
    )
}
_TEAM_STEPS = {
    f"{column}_{step}": f"lead({column}, {20 * (step - 1)}) OVER game"
    for column in _TEAM_MEANS
    for step in range(1, 6)
}


def _format_aliased_exprs(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {alias}" for alias, expression in expressions.items()
    )


def _build_correlation_sql(table: str, columns: list[str], tolerance: float = 0) -> str:
    """Build SQL for the count and correlation of each ordered pair of ``columns`` in ``table``."""
    values = f"[{', '.join(columns)}]::DOUBLE[]"
    non_constant_check = "max({0}) - min({0}) > {1} * max(abs({0}))"
    return f"""
SELECT column_a, column_b, coalesce(n, 0) AS n, if(abs(r) <= 1e-9, 0, r) AS r
FROM (SELECT column_a, unnest({columns}) AS column_b FROM unnest({columns}) AS names(column_a))
LEFT JOIN (
    SELECT column_a, column_b, count(*) AS n,
           CASE WHEN {non_constant_check.format("a", tolerance)} AND {non_constant_check.format("b", tolerance)}
                THEN corr(a, b) END AS r
    FROM (SELECT column_a, a, unnest({columns}) AS column_b, unnest(numbers) AS b
          FROM (SELECT {values} AS numbers, unnest({columns}) AS column_a, unnest({values}) AS a
                FROM {table}))
    WHERE a IS NOT NULL AND b IS NOT NULL
    GROUP BY column_a, column_b
) USING (column_a, column_b)"""


_ANALYSIS = f"""{CLEAN},
analysis AS (
    SELECT row_id, {", ".join(_FEATURES)}, pos_x, pos_z
    FROM clean
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column in _FEATURES)}
)"""

_PLAYER_WINDOWS = f"""{TRACKS},
windows AS (
    SELECT compound_key, idx AS start_idx, {_format_aliased_exprs(_PLAYER_STEPS)}
    FROM points
    WINDOW track AS (PARTITION BY compound_key ORDER BY idx)
    QUALIFY idx % 20 = 0 AND idx + 100 < n_rows
)"""

_SNAPSHOTS = f"""{TRACKS}, {ROLES},
snapshots AS (
    SELECT game_id, time, {_format_aliased_exprs(_TEAM_MEANS)}
    FROM clean JOIN (SELECT compound_key, role FROM roles) USING (compound_key)
    WHERE role IS NOT NULL AND team IN (100, 200)
    GROUP BY game_id, time
),
windows AS (
    SELECT game_id, row_number() OVER game - 1 AS start_idx, {_format_aliased_exprs(_TEAM_STEPS)}
    FROM snapshots
    WINDOW game AS (PARTITION BY game_id ORDER BY time)
    QUALIFY start_idx % 20 = 0 AND lead(time, 100) OVER game IS NOT NULL
)"""

ANALYSIS_TABLE = f"WITH {_ANALYSIS} SELECT * FROM analysis"

STRIDED_WINDOWS = f"WITH {_PLAYER_WINDOWS} SELECT * FROM windows"

TEAM_SNAPSHOTS = f"WITH {_SNAPSHOTS} SELECT * FROM snapshots"

TEAM_WINDOWS = f"WITH {_SNAPSHOTS} SELECT * FROM windows"

FEATURE_CORRELATION = (
    f"WITH {CLEAN} {_build_correlation_sql('clean', [*_FEATURES, 'pos_x', 'pos_z'])}"
)

TEMPORAL_CORRELATION = (
    f"WITH {_PLAYER_WINDOWS} {_build_correlation_sql('windows', list(_PLAYER_STEPS))}"
)

TEAM_CORRELATION = (
    f"WITH {_SNAPSHOTS} {_build_correlation_sql('windows', list(_TEAM_STEPS), 1e-9)}"
)

BINNED_INFORMATION = f"""
WITH {_ANALYSIS},
numbers AS (
    SELECT row_id, unnest({[*_FEATURES, "pos_x", "pos_z"]}) AS name,
           unnest([{", ".join(_FEATURES)}, pos_x, pos_z]::DOUBLE[]) AS v
    FROM analysis
),
bins AS (
    SELECT row_id, name, min(v) OVER whole AS lo, max(v) OVER whole AS hi,
           if(hi = lo, 0, least(floor((v - lo) / (hi - lo) * 32), 31)) AS bin
    FROM numbers
    WINDOW whole AS (PARTITION BY name)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY name, bin) AS in_bin FROM bins),
cells AS (
    SELECT t.name AS target, f.name AS feature, count(*) AS n, t.in_bin * f.in_bin AS apart,
           (SELECT count(*) FROM analysis) AS n_rows
    FROM counted t JOIN counted f USING (row_id)
    WHERE t.name IN ('pos_x', 'pos_z') AND f.name NOT IN ('pos_x', 'pos_z')
    GROUP BY t.name, f.name, t.bin, f.bin, apart
),
scores AS (
    SELECT target, feature, n_rows, sum(n / n_rows * ln(n * n_rows / apart)) AS nats
    FROM cells
    GROUP BY ALL
)
SELECT target, feature, n_rows, if(nats < 1e-12, 0, nats) AS mi,
       row_number() OVER (PARTITION BY target ORDER BY round(mi, 9) DESC, feature)::INT AS mi_rank
FROM scores"""
