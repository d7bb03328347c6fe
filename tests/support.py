"""Helpers for building small test inputs and comparing results."""

import sqlite3
from contextlib import closing, contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetrace.schema import TELEMETRY_SCHEMA

DEFAULT_TICK = {
    "game_id": 1,
    "team": 100,
    "name": "a",
    "time": 10.0,
    "pos_x": 100.0,
    "pos_z": 100.0,
}
MERGE_DDL = "name TEXT, pos_x REAL, pos_z REAL, time REAL, hp REAL, team INTEGER, game_id INTEGER"


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a Spark DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ticks(*overrides):
    """Build one telemetry row per override dict, with valid defaults and sequential row IDs."""
    return [
        {"row_id": row_id, **DEFAULT_TICK, **override}
        for row_id, override in enumerate(overrides, 1)
    ]


def telemetry(spark, *overrides):
    return make_dataframe(spark, make_ticks(*overrides), TELEMETRY_SCHEMA)


def make_random_walks(lengths_by_player, seed=0):
    """Generate a random walk per player, with shuffled rows and some duplicate timestamps."""
    rng = np.random.default_rng(seed)
    overrides = []
    for name, length in lengths_by_player.items():
        start = rng.uniform(3000, 12000, 2)
        path = np.clip(start + rng.normal(0, 150, (length, 2)).cumsum(axis=0), 1, 14999)
        overrides += [
            {
                "name": name,
                "time": 6.0 + step - step % 7 // 6,
                "pos_x": x,
                "pos_z": z,
                "hp": 900.0 - step,
            }
            for step, (x, z) in enumerate(path)
        ]
    rng.shuffle(overrides)
    return overrides


def make_full_game(game_id):
    """Build one tick for ten players, each positioned in their role's zone."""
    role_positions = {
        "top": (1e3, 9e3),
        "jungle": (4e3, 7e3),
        "mid": (7e3, 7e3),
        "carry": (9e3, 1e3),
        "help": (8e3, 1e3),
    }
    return [
        {"game_id": game_id, "team": team, "name": name, "pos_x": x, "pos_z": z}
        for team in (100, 200)
        for name, (x, z) in role_positions.items()
    ]


def make_recording(rows, columns_ddl=MERGE_DDL, table="champs"):
    """Return a single-table SQLite database serialized as bytes."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(f"CREATE TABLE {table} ({columns_ddl})")
        placeholders = ", ".join("?" * len(columns_ddl.split(",")))
        connection.executemany(f"INSERT INTO {table} VALUES ({placeholders})", rows)
        connection.commit()
        return connection.serialize()


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect the selected DataFrame columns as sorted tuples, nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_table(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. The relative tolerance applies only to doubles."""
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual), _sort_table(expected)
    ):
        while pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null() == expected_col.is_null(), name
        if actual_col.type == pa.float64():
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col == expected_col, name
