"""Validate telemetry rows and add track keys. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, NumericType, StringType

from lanetrace.functions.literals import quote
from lanetrace.schema import KEY, KEY_PARTS, MAP_WIDTH, POSITION, WARM_UP_SECONDS

# Spark sorts NaN above all numbers, so it passes a lower bound but fails an upper one.
IS_AFTER_WARM_UP = f"time > {WARM_UP_SECONDS} AND NOT isnan(time)"
IS_ON_MAP = " AND ".join(f"{axis} > 0 AND {axis} < {MAP_WIDTH}" for axis in POSITION)
IS_VALID = "verdict IN ('kept', 'kept_without_key')"

REQUIRED_COLUMNS = {
    "row_id": IntegralType,
    "game_id": IntegralType,
    "team": IntegralType,
    "name": StringType,
    "time": NumericType,
    "pos_x": NumericType,
    "pos_z": NumericType,
}


def get_numeric_columns(
    df: DataFrame, exclude: Iterable[str] = ("row_id", "file_row")
) -> list[str]:
    """Return the numeric column names, excluding row identifiers by default."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [column for column in numeric_columns if column not in exclude]


def get_string_columns(
    df: DataFrame, exclude: Iterable[str] = ("path", KEY)
) -> list[str]:
    """Return the string column names, excluding row and track identifiers by default."""
    return [
        column
        for column, dtype in df.dtypes
        if dtype == "string" and column not in exclude
    ]


def validate_schema(telemetry_df: DataFrame) -> None:
    """Raise ``ValueError`` listing every required column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in telemetry_df.schema}
    errors = [
        (
            f"{name} is {actual_types[name].simpleString()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in REQUIRED_COLUMNS.items()
        if not isinstance(actual_types.get(name), expected_type)
    ]
    if errors:
        raise ValueError(f"not a telemetry table: {', '.join(errors)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote(column)}, NULL) AS {quote(column)}"
                if dtype in ("double", "float")
                else quote(column)
            )
            for column, dtype in df.dtypes
        )
    )


def with_compound_key(
    df: DataFrame, key_columns: Sequence[str] = KEY_PARTS
) -> DataFrame:
    """Add the track key unless it already exists. The key is null if any key column is null."""
    if KEY in df.columns:
        return df
    # Explicit null checks let Spark push a null-key filter down to the scan without building the key.
    any_null = " OR ".join(f"{quote(column)} IS NULL" for column in key_columns)
    key_expr = f"concat_ws('_', {', '.join(map(quote, key_columns))})"
    return df.selectExpr("*", f"IF({any_null}, NULL, {key_expr}) AS {KEY}")


def clean(telemetry_df: DataFrame) -> DataFrame:
    """Filter to on-map rows after warm-up, replace NaN with null and add the track key.

    An empty name marks a slot that has not loaded and is dropped. A null (unknown) name is kept.
    """
    valid_df = telemetry_df.where(
        f"NOT name <=> '' AND {IS_AFTER_WARM_UP} AND {IS_ON_MAP}"
    )
    return with_compound_key(nan_to_null(valid_df))


def with_validation_status(telemetry_df: DataFrame) -> DataFrame:
    """Add ``verdict``: the first failed check, or 'kept' / 'kept_without_key' for valid rows."""
    missing_key = " OR ".join(f"{column} IS NULL" for column in KEY_PARTS)
    missing_position = " OR ".join(f"nanvl({axis}, NULL) IS NULL" for axis in POSITION)
    return telemetry_df.selectExpr(
        "*",
        f"""CASE WHEN name = '' THEN 'empty_name'
                 WHEN ({IS_AFTER_WARM_UP}) IS NOT TRUE THEN 'bad_time'
                 WHEN {missing_position} THEN 'no_position'
                 WHEN NOT ({IS_ON_MAP}) THEN 'off_map'
                 WHEN {missing_key} THEN 'kept_without_key'
                 ELSE 'kept' END AS verdict""",
    )


def count_by_validation_status(validated_df: DataFrame) -> DataFrame:
    """Return the row count and first ``row_id`` for each game and ``verdict``."""
    return validated_df.groupBy("game_id", "verdict").agg(
        expr("count(*) AS n_rows"), expr("min(row_id) AS first_row_id")
    )
