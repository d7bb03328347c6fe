"""Scale numeric columns and label-encode string columns into ``normalized_*`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.functions.literals import double, quote, text
from lanetrace.functions.numbers import scaled
from lanetrace.operators.cleaning import (
    IS_AFTER_WARM_UP,
    get_numeric_columns,
    get_string_columns,
)
from lanetrace.operators.joins import Dimension, count_rows_per_key
from lanetrace.operators.tracks import Tracks
from lanetrace.schema import HP_SCALE, MAP_WIDTH, TIME_SCALE, normalized
from lanetrace.session import checkpoint

FIXED_SCALES = {
    "pos_x": MAP_WIDTH,
    "pos_z": MAP_WIDTH,
    "time": TIME_SCALE,
    "hp": HP_SCALE,
}


def _build_unpivot_expr(columns: Sequence[str], dtype: str, value_name: str) -> str:
    """Build SQL to unpivot ``columns`` to ``column_enum`` and a value, or a null row if empty."""
    pairs = [f"{text(column)}, CAST({quote(column)} AS {dtype})" for column in columns]
    pairs = pairs or [f"CAST(NULL AS STRING), CAST(NULL AS {dtype})"]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_enum, {value_name})"


def compute_column_maxima(telemetry_df: DataFrame) -> DataFrame:
    """Compute the ``max_value`` of each numeric column after warm-up, in a single scan."""
    columns = get_numeric_columns(telemetry_df)
    max_exprs = (f"max(nanvl(double({quote(c)}), NULL)) AS {quote(c)}" for c in columns)
    maxima_df = telemetry_df.where(IS_AFTER_WARM_UP).selectExpr(*max_exprs)
    return maxima_df.selectExpr(
        _build_unpivot_expr(columns, "DOUBLE", "max_value")
    ).dropna()


def scale_by(df: DataFrame, divisors: Mapping[str, float | None]) -> DataFrame:
    """Divide each column by its divisor. A zero or ``None`` divisor yields null."""
    scaled_exprs = (
        f"try_divide({quote(column)}, {double(divisor)}) AS {quote(normalized(column))}"
        for column, divisor in divisors.items()
    )
    return df.selectExpr("*", *scaled_exprs)


def scale_by_maxima(df: DataFrame, telemetry_df: DataFrame) -> DataFrame:
    """Scale every numeric column of ``df`` by its maximum in the raw ``telemetry_df``."""
    maxima = dict(compute_column_maxima(telemetry_df).collect())
    return scale_by(
        df, {column: maxima.get(column) for column in get_numeric_columns(telemetry_df)}
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``first_row_id`` for each non-null ``category`` of each column."""
    unpivoted_df = df.selectExpr(
        "row_id", _build_unpivot_expr(columns, "STRING", "category")
    )
    return (
        unpivoted_df.where("category IS NOT NULL")
        .groupBy("column_enum", "category")
        .agg(expr("count(*) AS n_rows"), expr("min(row_id) AS first_row_id"))
    )


def build_category_codes(telemetry_df: DataFrame) -> DataFrame:
    """Assign 1-based codes to each string column's values, in first-seen order after warm-up."""
    categories_df = count_categories(
        telemetry_df.where(IS_AFTER_WARM_UP), get_string_columns(telemetry_df)
    )
    # Bad data can push a column's cardinality close to the row count, so rank values with Tracks.
    category_tracks = Tracks.of(
        checkpoint(categories_df), key="column_enum", order=["first_row_id"]
    )
    return category_tracks.points(["category"]).selectExpr(
        "column_enum", "category", "int(idx + 1) AS code"
    )


def encode(df: DataFrame, codes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode string columns using a ``build_category_codes`` table. Unseen values become null."""
    codes_dim = Dimension.of(codes_df)
    encoded_df = df
    for column in columns:
        select_exprs = (
            f"category AS {quote(column)}",
            f"code AS {quote(normalized(column))}",
        )
        column_dim = codes_dim.part(f"column_enum = {text(column)}", *select_exprs)
        encoded_df = column_dim.attach_to(
            encoded_df, column, sizes=count_rows_per_key(df, column)
        )
    return encoded_df


def scale_fixed(df: DataFrame, champion_ids: Dimension) -> DataFrame:
    """Scale position, time and health by constants, and encode ``name`` as its champion ID.

    Unlike fitted rules, the scaling does not depend on the dataset. Supports streaming DataFrames.
    """
    scaled_exprs = (
        f"{scaled(c, scale)} AS {normalized(c)}" for c, scale in FIXED_SCALES.items()
    )
    name_dim = champion_ids.part(
        "true", "alias AS name", f"champion_id AS {normalized('name')}"
    )
    return name_dim.attach_to(df.selectExpr("*", *scaled_exprs), "name")
