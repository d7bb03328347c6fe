"""The champion catalogue: numerically encoded roster rows and the metadata to denormalise them.

Each fetched page is a separate catalogue. Windows partitioned by ``page_id`` are safe because all
rows of a page come from a single HTML value, which bounds the partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrace.functions.fields import (
    month_index,
    parse_iso_date,
    parse_version,
    parse_integer,
)
from lanetrace.functions.numbers import min_max_scaled
from lanetrace.operators.joins import join_lookup

ATTRIBUTES = ("classes", "release_date", "last_changed", "blue_essence", "rp")

_BOUNDS_AGGREGATES = (
    "count(*) AS n_rows",
    "min(release_date) AS min_release_date",
    "max(release_date) AS max_release_date",
    "0 AS min_date_months",
    f"{month_index('max(release_date)')} - {month_index('min(release_date)')} "
    "AS max_date_months",
    "min(blue_essence) AS min_be",
    "max(blue_essence) AS max_be",
    "min(rp) AS min_rp",
    "max(rp) AS max_rp",
)


def validate_roster(roster_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Parse roster fields, look up id and alias, and add the first rejection ``reason``, if any."""
    parsed_df = roster_df.selectExpr(
        "page_id",
        "row_no",
        "champion",
        "coalesce(classes, '') AS classes",
        f"{parse_iso_date('release_date')} AS release_date",
        f"{parse_version('last_changed')} AS last_changed",
        f"{parse_integer('blue_essence')} AS blue_essence",
        f"{parse_integer('rp')} AS rp",
    )
    return join_lookup(
        parsed_df, records_df.withColumnRenamed("name", "champion"), "champion"
    ).selectExpr(
        "*",
        """CASE WHEN champion IS NULL THEN 'no_name'
                WHEN champion_id IS NULL THEN 'unmatched'
                WHEN release_date IS NULL THEN 'bad_date'
                WHEN last_changed IS NULL THEN 'bad_version'
                WHEN blue_essence IS NULL OR rp IS NULL THEN 'bad_price' END AS reason""",
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``validate_roster``."""
    return validated_df.where("reason IS NOT NULL").select(
        "page_id", "row_no", "champion", "reason"
    )


def _encode_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Filter to valid rows and add per-page codes for the alias and class string."""
    return (
        validated_df.where("reason IS NULL")
        .repartition("page_id")
        .selectExpr(
            "*",
            "min_by(champion_id, row_no) OVER (PARTITION BY page_id, alias) AS champion_code",
            "min(row_no) OVER (PARTITION BY page_id, classes) AS class_seen",
        )
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY page_id ORDER BY class_seen) - 1 AS class_code",
        )
    )


def build_normalized_catalog(validated_df: DataFrame) -> DataFrame:
    """Encode the valid rows and min-max scale their dates and prices within each page."""

    def scale_within_page(expr: str) -> str:
        window = "OVER (PARTITION BY page_id)"
        return min_max_scaled(expr, f"min({expr}) {window}", f"max({expr}) {window}")

    return _encode_valid_rows(validated_df).selectExpr(
        "page_id",
        "row_no",
        "champion_code AS champion",
        "class_code AS classes",
        f"{scale_within_page(month_index('release_date'))} AS release_date",
        "last_changed",
        f"{scale_within_page('blue_essence')} AS blue_essence",
        f"{scale_within_page('rp')} AS rp",
    )


def mappings(validated_df: DataFrame) -> DataFrame:
    """Return per-page ``label`` to ``code`` mappings, where ``kind`` is 'class' or 'champion'."""
    stack_expr = "stack(2, 'class', classes, bigint(class_code), 'champion', alias, champion_code)"
    return (
        _encode_valid_rows(validated_df)
        .selectExpr("page_id", f"{stack_expr} AS (kind, label, code)")
        .distinct()
    )


def bounds(validated_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum release date and prices for each page."""
    return (
        validated_df.where("reason IS NULL")
        .groupBy("page_id")
        .agg(*map(F.expr, _BOUNDS_AGGREGATES))
    )


def build_catalog_metadata(validated_df: DataFrame) -> DataFrame:
    """Build one row per page with its ``bounds`` and both ``mappings`` as map columns."""
    map_exprs = (
        f"map_from_entries(sort_array(collect_set(struct({label}, {kind}_code)))) AS {kind}_mapping"
        for kind, label in (("class", "classes"), ("champion", "alias"))
    )
    return (
        _encode_valid_rows(validated_df)
        .groupBy("page_id")
        .agg(*map(F.expr, (*map_exprs, *_BOUNDS_AGGREGATES)))
    )


def get_alias_attributes(catalog_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Join each mapped alias (as ``name``) to the first catalogue row with the same page and id.

    Evaluation fails if a mapped id has no row, which means the catalogue and metadata don't match.
    """
    aliases_df = metadata_df.selectExpr(
        "page_id", "explode(champion_mapping) AS (name, champion)"
    )
    first_rows_df = catalog_df.groupBy("page_id", "champion").agg(
        F.expr(f"min_by(struct({', '.join(ATTRIBUTES)}), row_no) AS found")
    )
    error_expr = (
        "raise_error(concat('the catalogue has no row for champion ', champion))"
    )
    return (
        aliases_df.join(first_rows_df, ["page_id", "champion"], "left")
        .selectExpr(
            "page_id", "name", "champion", f"coalesce(found, {error_expr}) AS found"
        )
        .select("page_id", "name", "champion", "found.*")
    )
