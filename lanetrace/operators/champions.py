"""Champion id and alias lookups. Telemetry identifies champions by alias; rosters use the name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.functions.fields import icon_file
from lanetrace.functions.json_fields import parse_json_object, non_empty_string
from lanetrace.operators.joins import count_rows_per_key

HTTP_OK = "status = 200"


def parse_champion_records(responses_df: DataFrame) -> DataFrame:
    """Parse data service responses into one ``champion_id`` and ``alias`` per ``name``.

    Only successful responses with a name are kept. A missing alias defaults to the name, and
    records are deduplicated by name, keeping the highest id.
    """
    record_expr = parse_json_object("body", "struct<name: variant, alias: variant>")
    parsed_df = responses_df.where(HTTP_OK).selectExpr(
        "champion_id", f"inline(array({record_expr}))"
    )
    records_df = parsed_df.selectExpr(
        "champion_id",
        f"{non_empty_string('name')} AS name",
        f"{non_empty_string('alias')} AS alias",
    )
    return (
        records_df.where("name IS NOT NULL")
        .groupBy("name")
        .agg(expr("max(struct(champion_id, coalesce(alias, name) AS alias)) AS best"))
        .select("name", "best.*")
    )


def champion_ids(records_df: DataFrame) -> DataFrame:
    """Return the lowest ``champion_id`` per ``alias``, used as its code in cleaned telemetry."""
    return records_df.groupBy("alias").agg(expr("min(champion_id) AS champion_id"))


def build_champion_codes(records_df: DataFrame) -> DataFrame:
    """Map each telemetry ``name`` to its ``code`` and that code's ``alias`` and ``icon_file``."""
    id_to_alias_df = records_df.groupBy("champion_id").agg(expr("min(alias) AS alias"))
    name_to_id_df = champion_ids(records_df).withColumnRenamed("alias", "name")
    return name_to_id_df.join(id_to_alias_df, "champion_id").selectExpr(
        "name", "champion_id AS code", "alias", f"{icon_file('alias')} AS icon_file"
    )


def decode_champion_names(
    df: DataFrame, records_df: DataFrame, stored_icons_df: DataFrame
) -> DataFrame:
    """Join each distinct name to ``build_champion_codes`` and flag whether its icon is stored."""
    icons_df = stored_icons_df.selectExpr(
        "file_name AS icon_file", "true AS stored"
    ).distinct()
    lookup_df = build_champion_codes(records_df).join(icons_df, "icon_file", "left")
    name_counts_df = count_rows_per_key(df.where("name IS NOT NULL"), "name")
    return name_counts_df.join(lookup_df, "name", "left").selectExpr(
        "name", "n_rows", "code", "alias", "icon_file", "stored IS TRUE AS icon_stored"
    )
