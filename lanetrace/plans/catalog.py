"""Persisted champion catalogues, one per revision of the roster page."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators import catalog
from lanetrace.operators.champions import parse_champion_records
from lanetrace.operators.joins import join_lookup
from lanetrace.session import checkpoint_with_metrics, repartition_for_parallelism
from lanetrace.sources.html_tables import (
    pages_without_roster,
    extract_roster_rows,
    extract_roster_tables,
)
from lanetrace.sources.tables import Table

log = logging.getLogger(__name__)


def parse_roster_pages(
    pages: DataFrame, rejected_pages: Table, strict: bool = False
) -> DataFrame:
    """Extract the roster tables and checkpoint them so each page is parsed only once.

    Pages without a roster raise ``ValueError`` if ``strict``, or are written to ``rejected_pages``.
    """
    tables, metrics = checkpoint_with_metrics(
        extract_roster_tables(repartition_for_parallelism(pages)),
        lacking="count_if(content IS NULL)",
        first="min(IF(content IS NULL, page_id, NULL))",
    )
    if metrics["lacking"]:
        message = f"{metrics['lacking']} pages have no roster table, the first being {metrics['first']}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    rejected_pages.replace(pages_without_roster(tables))
    return tables


class ChampionCatalog:
    """JSON tables of normalised catalogues and their metadata, plus tables of rejected input."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = Table(spark, f"{path}/catalog", "json")
        self.metadata = Table(spark, f"{path}/metadata", "json")
        self.rejected_rows = Table(spark, f"{path}/rejected_rows")
        self.rejected_pages = Table(spark, f"{path}/rejected_pages")

    def build(
        self, pages: DataFrame, responses: DataFrame, strict: bool = False
    ) -> DataFrame:
        """Rebuild all catalogues. With ``strict``, any rejected page or row fails the job."""
        tables = parse_roster_pages(pages, self.rejected_pages, strict)
        validated_df, metrics = checkpoint_with_metrics(
            catalog.validate_roster(
                extract_roster_rows(tables), parse_champion_records(responses)
            ),
            rejected="count(reason)",
        )
        if strict and metrics["rejected"]:
            example = catalog.get_rejected_rows(validated_df).first()
            raise ValueError(
                f"{metrics['rejected']} roster rows are rejected, such as {example}"
            )
        self.rejected_rows.replace(catalog.get_rejected_rows(validated_df))
        self.rows.replace(catalog.build_normalized_catalog(validated_df))
        # Readers start from the metadata, so it is published after the rows that it describes.
        fetch_times_df = tables.select("page_id", "fetched_at")
        self.metadata.replace(
            catalog.build_catalog_metadata(validated_df).join(fetch_times_df, "page_id")
        )
        return self.rows.read()

    def with_attributes(self, df: DataFrame) -> DataFrame:
        """Add the champion id and attributes from the latest catalogue, joining on ``name``."""
        metadata = self.metadata.read()
        latest_page_id = metadata.selectExpr(
            "max(struct(fetched_at, page_id)).page_id"
        ).first()[0]
        is_latest = "false" if latest_page_id is None else f"page_id = {latest_page_id}"
        entries = self.rows.read().where(is_latest)
        attributes = catalog.get_alias_attributes(entries, metadata.where(is_latest))
        return join_lookup(df, attributes.drop("page_id"), "name")
