"""Queries that extract champion data and icons from fetched pages and API responses."""

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators import catalog, champions, icons
from lanetrace.plans.catalog import ChampionCatalog, parse_roster_pages
from lanetrace.plans.icons import sync_icons
from lanetrace.queries.inputs import read_champions, read_clean
from lanetrace.schema import KEY
from lanetrace.session import new_work_folder, repartition_for_parallelism
from lanetrace.sources.html_tables import (
    extract_image_links,
    extract_roster_rows,
    extract_roster_tables,
)
from lanetrace.sources.tables import Table, read_table


def _read_validated_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = extract_roster_tables(
        repartition_for_parallelism(read_table(spark, data_dir, "roster_pages"))
    )
    return catalog.validate_roster(
        extract_roster_rows(tables), read_champions(spark, data_dir)
    )


def _build_catalog(spark: SparkSession, data_dir: str) -> ChampionCatalog:
    champion_catalog = ChampionCatalog(spark, new_work_folder(spark, "catalog"))
    pages = read_table(spark, data_dir, "roster_pages")
    champion_catalog.build(pages, read_table(spark, data_dir, "champion_responses"))
    return champion_catalog


def roster_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the champion table rows from each fetched roster page as strings."""
    rejected_pages = Table(spark, new_work_folder(spark, "pages_without_roster"))
    return extract_roster_rows(
        parse_roster_pages(read_table(spark, data_dir, "roster_pages"), rejected_pages)
    )


def champion_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ID and alias per champion name in the API responses."""
    return read_champions(spark, data_dir)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster rows that fail catalogue validation, with their rejection reasons."""
    return catalog.get_rejected_rows(_read_validated_roster(spark, data_dir))


def catalog_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue's class-to-code and alias-to-ID mappings."""
    return catalog.mappings(_read_validated_roster(spark, data_dir))


def catalog_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue's date and price bounds, which are needed to invert its scaling."""
    return catalog.bounds(_read_validated_roster(spark, data_dir))


def build_champion_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised catalogue for each page revision and read it back from JSON."""
    return _build_catalog(spark, data_dir).rows.read()


def track_champion_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each track with its champion's ID and attributes from the latest catalogue."""
    tracks = (
        read_clean(spark, data_dir)
        .where(f"{KEY} IS NOT NULL")
        .select(KEY, "name")
        .distinct()
    )
    return _build_catalog(spark, data_dir).with_attributes(tracks)


def decode_champion_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the code, alias and icon for each name in the telemetry, keeping unmatched names."""
    stored_icons = read_table(spark, data_dir, "stored_icons")
    records = read_champions(spark, data_dir)
    return champions.decode_champion_names(
        read_clean(spark, data_dir), records, stored_icons
    )


def asset_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the image links from each fetched directory listing."""
    return extract_image_links(
        repartition_for_parallelism(read_table(spark, data_dir, "asset_listings"))
    )


def icon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's candidate icon URLs, ranked by preference."""
    required_icons = icons.get_required_icons(read_champions(spark, data_dir))
    return icons.build_icon_candidates(
        required_icons, read_table(spark, data_dir, "asset_listings")
    )


def sync_champion_icons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync champion icons and report each as already stored, newly saved or unavailable."""
    table_names = (
        "champion_responses",
        "asset_listings",
        "asset_responses",
        "stored_icons",
    )
    output_dir = new_work_folder(spark, "icons")
    inputs = (read_table(spark, data_dir, name) for name in table_names)
    return sync_icons(*inputs, f"{output_dir}/files", f"{output_dir}/logs")
