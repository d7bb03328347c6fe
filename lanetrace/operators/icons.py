"""Find missing champion icons and resolve their download URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.functions.fields import icon_file
from lanetrace.functions.literals import text
from lanetrace.operators.champions import HTTP_OK
from lanetrace.sources.html_tables import extract_image_links

ICON_FOLDER_URL = "https://assets.example/characters/{alias}/hud/"

# Suffixes appended to the alias to form the standard circular icon file names, in priority order.
DEFAULT_ICON_SUFFIXES = ("_circle_0.png", "_circle.png", "_circle_1.png")


def get_required_icons(champions_df: DataFrame) -> DataFrame:
    """Return each distinct lowercase ``alias`` with the ``file_name`` of its icon."""
    icons_df = champions_df.selectExpr(
        "lower(alias) AS alias", f"{icon_file('alias')} AS file_name"
    )
    return icons_df.distinct()


def find_missing_icons(required_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the required icons with no exact ``file_name`` match in ``stored_df``."""
    return required_df.join(stored_df, "file_name", "left_anti").select(
        *required_df.columns
    )


def get_latest_listings(listings_df: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each folder. Only these pages need to be parsed."""
    recency_rank = "row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, listing_id DESC) AS age"
    return (
        listings_df.where(HTTP_OK)
        .selectExpr("listing_id", "url", "html", recency_rank)
        .where("age = 1")
    )


def build_icon_candidates(
    required_df: DataFrame, listings_df: DataFrame, url_template: str = ICON_FOLDER_URL
) -> DataFrame:
    """Build the candidate URLs for each alias, ranked by ``priority`` starting at 1.

    The standard file names come first. The fallbacks are the circular variant of the first
    square icon in the folder listing, then the first image in the listing.
    """
    fallbacks_df = (
        extract_image_links(get_latest_listings(listings_df))
        .groupBy("url")
        .agg(
            expr(
                "min(href) FILTER (WHERE endswith(href, 'square.png')) AS first_square"
            ),
            expr("min(href) AS first_image"),
        )
    )
    candidate_exprs = [f"concat(alias, '{suffix}')" for suffix in DEFAULT_ICON_SUFFIXES]
    candidate_exprs += [
        "replace(first_square, 'square.png', 'circle.png')",
        "first_image",
    ]
    return (
        required_df.selectExpr(
            "alias", f"replace({text(url_template)}, '{{alias}}', alias) AS url"
        )
        .join(fallbacks_df, "url", "left")
        .selectExpr(
            "alias",
            "url",
            f"posexplode(array({', '.join(candidate_exprs)})) AS (no, file)",
        )
        .where("file IS NOT NULL")
        .selectExpr("alias", "no + 1 AS priority", "concat(url, file) AS url")
    )


def select_first_available(
    candidates_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Select each alias's highest-priority successfully fetched URL and its image ``content``."""
    successful_df = (
        responses_df.where(HTTP_OK).groupBy("url").agg(expr("max(content) AS content"))
    )
    return (
        candidates_df.join(successful_df, "url")
        .groupBy("alias")
        .agg(expr("min_by(struct(priority, url, content), priority) AS best"))
        .select("alias", "best.*")
    )


def resolve_icon_outcomes(
    required_df: DataFrame,
    stored_df: DataFrame,
    listings_df: DataFrame,
    responses_df: DataFrame,
    url_template: str = ICON_FOLDER_URL,
) -> DataFrame:
    """Label each required icon with its ``outcome``: 'stored', 'fetched' or 'failed'."""
    missing_df = find_missing_icons(required_df, stored_df)
    fetched_df = select_first_available(
        build_icon_candidates(missing_df, listings_df, url_template), responses_df
    )
    outcomes_df = missing_df.join(fetched_df, "alias", "left").selectExpr(
        "alias",
        "IF(url IS NULL, 'failed', 'fetched') AS outcome",
        "priority",
        "url",
        "content",
    )
    return required_df.join(outcomes_df, "alias", "left").fillna({"outcome": "stored"})
