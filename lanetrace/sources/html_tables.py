"""Extract tables from fetched web pages. Pages are not valid XML, so tasks use ``html.parser``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from lanetrace.session import ARROW_BATCH_BYTES_CONF, set_default_conf, ship_package

ROSTER_TABLE_CLASS = "article-table"
LISTING_TABLE_ID = "list"
IMAGE_EXTENSIONS = (".png", ".jpg", ".gif")

# Maps each roster column after the champion name to its HTML table heading.
ROSTER_HEADINGS = {
    "classes": "Classes",
    "release_date": "Release Date",
    "last_changed": "Last Changed",
    "blue_essence": "Blue Essence",
    "rp": "RP",
}

_PAGES_PER_PARTITION = 64

Attributes = dict[str, str | None]


@dataclass
class _Cell:
    tag: str
    fragments: list[str] = field(default_factory=list)
    first_link: Attributes | None = None

    @property
    def text(self) -> str:
        return "".join(self.fragments).strip()


class _FirstTableParser(HTMLParser):
    """Collects the rows and links of the first table whose attributes match ``predicate``.

    A table nested in a cell is treated as that cell's content.
    """

    def __init__(self, predicate: Callable[[Attributes], bool]):
        super().__init__()
        self._wanted = predicate
        self._depth = 0
        self._cell: _Cell | None = None
        self.found = False
        self.rows: list[list[_Cell]] = []
        self.links: list[Attributes] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self._depth or (not self.found and self._wanted(dict(reversed(attrs)))):
                self.found = True
                self._depth += 1
        elif tag == "a" and self._depth:
            self.links.append(dict(reversed(attrs)))
            if self._cell and self._cell.first_link is None:
                self._cell.first_link = self.links[-1]
        elif tag == "tr" and self._depth == 1:
            self.rows.append([])
            self._cell = None
        elif tag in ("td", "th") and self._depth == 1 and self.rows:
            self._cell = _Cell(tag)
            self.rows[-1].append(self._cell)

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("td", "th", "tr", "table"):
            self._cell = None
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data):
        if self._cell:
            self._cell.fragments.append(data)

    def parse_marked_section(self, i, report=1):
        # Browsers read "<![...>" as a comment, while the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)


def _extract_first_table(
    pages_df: DataFrame,
    predicate: Callable[[Attributes], bool],
    extract_content: Callable[[_FirstTableParser], object],
    content_type: pa.DataType,
) -> DataFrame:
    """Replace ``html`` with ``content`` from the first matching table, or null if none matches."""

    def read_page(html: str | None):
        parser = _FirstTableParser(predicate)
        parser.feed(html or "")
        parser.close()
        return extract_content(parser) if parser.found else None

    @arrow_udf(from_arrow_type(content_type))
    def read_pages(html: pa.Array) -> pa.Array:
        # Parse one page at a time, since pages and cells use far more memory as Python objects.
        page_arrays = (
            pa.array([read_page(page.as_py())], content_type) for page in html
        )
        chunks = map(pa.concat_arrays, batched(page_arrays, _PAGES_PER_PARTITION))
        return pa.concat_arrays([pa.array([], content_type), *chunks])

    ship_package(pages_df.sparkSession)
    set_default_conf(pages_df.sparkSession, ARROW_BATCH_BYTES_CONF)
    # Mark the UDF nondeterministic, or Catalyst inlines it in later filters and parses pages twice.
    return pages_df.withColumn("content", read_pages.asNondeterministic()("html")).drop(
        "html"
    )


def extract_roster_tables(pages_df: DataFrame) -> DataFrame:
    """Parse each page's roster table into a ``content`` struct of ``headings`` and ``rows``."""

    def extract_content(parser: _FirstTableParser) -> dict:
        data_rows = ([cell for cell in row if cell.tag == "td"] for row in parser.rows)
        return {
            "headings": [
                cell.text for row in parser.rows for cell in row if cell.tag == "th"
            ],
            "rows": [
                {
                    "title": (row[0].first_link or {}).get("title"),
                    "cells": [c.text for c in row],
                }
                for row in data_rows
                if row
            ],
        }

    def is_roster(attributes: Attributes) -> bool:
        return ROSTER_TABLE_CLASS in (attributes.get("class") or "").split()

    string_list_type = pa.list_(pa.string())
    row_type = pa.struct([("title", pa.string()), ("cells", string_list_type)])
    content_type = pa.struct(
        [("headings", string_list_type), ("rows", pa.list_(row_type))]
    )
    return _extract_first_table(pages_df, is_roster, extract_content, content_type)


def pages_without_roster(tables_df: DataFrame) -> DataFrame:
    """Return the pages from ``extract_roster_tables`` that have no roster table."""
    return tables_df.where("content IS NULL").drop("content")


def extract_roster_rows(tables_df: DataFrame) -> DataFrame:
    """Explode ``extract_roster_tables`` output into rows of string fields, numbered from 1."""
    field_exprs = (
        f"get(entry.cells, int(array_position(headings, '{heading}')) - 1) AS {column}"
        for column, heading in ROSTER_HEADINGS.items()
    )
    exploded_df = tables_df.selectExpr(
        "page_id", "content.headings", "posexplode(content.rows) AS (no, entry)"
    )
    return exploded_df.selectExpr(
        "page_id",
        "no + 1 AS row_no",
        "substring_index(entry.title, '/', 1) AS champion",
        *field_exprs,
    )


def extract_image_links(listings_df: DataFrame) -> DataFrame:
    """Extract the image links from each directory listing, numbered from 1 in page order."""
    tables_df = _extract_first_table(
        listings_df,
        lambda attributes: attributes.get("id") == LISTING_TABLE_ID,
        lambda parser: [link.get("href") for link in parser.links],
        pa.list_(pa.string()),
    )
    is_image = " OR ".join(
        f"endswith(href, '{extension}')" for extension in IMAGE_EXTENSIONS
    )
    images_expr = f"posexplode(filter(content, href -> {is_image})) AS (no, href)"
    return tables_df.selectExpr("listing_id", "url", images_expr).selectExpr(
        "listing_id", "no + 1 AS link_no", "url", "href"
    )
