"""Tests for roster page and API response parsing, the champion catalog and icon sync."""

import html
import re
import weakref
from datetime import date, datetime
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from lanetrace.operators import catalog
from lanetrace.operators.champions import parse_champion_records
from lanetrace.plans.catalog import ChampionCatalog
from lanetrace.plans.icons import sync_icons
from lanetrace.queries import catalog as queries
from lanetrace.queries.catalog_sql import CHAMPION_RECORDS
from lanetrace.sources import html_tables
from lanetrace.sources.html_tables import (
    extract_image_links,
    extract_roster_rows,
    extract_roster_tables,
)
from lanetrace.sources.tables import Table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    read_records,
    run_sql,
    collect_sorted_tuples,
)

HEADINGS = ("Champion", "Classes", "Release Date", "Last Changed", "Blue Essence", "RP")
FOLDER_URL_TEMPLATE = "https://assets.example/characters/{}/hud/"


def fetched(spark, id_column, *pages):
    """Build a DataFrame of synthetic fetched pages from HTML strings or dicts of column values."""
    defaults = {"url": "u", "status": 200, "fetched_at": datetime(2024, 1, 1)}
    rows = [
        {
            id_column: page_id,
            **defaults,
            **(page if isinstance(page, dict) else {"html": page}),
        }
        for page_id, page in enumerate(pages, 1)
    ]
    return make_dataframe(
        spark,
        rows,
        f"{id_column} bigint, url string, fetched_at timestamp, status int, html string",
    )


def answers(spark, *bodies):
    rows = [(champion_id, 200, body) for champion_id, body in enumerate(bodies, 1)]
    return make_dataframe(spark, rows, "champion_id bigint, status int, body string")


def roster(*rows):
    header = "".join(f"<th>{heading}" for heading in HEADINGS)
    body = "".join(
        f"<tr><td><a title='{name}'></a><td>{'<td>'.join(cells)}"
        for name, *cells in rows
    )
    return f"<table class=article-table><tr>{header}{body}</table>"


def test_extracts_roster_from_malformed_html(spark):
    page = """<table class="article-table-legend"><tr><td>decoy</table><![odd]>
        <!-- <table class="article-table"><tr><td>hidden</td></tr></table> -->
        <TABLE title="a > b" CLASS='wide article-table'>
        <tr><th>Champion<th>&nbsp;RP\n<th><b>Classes</b>
        <tr><td><a name=x title="K&#x27;a/Arena/2"></a><a title=second></a><TD>\t5&nbsp;
            <td><table><tr><td>Tank</td></tr></table> &amp; <i>Mage</i>
        <tr></tr><tr><td colspan=3>a note
        </TABLE><table class="article-table"><tr><td>later</table>"""
    roster_df = extract_roster_rows(
        extract_roster_tables(fetched(spark, "page_id", page, None, "<h1>Gone</h1>"))
    )
    assert collect_sorted_tuples(roster_df) == [
        (1, 1, "K'a", "Tank & Mage", None, None, None, "5"),
        (1, 2, *[None] * 6),
    ]


def test_extracts_only_image_links_inside_listing_table(spark):
    page = """<a href=logo.png></a><table id="listing"><a href=no.png></table>
        <TABLE ID='list'><tr><td><A HREF='a&amp;b.png'><a href="a.PNG"><a href="a.png?v=2"><a>
        <!-- <a href=hidden.png> --><a href=b.gif><a href=b.gif></table><a href=after.jpg>"""
    links_df = extract_image_links(fetched(spark, "listing_id", page, None))
    assert collect_sorted_tuples(links_df, "link_no", "href") == [
        (1, "a&b.png"),
        (2, "b.gif"),
        (3, "b.gif"),
    ]


def test_parses_only_valid_json_responses_with_a_name(spark):
    malformed_bodies = [
        '{"name": "X"} x',
        "{'name': 'X'}",
        '{"name": "X", "a": [',
        '[{"name": "X"}]',
        "",
        None,
    ]
    # Synthetic injection payloads that try to close the parser's JSON wrapper early.
    malformed_bodies += [
        '{"name":"X"}],"closed":true} junk',
        '{"name":"X"}],"seal":""} junk',
    ]
    invalid_name_bodies = ['{"name": 5}', '{"name": ""}', '{"passive": {"name": "X"}}']
    valid_bodies = [
        '{"name": "A", "alias": "Old"}',
        '{"name": "\\u0041", "alias": "New"}',
        '{"name": "B", "alias": 7}',
    ]
    parsed_df = parse_champion_records(
        answers(spark, *valid_bodies, *malformed_bodies, *invalid_name_bodies)
    )
    assert collect_sorted_tuples(parsed_df) == [("A", 2, "New"), ("B", 3, "B")]


def test_rejected_rows_and_pages_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path
):
    rows_by_reason = {
        None: ("A", "Tank", "2009-02-21", "V13.24", "450", "0260"),
        "unmatched": ("a", "Tank", "soon", "V1.1", "1", "1"),
        "bad_date": ("A", "Tank", "2023-02-29", "V1", "1", "1"),
        "bad_version": ("A", "Tank", "2024-02-29", "V1.1b", "x", "1"),
        "bad_price": ("A", "Tank", "2024-01-31", "V1.1", "1", "1,000"),
    }
    responses_df = answers(spark, '{"name": "A"}')
    store = ChampionCatalog(spark, str(tmp_path))
    pages_df = fetched(spark, "page_id", roster(*rows_by_reason.values()), None)
    assert_rows_equal(
        store.build(pages_df, responses_df), [(1, 1, 1, 0, None, 14.2, None, None)]
    )
    assert (
        collect_sorted_tuples(store.rejected_rows.read(), "row_no", "reason")
        == list(enumerate(rows_by_reason, 1))[1:]
    )
    assert collect_sorted_tuples(store.rejected_pages.read(), "page_id") == [(2,)]
    for page_id, error_message in ((1, "4 roster rows"), (2, "no roster table")):
        with pytest.raises(ValueError, match=error_message):
            store.build(
                pages_df.where(f"page_id = {page_id}"), responses_df, strict=True
            )
    with pytest.raises(PySparkException, match="no row for champion 1"):
        catalog.get_alias_attributes(
            store.rows.read().where("champion <> 1"), store.metadata.read()
        ).collect()


def test_icon_sync_skips_existing_files_and_prevents_path_traversal(spark, tmp_path):
    responses_df = answers(
        spark, *(f'{{"name": "{name}"}}' for name in ("Have", "Öl", "../Out", "Lost"))
    )
    listing = {
        "url": FOLDER_URL_TEMPLATE.format("öl"),
        "html": "<table id=list><a href=z_square.png><a href=a.gif>",
    }
    image_responses = [
        (FOLDER_URL_TEMPLATE.format("öl") + "z_circle.png", 500, b"error page"),
        (FOLDER_URL_TEMPLATE.format("öl") + "z_circle.png", 200, b"circle"),
        (FOLDER_URL_TEMPLATE.format("öl") + "a.gif", 200, b"fallback"),
        (FOLDER_URL_TEMPLATE.format("../out") + "../out_circle.png", 200, b"escapee"),
    ]
    sync_args = (
        responses_df,
        fetched(
            spark,
            "listing_id",
            {**listing, "html": None},
            listing,
            {**listing, "status": 503, "html": ""},
        ),
        make_dataframe(
            spark, image_responses, "url string, status int, content binary"
        ),
        make_dataframe(spark, [("have.png",), ("LOST.png",)], "file_name string"),
        str(tmp_path / "my icons"),
        str(tmp_path / "logs"),
    )
    expected = [
        ("../out", "fetched", 2),
        ("have", "stored", None),
        ("lost", "failed", None),
        ("öl", "fetched", 4),
    ]
    assert (
        collect_sorted_tuples(sync_icons(*sync_args), "alias", "outcome", "priority")
        == expected
    )
    saved_icons = {
        path.name: path.read_bytes() for path in (tmp_path / "my icons").iterdir()
    }
    assert saved_icons == {"öl.png": b"circle", "..%2Fout.png": b"escapee"}
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/logs/failed", "json").read()
    ) == [("lost",)]

    (tmp_path / "my icons" / "öl.png").write_bytes(b"retouched")
    sync_icons(*sync_args)
    assert (tmp_path / "my icons" / "öl.png").read_bytes() == b"retouched"


def elements(tag, markup, attributes=""):
    """Return the inner HTML of matching elements. Needs closing tags, which the stored pages have."""
    uncommented = re.sub(r"(?s)<!--.*?-->", "", markup or "")
    return re.findall(
        rf"(?is)<{tag}\b[^>]*{attributes}[^>]*>(.*?)</{tag}>", uncommented
    )


def plain_text(markup):
    return html.unescape(re.sub("<[^>]*>", "", markup)).strip()


@pytest.fixture(scope="module")
def champions(data_dir):
    return {row["name"]: row for row in run_sql(data_dir, CHAMPION_RECORDS).to_pylist()}


@pytest.fixture(scope="module")
def stored_roster(data_dir):
    roster_rows = []
    for page in read_records(data_dir, "roster_pages"):
        for table in elements("table", page["html"], "article-table[ '\"]")[:1]:
            headings = list(map(plain_text, elements("th", table)))
            rows = filter(None, (elements("td", row) for row in elements("tr", table)))
            for row_no, cells in enumerate(rows, 1):
                title_match = re.search('title="([^"/]*)', cells[0])
                text_by_heading = dict(zip(headings, map(plain_text, cells)))
                roster_rows.append(
                    (
                        page["page_id"],
                        row_no,
                        title_match and html.unescape(title_match[1]),
                        *map(text_by_heading.get, HEADINGS[1:]),
                    )
                )
    return roster_rows


def get_rejection_reason(row, champions):
    _, _, name, _, release_date, version, *prices = (value or "" for value in row)
    try:
        is_valid_date = date.fromisoformat(release_date).isoformat() == release_date
    except ValueError:
        is_valid_date = False
    checks = {
        "no_name": row[2] is not None,
        "unmatched": name in champions,
        "bad_date": is_valid_date,
        "bad_version": re.fullmatch(r"V[0-9]{1,9}\.[0-9]{1,9}", version),
        "bad_price": all(re.fullmatch("[0-9]{1,9}", price) for price in prices),
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def min_max_scale(values):
    return [
        (
            (v - min(values)) / (max(values) - min(values))
            if len(set(values)) > 1
            else None
        )
        for v in values
    ]


@pytest.fixture(scope="module")
def stored_catalogs(stored_roster, champions):
    catalogs = {"rows": [], "mappings": [], "bounds": []}
    valid_rows = (
        row for row in stored_roster if not get_rejection_reason(row, champions)
    )
    for page_id, rows in groupby(valid_rows, key=lambda row: row[0]):
        page_ids, row_numbers, names, classes, date_strings, versions, *prices = zip(
            *rows
        )
        release_dates, (essence, rp) = (
            list(map(date.fromisoformat, date_strings)),
            (list(map(int, p)) for p in prices),
        )
        months = [
            release_date.year * 12 + release_date.month
            for release_date in release_dates
        ]
        class_codes = {label: code for code, label in enumerate(dict.fromkeys(classes))}
        ids_by_alias = {
            champions[name]["alias"]: champions[name]["champion_id"]
            for name in reversed(names)
        }
        numeric_versions = [
            int(major) + 0.05 * int(minor)
            for major, minor in (v[1:].split(".") for v in versions)
        ]
        champion_ids = [ids_by_alias[champions[name]["alias"]] for name in names]
        features = (
            min_max_scale(months),
            numeric_versions,
            min_max_scale(essence),
            min_max_scale(rp),
        )
        catalogs["rows"] += zip(
            page_ids,
            row_numbers,
            champion_ids,
            map(class_codes.get, classes),
            *features,
        )
        catalogs["mappings"] += [
            (page_id, "class", *entry) for entry in class_codes.items()
        ]
        catalogs["mappings"] += [
            (page_id, "champion", *entry) for entry in ids_by_alias.items()
        ]
        bounds = [
            agg_func(values)
            for values in (
                release_dates,
                [m - min(months) for m in months],
                essence,
                rp,
            )
            for agg_func in (min, max)
        ]
        catalogs["bounds"].append((page_id, len(names), *bounds))
    return catalogs


def test_roster_rows_and_rejects_match_reference(
    spark, data_dir, stored_roster, champions
):
    assert_rows_equal(queries.roster_table_rows(spark, data_dir), stored_roster)
    expected_rejects = [
        (*row[:3], reason)
        for row in stored_roster
        if (reason := get_rejection_reason(row, champions))
    ]
    assert_rows_equal(queries.catalog_rejects(spark, data_dir), expected_rejects)


def test_catalog_rows_mappings_and_bounds_match_reference(
    spark, data_dir, stored_catalogs
):
    assert_rows_equal(
        queries.build_champion_catalog(spark, data_dir), stored_catalogs["rows"]
    )
    assert_rows_equal(
        queries.catalog_mappings(spark, data_dir), stored_catalogs["mappings"]
    )
    assert_rows_equal(
        queries.catalog_bounds(spark, data_dir), stored_catalogs["bounds"]
    )


def test_tracks_are_enriched_from_latest_catalog(spark, data_dir, stored_catalogs):
    fetch_times = {
        page["page_id"]: page["fetched_at"]
        for page in read_records(data_dir, "roster_pages")
    }
    _, latest_page_id = max(
        (fetch_times[row[0]], row[0]) for row in stored_catalogs["rows"]
    )
    ids_by_alias = {
        label: code
        for page_id, mapping_type, label, code in stored_catalogs["mappings"]
        if (page_id, mapping_type) == (latest_page_id, "champion")
    }
    attributes_by_id = {
        row[2]: row[2:]
        for row in reversed(stored_catalogs["rows"])
        if row[0] == latest_page_id
    }
    names_by_key = {
        key: rows[0]["name"]
        for key, rows in brute_force.stored_tracks(data_dir).items()
    }
    expected = [
        (key, name, *attributes_by_id.get(ids_by_alias.get(name), [None] * 6))
        for key, name in names_by_key.items()
    ]
    assert_rows_equal(queries.track_champion_attributes(spark, data_dir), expected)


def test_icon_links_candidates_and_sync_outcomes_match_reference(
    spark, data_dir, champions
):
    links, latest_hrefs_by_url = [], {}
    for listing in sorted(
        read_records(data_dir, "asset_listings"),
        key=lambda row: (row["fetched_at"], row["listing_id"]),
    ):
        table = "".join(elements("table", listing["html"], 'id="list"')[:1])
        hrefs = list(
            map(
                html.unescape,
                re.findall(r"""href=["']([^>]*\.(?:png|jpg|gif))["']>""", table),
            )
        )
        links += [
            (listing["listing_id"], link_no, listing["url"], href)
            for link_no, href in enumerate(hrefs, 1)
        ]
        if listing["status"] == 200:
            latest_hrefs_by_url[listing["url"]] = sorted(hrefs)
    assert_rows_equal(queries.asset_listing_links(spark, data_dir), links)

    available_urls = {
        row["url"]
        for row in read_records(data_dir, "asset_responses")
        if row["status"] == 200
    }
    existing_icons = {
        row["file_name"] for row in read_records(data_dir, "stored_icons")
    }
    candidates, outcomes = [], []
    for alias in {row["alias"].lower() for row in champions.values()}:
        folder_url, file_name = FOLDER_URL_TEMPLATE.format(alias), f"{alias}.png"
        listed_files = latest_hrefs_by_url.get(folder_url, [])
        circle_files = [
            name.replace("square.png", "circle.png")
            for name in listed_files
            if name.endswith("square.png")
        ]
        names_by_priority = [
            [f"{alias}_circle{suffix}.png"] for suffix in ("_0", "", "_1")
        ] + [circle_files, listed_files]
        urls = [
            (priority, folder_url + names[0])
            for priority, names in enumerate(names_by_priority, 1)
            if names
        ]
        candidates += [(alias, *candidate) for candidate in urls]
        fetch_results = [
            ("fetched", *candidate)
            for candidate in urls
            if candidate[1] in available_urls
        ] + [("failed", None, None)]
        outcomes.append(
            (
                alias,
                file_name,
                *(
                    ("stored", None, None)
                    if file_name in existing_icons
                    else fetch_results[0]
                ),
            )
        )
    assert_rows_equal(queries.icon_candidates(spark, data_dir), candidates)
    assert_rows_equal(queries.sync_champion_icons(spark, data_dir), outcomes)


def test_reports_pages_without_roster_table(spark, data_dir, work_folder):
    parsed_ids = set(
        collect_sorted_tuples(queries.roster_table_rows(spark, data_dir), "page_id")
    )
    reported_ids = set(
        collect_sorted_tuples(
            Table(spark, work_folder("pages_without_roster")).read(), "page_id"
        )
    )
    all_ids = {(page["page_id"],) for page in read_records(data_dir, "roster_pages")}
    assert reported_ids and reported_ids == all_ids - parsed_ids


def test_task_keeps_only_one_parsed_page_in_memory(spark):
    class WeakRefableList(list):
        pass

    content_refs = []

    def count_live_pages(table):
        content = WeakRefableList([sum(ref() is not None for ref in content_refs)])
        content_refs.append(weakref.ref(content))
        return content

    pages_df = fetched(spark, "page_id", *["<table></table>"] * 150).coalesce(1)
    result_df = html_tables._extract_first_table(
        pages_df, lambda _: True, count_live_pages, pa.list_(pa.int64())
    )
    assert collect_sorted_tuples(result_df, "content[0]") == [(0,)] * 150
