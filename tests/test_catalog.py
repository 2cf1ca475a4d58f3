"""Tests for parsing catalogs from HTML and JSON, using synthetic pages."""

from html.parser import HTMLParser
from random import Random
from xml.etree.ElementTree import TreeBuilder

import pytest
from pyspark.errors import PySparkException

from nightledger.operators import catalog
from nightledger.schemas import TABLE_SCHEMAS
from tests.helpers import (
    city_table_html,
    day,
    make_df,
    index_row_html,
    utc_datetime,
    make_pages_df,
    collect_sorted_rows,
)


class PageTree(HTMLParser):
    """Parse a page into an element tree with the standard library's HTML parser."""

    def __init__(self, page: str):
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<page>{page}</page>")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, {name: value or "" for name, value in reversed(attrs)})
        if tag in ("br", "img"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        if tag not in ("br", "img"):
            self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def rows_from_tree(page_id: int, page: str):
    def get_first_text(cell):
        return None if cell is None else next(cell.itertext(), None)

    tables = PageTree(page).root.iter("table")
    city_tables = [
        t for t in tables if t.get("class", "").startswith(catalog.CITY_TABLE_CLASS)
    ]
    for table_no, table in enumerate(city_tables, 1):
        city = table.get("class").removeprefix(catalog.CITY_TABLE_CLASS)
        rows = [
            row
            for row in table.findall("tbody/tr")
            if get_first_text(row.find("td")) != "N/A"
        ]
        for ordinal, row in enumerate(rows, 1):
            link = row.find("td[3]/a")
            url = None if link is None else link.get("href")
            date_text = get_first_text(row.find("td"))
            file_name = get_first_text(row.find("td[3]"))
            yield page_id, table_no, ordinal, city, date_text, url, file_name


def generate_random_page(rng: Random) -> str:
    def make_element(tag, content, attribute=""):
        extra_attrs = [
            "",
            "",
            " id=x",
            ' title="a > b"',
            " data-class='<td>'",
            " hidden\n",
        ]
        extra_attr = rng.choice(extra_attrs)
        start_tag, end_tag = (rng.choice([tag, tag.upper()]) for _ in range(2))
        return f"<{start_tag}{extra_attr}{attribute}>{content}</{end_tag}{rng.choice(['', ' '])}>"

    def make_fragments(factory, max_count):
        separators = ["", "", "\n", "<!-- <tr><td>N/A</td></tr> </table> -->"]
        return "".join(
            factory() + rng.choice(separators) for _ in range(rng.randint(0, max_count))
        )

    def make_text():
        entities = [
            "&amp;lt;",
            "&eacute;&#233;&#xE9;",
            "&nbsp;",
            "&#128512;&#150;",
            "N&#47;A",
        ]
        return rng.choice(
            ["5 May, 2024", "N/A", " a.gz ", "1 < 2", "it's", "A & B", *entities]
        )

    def make_inline():
        href = rng.choice(
            [' href="a?b=1&amp;c"', " HREF='\"b\"'", " href = /c", " href", ""]
        )
        return rng.choice(
            [
                make_text,
                lambda: rng.choice(["<br>", "<br/>", "<img src='a'>"]),
                lambda: make_element(
                    "a",
                    rng.choice([make_text(), "", make_element("b", make_text())]),
                    href,
                ),
                lambda: make_element(
                    rng.choice(["span", "abbr"]), make_fragments(make_inline, 2)
                ),
            ]
        )()

    def make_row():
        return make_element(
            "tr",
            make_fragments(
                lambda: make_element("td", make_fragments(make_inline, 3)), 6
            ),
        )

    def make_table():
        city = rng.choice(["a", "b  c ", "d&#39;e &amp; f", ""])
        classes = rng.choice(
            [catalog.CITY_TABLE_CLASS] * 4 + ["layout ", "Table table-hover "]
        )
        attribute = rng.choice(
            [f' class="{classes}{city}"', f" CLASS='{classes}{city}'", ""]
        )
        section_tags = ["thead", "tbody", "tbody", "tbody", "tfoot"]
        content = make_fragments(
            lambda: make_element(rng.choice(section_tags), make_fragments(make_row, 5)),
            3,
        )
        return make_element("table", content, attribute)

    return make_fragments(
        lambda: rng.choice(
            [make_table(), make_table(), f"<script>{make_table()}</script>"]
        ),
        4,
    )


def test_extracted_rows_match_reference_html_parser(spark):
    rng = Random(3)
    pages = [generate_random_page(rng) for _ in range(600)]
    expected = [
        row
        for page_id, page in enumerate(pages)
        for row in rows_from_tree(page_id, page)
    ]
    actual_df = catalog.extract_dated_rows(
        catalog.extract_city_tables(make_pages_df(spark, pages))
    )
    assert len(expected) > 500
    assert collect_sorted_rows(actual_df.drop("fetched_at")) == expected


def test_large_page_is_parsed_without_truncation(spark):
    page = city_table_html(
        "a", *(index_row_html("5 May, 2024", f"u{n}", "f") for n in range(30_000))
    )
    entries_df = catalog.extract_catalog(
        make_pages_df(spark, [page + "<!-- never closed" + page])
    )
    assert collect_sorted_rows(entries_df, "ordinal", "url") == [
        (n + 1, f"u{n}") for n in range(30_000)
    ]


def test_malformed_row_yields_nulls_or_raises_in_strict_mode(spark):
    table = city_table_html(
        "a",
        index_row_html("N/A", "u0", "f"),
        index_row_html("soon", "u1", " f"),
        "<tr></tr>",
    )
    pages_df = make_pages_df(spark, [table, None, "<table"])
    entries_df = catalog.extract_catalog(pages_df)
    assert collect_sorted_rows(entries_df, "ordinal", "url", "date", "file") == [
        (1, "u1", None, " f"),
        (2, None, None, None),
    ]
    with pytest.raises(PySparkException, match="malformed row 1 in table 1 of page 0"):
        catalog.extract_catalog(pages_df, strict=True).count()


def test_keeps_latest_table_with_complete_rows_per_city(spark):
    def make_table(*urls, date="5 May, 2024"):
        return city_table_html(
            "a",
            index_row_html("?", "u", "f"),
            *(index_row_html(date, u, "f") for u in urls),
        )

    pages_df = make_pages_df(
        spark,
        [
            make_table("old"),
            make_table("first") + make_table("x", "x"),
            make_table("y", date="?"),
        ],
    )
    latest_df = catalog.get_latest_catalogs(catalog.extract_catalog(pages_df))
    assert collect_sorted_rows(latest_df, "ordinal", "url") == [(1, "x"), (2, "x")]


def test_detects_link_removed_then_added_again(spark):
    crawls = [
        city_table_html("a", *(index_row_html("?", u, "f") for u in urls))
        for urls in ("xy", "yy", "xy")
    ]
    changes = catalog.detect_catalog_changes(
        catalog.extract_catalog(make_pages_df(spark, crawls))
    ).toArrow()
    assert [
        tuple(row.values()) for row in changes.sort_by("fetched_at").to_pylist()
    ] == [
        ("a", utc_datetime("2024-01-02"), utc_datetime("2024-01-01"), "x", "removed"),
        ("a", utc_datetime("2024-01-03"), utc_datetime("2024-01-02"), "x", "added"),
    ]


def test_catalog_must_be_valid_json_array(spark):
    entry = '{"url": "u", "date": "2024-01-05", "file": " f"}'
    malformed = [
        None,
        "",
        entry,
        f"[{entry}",
        f"[{entry},]",
        f"[{entry}]]",
        "[{'url': 'u'}]",
    ]
    rows = [("a", f" [{{}}, {entry}]\n"), ("b", "[]"), *zip("cdefghi", malformed)]
    catalogs_df = make_df(spark, rows, TABLE_SCHEMAS["city_catalogs"])
    assert collect_sorted_rows(
        catalog.parse_catalog_entries(catalogs_df), "ordinal", "date", "destination"
    ) == [
        (1, None, None),
        (2, day("2024-01-05"), "a/2024-01-f"),
    ]
    assert collect_sorted_rows(catalog.malformed_catalogs(catalogs_df)) == [
        (city,) for city in "cdefghi"
    ]
