"""Build the catalog of published files from crawled index pages or stored JSON."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    format_string,
    from_json,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from nightledger.functions.dates import parse_iso_date, parse_long_date
from nightledger.functions.markup import (
    extract_attribute,
    decode_entities,
    extract_html_tables,
    table_cells,
)
from nightledger.functions.paths import catalog_destination
from nightledger.functions.text import extract_first_match
from nightledger.operators.scaling import (
    checkpoint_reliably,
    prevent_inlining,
    lookup_join,
)

# Prefix of the class attribute on a city's download table. The remainder is the city name.
CITY_TABLE_CLASS = "table table-hover table-striped "

# Date cell value for files that are not part of a release, such as maps.
UNDATED = "N/A"

_JSON_ENTRY_SCHEMA = "struct<url: string, date: string, city: string, file: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_city_tables(pages: DataFrame) -> DataFrame:
    """Return one row per city table on each page, with ``table_no``, ``city`` and ``markup``."""

    def label_with_city(markup: Column) -> Column:
        classes = decode_entities(extract_attribute(markup, "class"), in_attribute=True)
        city = extract_first_match(classes, rf"(?s)^{CITY_TABLE_CLASS}(.*)")
        return struct(city.alias("city"), markup.alias("markup"))

    tables = transform(extract_html_tables("html"), label_with_city)
    city_tables = F.filter(tables, lambda table: table["city"].isNotNull())
    return pages.select("*", posexplode(city_tables).alias("place", "table")).select(
        "page_id", "fetched_at", (col("place") + 1).alias("table_no"), "table.*"
    )


def extract_dated_rows(tables: DataFrame) -> DataFrame:
    """Extract release rows from :func:`extract_city_tables` output, numbered by ``ordinal``."""
    rows = F.filter(
        table_cells("markup"), lambda row: ~row["date_text"].eqNullSafe(UNDATED)
    )
    return tables.select("*", posexplode(rows).alias("place", "row")).select(
        "page_id",
        "fetched_at",
        "table_no",
        (col("place") + 1).alias("ordinal"),
        "city",
        "row.*",
    )


def extract_catalog(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Extract one catalog entry per dated row of each city table, without a shuffle.

    Missing URLs, missing file names and invalid dates become null, or fail the job if ``strict``.
    """
    position_cols = ["page_id", "fetched_at", "table_no", "ordinal"]
    entries = extract_dated_rows(extract_city_tables(pages)).select(
        *position_cols,
        "city",
        "url",
        parse_long_date("date_text").alias("date"),
        "file",
    )
    if not strict:
        return entries
    message = format_string(
        "malformed row %d in table %d of page %d", "ordinal", "table_no", "page_id"
    )
    return entries.where(assert_true(is_complete(), message).isNull())


def is_complete() -> Column:
    """Return whether a catalog entry has a non-null ``url``, ``date`` and ``file``."""
    return col("url").isNotNull() & col("date").isNotNull() & col("file").isNotNull()


def get_latest_catalogs(entries: DataFrame) -> DataFrame:
    """Return complete entries from each city's latest table that has any, renumbered without gaps."""
    complete_entries = entries.where(is_complete())
    table_keys = ["fetched_at", "page_id", "table_no"]
    latest_tables = complete_entries.groupBy("city").agg(
        F.max(struct(*table_keys)).alias("table")
    )
    latest_entries = lookup_join(
        complete_entries,
        latest_tables.select("city", "table.*"),
        ["city", *table_keys],
        "left_semi",
    )
    ordinal = row_number().over(Window.partitionBy("city").orderBy("ordinal"))
    return latest_entries.select(
        "city", ordinal.alias("ordinal"), "url", "date", "file"
    )


def parse_catalog_bodies(catalogs: DataFrame) -> DataFrame:
    """Parse each city's ``body`` into ``entries``, or null if it is not a single JSON array."""
    # from_json accepts a single object and ignores text after the array. Wrapping the body in an
    # envelope catches both: an object is a type mismatch, and trailing text leaves `closed` unparsed.
    envelope = concat(lit('{"entries":'), "body", lit(',"closed":true}'))
    parsed = from_json(
        envelope,
        f"entries array<{_JSON_ENTRY_SCHEMA}>, closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    return catalogs.select("city", prevent_inlining(parsed).alias("parsed")).select(
        "city", when(col("parsed.closed"), col("parsed.entries")).alias("entries")
    )


def malformed_catalogs(catalogs: DataFrame) -> DataFrame:
    """Return the cities whose catalog cannot be parsed."""
    return parse_catalog_bodies(catalogs).where(col("entries").isNull()).select("city")


def parse_catalog_entries(catalogs: DataFrame) -> DataFrame:
    """Explode ``(city, body)`` catalogs into numbered entries with their download destinations."""
    parsed = parse_catalog_bodies(catalogs)
    return (
        parsed.select("city", posexplode("entries").alias("place", "entry"))
        .select(
            "city",
            (col("place") + 1).alias("ordinal"),
            "entry.url",
            parse_iso_date("entry.date").alias("date"),
            col("entry.city").alias("entry_city"),
            "entry.file",
        )
        .withColumn("destination", catalog_destination("city", "date", "file"))
    )


def detect_catalog_changes(entries: DataFrame) -> DataFrame:
    """Return the index links ``added`` or ``removed`` between a city's consecutive crawls."""
    crawl_keys = ["city", "fetched_at"]
    links = checkpoint_reliably(
        entries.where(col("url").isNotNull()).select(*crawl_keys, "url").distinct()
    )
    city_window = Window.partitionBy("city").orderBy("fetched_at")
    crawls = (
        links.select(*crawl_keys)
        .distinct()
        .withColumn("crawl_before", lag("fetched_at").over(city_window))
        .withColumn("crawl_after", lead("fetched_at").over(city_window))
    )
    link_window = Window.partitionBy("city", "url").orderBy("fetched_at")

    def build_change(
        change_type: str, condition: Column, current_col: str, previous_col: str
    ) -> Column:
        timestamps = [
            col(current_col).alias("fetched_at"),
            col(previous_col).alias("previous_at"),
        ]
        return when(
            condition, struct(*timestamps, "url", lit(change_type).alias("change"))
        )

    is_added = ~lag("fetched_at").over(link_window).eqNullSafe(col("crawl_before"))
    is_removed = ~lead("fetched_at").over(link_window).eqNullSafe(col("crawl_after"))
    changes = array(
        build_change("added", is_added, "fetched_at", "crawl_before"),
        build_change("removed", is_removed, "crawl_after", "fetched_at"),
    )
    return (
        lookup_join(links, crawls, crawl_keys)
        .withColumn("changes", changes)
        .select("city", inline("changes"))
        .where(col("change").isNotNull())
    )


def get_first_seen_links(entries: DataFrame) -> DataFrame:
    """Return each city's dated links with their earliest crawl time as ``first_seen``."""
    return (
        entries.where(col("url").isNotNull() & col("date").isNotNull())
        .groupBy("city", "url")
        .agg(F.min("fetched_at").alias("first_seen"))
    )
