"""Helpers for file names and download destinations.

Paths are relative to the download directory, where snapshot files are stored as
``{city}/{YYYY}-{MM}-{kind}.csv.gz``.
"""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_date,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    url_decode,
    when,
)

from nightledger.functions.dates import YEAR, format_year_month
from nightledger.functions.text import (
    ColumnOrName,
    as_column,
    extract_first_match,
    reusable,
    strip,
)

MONTH_GLOB = "[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}"

_SNAPSHOT_NAME_PATTERN = rf"({YEAR}-(?:0[1-9]|1[0-2]))-([a-z]+)\.csv\.gz\z"

# Rules for using a city as a file or directory name, as (pattern, original, escape sequence).
# They cover separators and prefixes that make Spark skip a file. A percent sign is escaped only
# where it could be mistaken for an escape sequence, so ordinary names are stored unchanged.
_NAME_ESCAPES = (
    ("%(?=25|2F|3A|00|2E|5F|--)", "%", "%25"),
    ("/", "/", "%2F"),
    (":", ":", "%3A"),
    (r"\x00", "\0", "%00"),
    (r"^\.", ".", "%2E"),
    ("^_", "_", "%5F"),
    ("(?s)^(?!.)", "", "%--"),
)

# File system limit on name length. Longer names are replaced by the marker followed by a digest.
_MAX_NAME_BYTES = 255
_DIGEST_MARKER = "%--"


def format_snapshot_name(
    year: ColumnOrName, month: ColumnOrName, kind: ColumnOrName
) -> Column:
    """Build the snapshot file stem ``YYYY-MM-kind``, or null if the year or month is invalid."""
    is_valid = as_column(year).between(1, 9999) & as_column(month).between(1, 12)
    first_day = when(is_valid, make_date(year, month, lit(1)))
    return concat(format_year_month(first_day), lit("-"), kind)


def parse_snapshot_name(name: ColumnOrName) -> Column:
    """Parse a file name into ``struct<snapshot, kind>``, with null fields if it does not match."""
    pattern = "^" + _SNAPSHOT_NAME_PATTERN
    return struct(
        extract_first_match(name, pattern, 1).cast("date").alias("snapshot"),
        extract_first_match(name, pattern, 2).alias("kind"),
    )


def is_snapshot_path(path: ColumnOrName) -> Column:
    """Return whether a path consists of exactly one city directory and a snapshot file name."""
    return as_column(path).rlike("^[^/]++/" + _SNAPSHOT_NAME_PATTERN)


def extract_city_folder(path: ColumnOrName) -> Column:
    """Return the top-level directory of a relative path, or null if there is none."""
    return when(as_column(path).contains("/"), substring_index(path, "/", 1))


def file_name(path: ColumnOrName) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def decode_uri(uri: ColumnOrName) -> Column:
    """Decode a percent-encoded file URI, preserving plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


@reusable
def city_to_name(city: ColumnOrName) -> Column:
    """Escape a city for use as an output file or directory name."""
    name = city = as_column(city)
    for pattern, _, escape_sequence in _NAME_ESCAPES:
        name = regexp_replace(name, pattern, escape_sequence)
    return when(city.rlike(r"^(?![._])[^%/:\x00]++\z"), city).otherwise(name)


def city_to_name_str(city: str) -> str:
    """Escape a city given as a Python string, matching :func:`city_to_name`."""
    for pattern, _, escape_sequence in _NAME_ESCAPES:
        city = re.sub(pattern, escape_sequence, city)
    return city


def city_file_name(city: ColumnOrName, suffix: str) -> Column:
    """Build a city's file name, falling back to a SHA-256 digest if it would be too long."""
    name = concat(city_to_name(city), lit(suffix))
    digest_name = concat(lit(_DIGEST_MARKER), sha2(city, 256), lit(suffix))
    return when(octet_length(name) <= _MAX_NAME_BYTES, name).otherwise(digest_name)


def city_file_name_str(city: str, suffix: str) -> str:
    """Build a city's file name as a Python string, matching :func:`city_file_name`."""
    if len((name := city_to_name_str(city) + suffix).encode()) <= _MAX_NAME_BYTES:
        return name
    return _DIGEST_MARKER + hashlib.sha256(city.encode()).hexdigest() + suffix


def is_digest_name(name: ColumnOrName) -> Column:
    """Return whether a name is an irreversible digest produced by :func:`city_file_name`."""
    return as_column(name).rlike(f"^{_DIGEST_MARKER}[0-9a-f]{{64}}")


def name_to_city(name: ColumnOrName) -> Column:
    """Unescape a name produced by :func:`city_to_name`."""
    city = as_column(name)
    for _, original, escape_sequence in reversed(_NAME_ESCAPES):
        city = replace(city, lit(escape_sequence), lit(original))
    return city


def link_month(link: ColumnOrName) -> Column:
    """Extract the rightmost ``dddd-dd`` from a link, without validating it as a month."""
    return extract_first_match(link, r"(?s)^.*(\d{4}-\d{2})")


def catalog_destination(
    city: ColumnOrName, date: ColumnOrName, file: ColumnOrName
) -> Column:
    """Build a catalog entry's download path; null if the date is null or the file name is blank."""
    name = nullif(strip(file), lit(""))
    return concat(city, lit("/"), format_year_month(date), lit("-"), name)


def manifest_destination(
    region: ColumnOrName, link: ColumnOrName, kind: ColumnOrName
) -> Column:
    """Build a manifest link's download path; null if the region, link month or kind is missing."""
    return concat(region, lit("/"), link_month(link), lit("-"), kind, lit(".csv.gz"))


def fetch_status(existed_before: ColumnOrName, exists_after: ColumnOrName) -> Column:
    """Return the download status: ``exists``, ``downloaded`` or ``error``."""
    return (
        when(as_column(existed_before), "exists")
        .when(as_column(exists_after), "downloaded")
        .otherwise("error")
    )
