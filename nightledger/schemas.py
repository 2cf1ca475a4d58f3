"""Key columns and schemas of the library's datasets."""

from pyspark.sql import DataFrame

ColumnTypes = dict[str, str]

SNAPSHOT_KEYS = ["city", "snapshot"]
DAY_KEYS = [*SNAPSHOT_KEYS, "date"]
STAY_MONTH_KEYS = [*SNAPSHOT_KEYS, "stay_month"]
LISTING_KEYS = [*SNAPSHOT_KEYS, "listing_id"]

SNAPSHOT_KEY_SCHEMA: ColumnTypes = {"city": "string", "snapshot": "date"}

# Required fields for each kind of raw file, and their types after loading.
REQUIRED_FIELDS: dict[str, ColumnTypes] = {
    "listings": {
        "id": "bigint",
        "accommodates": "int",
        "host_response_rate": "string",
        "review_scores_rating": "string",
    },
    "calendar": {
        "listing_id": "bigint",
        "date": "date",
        "available": "string",
        "price": "string",
    },
}
LISTINGS_SCHEMA: ColumnTypes = SNAPSHOT_KEY_SCHEMA | REQUIRED_FIELDS["listings"]
CALENDAR_SCHEMA: ColumnTypes = SNAPSHOT_KEY_SCHEMA | REQUIRED_FIELDS["calendar"]

# The columns of a stored daily summary, in file order.
SUMMARY_FILE_SCHEMA: ColumnTypes = {
    "date": "date",
    "available": "bigint",
    "total": "bigint",
    "available_ratio": "double",
    "min_price": "double",
    "max_price": "double",
    "mean_price": "double",
    "std_price": "double",
    "total_accommodates": "bigint",
    "booked": "bigint",
}
SUMMARY_SCHEMA: ColumnTypes = SNAPSHOT_KEY_SCHEMA | SUMMARY_FILE_SCHEMA

# Required link manifest columns, as they appear in the CSV header.
MANIFEST_HEADER = ("Link", "Region", "Data")

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "calendar_nights": {
        **CALENDAR_SCHEMA,
        "adjusted_price": "string",
        "minimum_nights": "int",
        "landed_at": "timestamp",
    },
    "listing_snapshots": {
        **LISTINGS_SCHEMA,
        "host_id": "bigint",
        "room_type": "string",
        "neighbourhood": "string",
        "name": "string",
        "description": "string",
        "landed_at": "timestamp",
    },
    "snapshot_files": {"path": "string", "landed_at": "timestamp", "body": "string"},
    "index_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
    "city_catalogs": {"city": "string", "body": "string"},
    "link_manifest": {
        "line_id": "bigint",
        "link": "string",
        "region": "string",
        "data": "string",
        "note": "string",
    },
    "landed_files": {"path": "string", "length": "bigint", "landed_at": "timestamp"},
}

# Target table for each kind of raw file.
TABLE_NAMES_BY_KIND = {"listings": "listing_snapshots", "calendar": "calendar_nights"}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, schema: ColumnTypes, dataset: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every column in ``schema`` with the expected type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {expected} but is {actual_types.get(name, 'absent')}"
        for name, expected in schema.items()
        if actual_types.get(name) != expected
    ]
    if mismatches:
        raise ValueError(f"unexpected {dataset} columns: {'; '.join(mismatches)}")


def normalize_file_kind(kind: str) -> str:
    """Lowercase ``kind``, raising ``ValueError`` unless it is ``listings`` or ``calendar``."""
    if kind.lower() not in REQUIRED_FIELDS:
        raise ValueError(
            f"kind must be one of {', '.join(REQUIRED_FIELDS)}, not {kind!r}"
        )
    return kind.lower()
