"""Helpers for building test inputs and comparing results."""

import datetime
import gzip
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.catalog import CITY_TABLE_CLASS
from nightledger.queries import sql
from nightledger.schemas import (
    CALENDAR_SCHEMA,
    LISTINGS_SCHEMA,
    TABLE_SCHEMAS,
    ColumnTypes,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(text: str) -> datetime.date:
    """Parse a date such as ``2024-03-05``, or ``2024-03`` as the first of the month."""
    return datetime.date.fromisoformat(text if len(text) > 7 else f"{text}-01")


def utc_datetime(text: str) -> datetime.datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(rows: Iterable[tuple], column_types: ColumnTypes) -> pa.Table:
    """Build an Arrow table from tuples, padding short rows with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    return pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], column_types: ColumnTypes
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, column_types))


def make_calendar_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, CALENDAR_SCHEMA)


def make_listings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, LISTINGS_SCHEMA)


def calendar_rows_from_pattern(
    snapshot: str,
    listing_id: int | None,
    start: str,
    pattern: str,
    price: float = 100,
    city: str = "a",
) -> list[tuple]:
    """Build calendar rows from a pattern: ``.`` is available, ``#`` booked and a space missing."""
    return [
        (
            city,
            day(snapshot),
            listing_id,
            day(start) + datetime.timedelta(offset),
            "t" if night == "." else "f",
            f"${price:,.2f}",
        )
        for offset, night in enumerate(pattern)
        if night != " "
    ]


def make_pages_df(spark: SparkSession, pages: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of index pages crawled on consecutive days from 2024-01-01."""
    url = "http://data.example.com/"
    start = utc_datetime("2024-01-01")
    rows = (
        (n, url, start + datetime.timedelta(n), page) for n, page in enumerate(pages)
    )
    return make_df(spark, rows, TABLE_SCHEMAS["index_pages"])


def city_table_html(city: str, *rows: str) -> str:
    return f'<table class="{CITY_TABLE_CLASS}{city}"><tbody>{"".join(rows)}</tbody></table>'


def index_row_html(date: str, url: str, file: str) -> str:
    return f'<tr><td>{date}</td><td>City</td><td><a href="{url}">{file}</a></td></tr>'


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def write_gzip_files(root: Path, contents: Mapping[str, str]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(gzip.compress(content.encode()))
    return str(root)


def file_versions(root: Path, pattern: str) -> dict[str, tuple[int, int]]:
    """Map each matching file to its (inode, mtime), which changes when the file is rewritten."""
    files = root.rglob(pattern)
    return {
        str(f.relative_to(root)): (f.stat().st_ino, f.stat().st_mtime_ns) for f in files
    }


def find_changed_files(
    root: Path, pattern: str, before: Mapping[str, tuple[int, int]]
) -> set[str]:
    """Return matching files added or modified since ``before``, a :func:`file_versions` result."""
    return {name for name, _ in file_versions(root, pattern).items() - before.items()}


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


def fail_after(module: ModuleType, name: str) -> AbstractContextManager:
    """Patch the named function to raise :class:`SimulatedFailure` after it completes."""
    original = getattr(module, name)

    def call_then_fail(*args):
        original(*args)
        raise SimulatedFailure

    return patch.object(module, name, call_then_fail)


def read_quarantined_rows(root: Path, name: str) -> list[dict]:
    """Read the rows that the latest run quarantined under ``name``."""
    latest_run = max((root / "_reports" / name).iterdir())
    lines = (
        line
        for part in latest_run.glob("*.json")
        for line in part.read_text().splitlines()
    )
    return [json.loads(line) for line in sorted(lines)]


def run_sql(folder: str, query: str, *relations: str) -> pa.Table:
    """Run DuckDB SQL over an archive's tables and the named reference SQL ``relations``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        for name in relations:
            connection.register(name, run_reference_sql(folder, name))
        return connection.sql(query).to_arrow_table()


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run the reference SQL for a report or intermediate relation."""
    return run_sql(folder, sql.build_report_sql(name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and with a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(actual.schema, expected.schema):
        assert left.type.id == right.type.id, f"{left} is not {right}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns + float_columns:
        left = actual[name]
        right = expected[name].cast(actual[name].type)
        if name in float_columns:
            equal = pa.array(
                np.isclose(left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9)
            )
        else:
            equal = pc.fill_null(pc.equal(left, right), False)
        mismatches = pc.invert(pc.or_(equal, pc.and_(left.is_null(), right.is_null())))
        assert not pc.any(mismatches).as_py(), (
            f"{name} differs: {actual.filter(mismatches).slice(0, 2).to_pylist()}"
            f" instead of {expected.filter(mismatches).slice(0, 2).to_pylist()}"
        )
