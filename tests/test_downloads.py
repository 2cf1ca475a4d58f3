"""Tests for reading and loading raw files, using synthetic valid and corrupt data."""

import csv
import io
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from nightledger.functions.text import MISSING_TOKENS
from nightledger.queries import loading as reports
from nightledger.sinks.files import restore_files
from nightledger.sources import downloads
from nightledger.sources.downloads import DownloadFolder, scan_snapshots
from nightledger.sources.folders import landed_files
from tests.helpers import (
    collect_row_counts,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    run_reference_sql,
    write_gzip_files,
)

CALENDAR_HEADER = "listing_id,date,available,price\n"
FIELDS = ["name", "a.b", "with `tick`", "x,y", "Name ", "description"]


def generate_random_csv(rng: Random, line_breaks: list[str]) -> str:
    def format_cell(value):
        can_omit_quotes = value and not set(value) & set(',"\r\n')
        return (
            value
            if can_omit_quotes and rng.random() < 0.7
            else '"' + value.replace('"', '""') + '"'
        )

    def make_value():
        tokens = [*'ab é\\\\,,""#\'\t', *line_breaks, "N/A", "null"]
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 2, 5])))

    def format_line(values):
        cells = (
            format_cell(v) if v or len(values) == 1 else rng.choice(["", '""'])
            for v in values
        )
        return rng.choice(["", "", "", "\n", "\r\n"]) + ",".join(cells)

    header = rng.sample(FIELDS, rng.randint(1, len(FIELDS)))
    field_counts = [len(header)] * 5 + [rng.randint(1, len(header))]
    records = [
        [make_value() for _ in range(rng.choice(field_counts))]
        for _ in range(rng.randint(0, 30))
    ]
    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    *lines, last_line = map(format_line, [header, *records])
    body = "".join(line + rng.choice(line_endings) for line in lines) + last_line
    return (
        rng.choice(["", "\N{BOM}"]) + body + rng.choice(["", *line_endings, "\r\n\r\n"])
    )


def parse_csv_reference(body: str, fields: list[str]) -> list[tuple]:
    rows = filter(
        None, csv.reader(io.StringIO(body.removeprefix("\N{BOM}"), newline=""))
    )
    header = next(rows, [])
    records = (
        {k: v for k, v in zip(header, row) if v not in MISSING_TOKENS} for row in rows
    )
    return [tuple(map(record.get, fields)) for record in records]


@pytest.mark.parametrize("breaks", [["\n", "\r\n"], ["\n", "\r\n", "\r"]])
def test_records_match_reference_csv_parser(spark, tmp_path, monkeypatch, breaks):
    monkeypatch.setattr(downloads, "_BUFFER_CHARS", 64)
    rng = Random(len(breaks))
    csv_by_city = {
        f"city [{n}] +%20": generate_random_csv(rng, breaks) for n in range(80)
    }
    files = {
        f"{city}/2024-01-listings.csv.gz": body for city, body in csv_by_city.items()
    }
    root = write_gzip_files(tmp_path / "a {root} + 5%", files)
    (tmp_path / root / "city [0] +%20/2024-02-listings.csv.gz").write_text(
        "<h1>Not found</h1>"
    )
    expected = Counter(
        (city, *r)
        for city in csv_by_city
        for r in parse_csv_reference(csv_by_city[city], FIELDS)
    )
    assert (
        collect_row_counts(
            scan_snapshots(spark, root, "Listings", FIELDS).drop("snapshot")
        )
        == expected
    )


def test_scan_keeps_all_columns_by_default(spark, tmp_path):
    files = {
        "a/2024-01-listings.csv.gz": 'id,name\n"1,001",x\n',
        "a/2024-02-listings.csv.gz": "beds,id,city,Name\n2,4.0,A-Town,y\n",
    }
    listings_df = scan_snapshots(
        spark, write_gzip_files(tmp_path, files), "listings"
    ).drop("snapshot")
    assert listings_df.columns == ["city", "beds", "id", "name", "city_", "Name_"]
    assert collect_sorted_rows(listings_df) == [
        ("a", None, 1001, "x", None, None),
        ("a", "2", 4, None, "A-Town", "y"),
    ]


def test_archived_files_round_trip_through_scan(spark, archive):
    fields = ["available", "price", "adjusted_price"]
    audited_files = run_reference_sql(archive, "audit_file_headers").to_pylist()
    expected_paths = {
        f"{f['city']}/{f['snapshot']:%Y-%m}-calendar.csv.gz" for f in audited_files
    }
    files = pq.read_table(f"{archive}/snapshot_files.parquet").to_pylist()
    expected = [
        r
        for f in files
        if f["path"] in expected_paths
        for r in parse_csv_reference(f["body"], fields)
    ]
    assert collect_row_counts(
        reports.scan_snapshots(spark, archive).select(*fields)
    ) == Counter(expected)


def test_loaded_and_pending_listings_are_unioned_by_name(spark, archive):
    pending = run_reference_sql(archive, "union_listing_fields")
    loaded = run_sql(
        archive, f"SELECT {', '.join(pending.column_names)} FROM listing_snapshots"
    )
    expected = Counter(
        tuple(row.values()) for row in pending.to_pylist() + loaded.to_pylist()
    )
    assert (
        collect_row_counts(
            reports.union_snapshots(spark, archive).select(*pending.column_names)
        )
        == expected
    )


def test_non_snapshot_and_unrequested_files_are_pruned(spark, tmp_path):
    expected_paths = [f"{city}/2024-01-calendar.csv.gz" for city in ("a", "_b", ".c")]
    root = write_gzip_files(
        tmp_path, dict.fromkeys(expected_paths, CALENDAR_HEADER + "1,2024-01-01,t,$5")
    )
    for excluded_path in ("a/old/2024-01-calendar.csv.gz", "a/2024-02-calendar.csv.gz"):
        (tmp_path / excluded_path).parent.mkdir(exist_ok=True)
        (tmp_path / excluded_path).write_text("This would fail any scan.")
    folder = DownloadFolder(spark, root, snapshot=day("2024-01"))
    assert collect_sorted_rows(folder.files, "path") == [
        (path,) for path in sorted(expected_paths)
    ]
    records_df = folder.records("calendar", ["price"])
    assert collect_sorted_rows(records_df, "city", "price") == [
        (".c", "$5"),
        ("_b", "$5"),
        ("a", "$5"),
    ]
    assert len(records_df.inputFiles()) == len(expected_paths)


def test_scan_rejects_unsupported_file_kind(spark, tmp_path):
    with pytest.raises(ValueError, match="listings, calendar"):
        scan_snapshots(spark, str(tmp_path), "reviews")


def test_missing_folder_reads_as_empty(spark, tmp_path):
    assert landed_files(spark, str(tmp_path / "none")).isEmpty()
    assert DownloadFolder(spark, str(tmp_path / "none")).calendar.isEmpty()


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark, [("../outside", "text")], {"path": "string", "body": "string"}
    )
    with pytest.raises(PySparkException, match="not a plain path"):
        restore_files(files_df, str(tmp_path / "inside"))
