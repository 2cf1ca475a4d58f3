"""Generate a small synthetic test archive in which nearly every row is an edge case."""

import csv
import datetime
import html
import io
import json
from collections.abc import Iterator
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.schemas import TABLE_SCHEMAS
from tests.helpers import make_arrow_table, day, utc_datetime

# Names that expose bugs in the handling of paths, globs, partition values and CSV.
CITIES = [
    "são a+b",
    "1%25 sun%",
    "007",
    "Alpha",
    "alpha",
    'k=v?#\\"',
    "it's [a]* & {b,c}",
    "NULL",
]
# Names that are invalid for download directories but may still appear in a table.
UNSTORABLE_CITIES = ["_under", "a/b:c"]

MONTHS = [
    day(m) for m in ("2023-01", "2023-11", "2023-12", "2024-01", "2024-03", "2024-04")
]
IDS = [None, 0, 1, 2, -3, 2**63 - 1, -(2**63)]
FLAGS = ["T", "true", "", " t", None]
PRICES = [
    "$1,250.00",
    " $ 80 ",
    "$$5",
    "$-5",
    "1e3",
    "$0.00",
    "$93.125",
    "\xa0$55.00\t",
    "$99,999.00",
    "-$5",
    "€5",
    "$",
    "N/A",
    "NaN",
    "",
    None,
    "$12,345,678,901,234,567.00",
]
RATES = [
    "100%",
    "85%",
    "84%",
    "%90%",
    "95% ",
    "95",
    "4.80",
    "0.5",
    "1,000",
    "N/A",
    "",
    None,
    "new",
]
LABELS = ["Old Town", "old town ", "Harbour", "", None]


def write_edge_case_archive(
    output_dir: Path, base_dir: Path | None = None, seed: int = 0
) -> str:
    """Write an archive to ``output_dir``: any rows from ``base_dir``, then the edge-case rows."""
    rng = Random(seed)
    calendar = list(_calendar(rng))
    listings = list(_generate_listings(rng))
    tables = {
        "calendar_nights": calendar,
        "listing_snapshots": listings,
        "snapshot_files": _generate_raw_files(rng, calendar, listings),
        "index_pages": _generate_pages(rng),
        "city_catalogs": _generate_catalogs(rng),
        "link_manifest": _generate_manifest(rng),
        "landed_files": _generate_landed_files(rng),
    }
    for name, rows in tables.items():
        rows = list(rows)
        table = make_arrow_table(rng.sample(rows, len(rows)), TABLE_SCHEMAS[name])
        if base_dir is not None:
            base_table = pq.read_table(
                base_dir / f"{name}.parquet", columns=list(TABLE_SCHEMAS[name])
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_arrival_time(rng: Random, month: datetime.date) -> datetime.datetime:
    boundary_times = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-06-09 23:59:59",
        "2024-06-10",
    ]
    return utc_datetime(rng.choice([f"{month:%Y-%m}-20 08:00"] * 8 + boundary_times))


def _sample_snapshots(rng: Random) -> list[tuple[str, datetime.date]]:
    return [
        (c, m)
        for c in CITIES + UNSTORABLE_CITIES
        for m in MONTHS
        if rng.random() < 0.75
    ]


def _calendar(rng: Random) -> Iterator[tuple]:
    for city, month in _sample_snapshots(rng):
        offsets = [
            *range(-2, 3),
            *range(26, 36),
            *range(56, 66),
            *rng.sample(range(450), 6),
        ]
        sold_out_before = rng.choice([-9, -9, -9, 31, 999])
        availability = {offset: rng.choice("ttf") for offset in offsets}
        for listing_id in rng.sample(IDS, 5):
            anomaly_rate = rng.choice([0, 0, 0.03, 0.4])
            for offset in offsets:
                date = month + datetime.timedelta(offset)
                num_copies = rng.choice([0, 2, 3]) if rng.random() < anomaly_rate else 1
                for _ in range(num_copies):
                    is_anomalous = rng.random() < anomaly_rate
                    flag = (
                        rng.choice([*"tttf", *FLAGS])
                        if is_anomalous
                        else availability[offset]
                    )
                    yield (
                        city,
                        month,
                        listing_id,
                        None if rng.random() < anomaly_rate / 10 else date,
                        "f" if offset < sold_out_before else flag,
                        rng.choice(["$0.10"] * 15 + ["$100.00"] * 15 + PRICES),
                        rng.choice(["$90.00"] * 15 + PRICES),
                        rng.choice([1, 1, 2, 7, 30, 0, -1, None]),
                        _random_arrival_time(rng, month),
                    )


def _generate_listings(rng: Random) -> Iterator[tuple]:
    for city, month in _sample_snapshots(rng):
        ratings = rng.choice([RATES, ["95", "4.80", "0.5", "N/A", None]])
        for listing_id in rng.choices([*IDS, 77], k=8):
            yield (
                city,
                month,
                listing_id,
                rng.choice([1, 2, 2, 6, 0, -1, 2**31 - 1, None]),
                rng.choice(["100%"] * 12 + RATES),
                rng.choice(ratings),
                rng.choice([1, 1, 2, 3, None]),
                *rng.choices(LABELS, k=3),
                rng.choice(['a "view",\r\nand \\ more\n', " padded ", "None", None]),
                _random_arrival_time(rng, month),
            )


def _generate_raw_files(
    rng: Random, calendar: list[tuple], listings: list[tuple]
) -> Iterator[tuple]:
    datasets = [
        ("calendar", "calendar_nights", calendar),
        ("listings", "listing_snapshots", listings),
    ]
    for city, month in _sample_snapshots(rng):
        for kind, table, rows in datasets:
            if city in UNSTORABLE_CITIES or rng.random() < 0.1:
                continue
            fields = list(TABLE_SCHEMAS[table])[2:-1]
            fields = rng.sample(fields, len(fields) - (rng.random() < 0.3))
            buffer = io.StringIO()
            line_end = rng.choice(["\n", "\r\n"])
            writer = csv.DictWriter(
                buffer, fields, extrasaction="ignore", lineterminator=line_end
            )
            writer.writeheader()
            writer.writerows(
                dict(zip(TABLE_SCHEMAS[table], r))
                for r in rows
                if r[:2] == (city, month)
            )
            bom = rng.choice(["", "", "\N{BOM}"])
            body = bom + buffer.getvalue() + rng.choice(["", line_end])
            path = f"{city}/{month:%Y-%m}-{kind}.csv.gz"
            yield path, _random_arrival_time(rng, month), (
                "" if rng.random() < 0.05 else body
            )
    for invalid_path in [
        "2024-01-calendar.csv.gz",
        "alpha/old/2024-01-calendar.csv.gz",
        "alpha/notes",
    ]:
        yield invalid_path, utc_datetime(
            "2024-01-02"
        ), "listing_id,date,available,price\n1,2024-01-01,t,$5\n"


def _generate_links(rng: Random, city: str) -> Iterator[tuple[str, datetime.date, str]]:
    filenames = [
        "listings.csv.gz",
        "calendar.csv.gz",
        "\xa0calendar.csv.gz ",
        "Reviews.csv.gz",
        " ",
    ]
    for _ in range(rng.choice([0, 6, 14])):
        date = rng.choice(MONTHS).replace(day=rng.choice([5, 20]))
        filename = rng.choice(filenames)
        yield f"http://data.example.com/{city}/{date}/{filename.strip()}?a=1&b=2", date, filename


def _generate_pages(rng: Random) -> Iterator[tuple]:
    def render_row(url: str, date: datetime.date, filename: str) -> str:
        date_strings = [f"{date:%d %B, %Y}"] * 8 + [
            "N/A",
            "31 April, 2024",
            f"{date}",
            "5 MAY, 2024",
        ]
        link = rng.choice(
            [f"<A href='{html.escape(url)}'>{filename}</A>"] * 8 + [filename, ""]
        )
        return f"<tr><td><b>{rng.choice(date_strings)}</b></td><td></td><td>{link}</td></tr>"

    def render_table(city: str) -> str:
        rows = "\n".join(render_row(*link) for link in _generate_links(rng, city))
        classes = f"table table-hover table-striped {html.escape(city)}"
        return f'<table class="{classes}"><tbody><!-- {rows} -->{rows}</tbody></table>'

    for page_id in range(-30, 0):
        tables = "".join(
            map(render_table, rng.choices(CITIES + UNSTORABLE_CITIES, k=3))
        )
        page = rng.choice([tables] * 8 + [None, "", "<h1>502</h1>"])
        yield page_id, "http://data.example.com/", _random_arrival_time(
            rng, rng.choice(MONTHS)
        ), page


def _generate_catalogs(rng: Random) -> Iterator[tuple]:
    for city in CITIES + UNSTORABLE_CITIES:
        overrides = [{}] * 9 + [
            {"url": None},
            {"date": "2024-02-30"},
            {"city": "b", "size": [1]},
        ]
        entries = [
            {"url": url, "date": str(date), "city": city, "file": filename}
            | rng.choice(overrides)
            for url, date, filename in _generate_links(rng, city)
        ]
        yield city, json.dumps([*entries, {}], indent=rng.choice([None, 4]))
    entry = json.dumps({"url": "u", "date": "2024-01-05", "city": "c", "file": "f"})
    malformed_bodies = [
        None,
        "",
        "null",
        entry,
        f"[{entry}, {entry[:20]}",
        f"[{entry}",
        f"[{entry}] x",
    ]
    yield from (
        (f"broken-{index}", body) for index, body in enumerate(malformed_bodies)
    )


def _generate_manifest(rng: Random) -> Iterator[tuple]:
    notes = [
        'say "hi", \\',
        "a\nb",
        "a\r\nb",
        "end\r",
        " padded ",
        "N/A",
        "#1",
        "",
        None,
    ]
    for line_id in range(-150, 0):
        links = [f"http://h{line_id % 3}.example.com/2019-01/{m}/x" for m in MONTHS]
        yield (
            line_id,
            rng.choice([*links, "http://example.com/12345-678", "latest", "", None]),
            rng.choice([*CITIES, " alpha", "", None]),
            rng.choice(["listings", "calendar", "calendar", "Calendar ", None]),
            rng.choice(notes),
        )


def _generate_landed_files(rng: Random) -> Iterator[tuple]:
    for city, month in _sample_snapshots(rng):
        for kind in rng.sample(["listings", "calendar", "reviews", "Reviews"], 3):
            size_bytes = rng.choice([0, 1, 512, 2**40])
            yield f"{city}/{month:%Y-%m}-{kind}.csv.gz", size_bytes, _random_arrival_time(
                rng, month
            )
    for invalid_path in [
        "notes.txt",
        "alpha/2024-13-calendar.csv.gz",
        "alpha/0000-01-calendar.csv.gz",
    ]:
        yield invalid_path, 7, utc_datetime("1969-12-28 23:00")
