"""Tests for the output of the catalog, plan and manifest jobs, using synthetic URLs and files."""

import csv
import json

import pytest

from nightledger.plans import acquisition as jobs
from nightledger.schemas import TABLE_SCHEMAS
from nightledger.sinks.acquisition import write_manifest
from nightledger.sources.acquisition import scan_catalog, scan_manifest
from tests.helpers import (
    SimulatedFailure,
    city_table_html,
    file_versions,
    make_df,
    index_row_html,
    utc_datetime,
    make_pages_df,
    read_quarantined_rows,
    collect_sorted_rows,
    fail_after,
    write_gzip_files,
)

INDEX_HTML = city_table_html(
    "são",
    index_row_html("20 March, 2020", "late", "calendar.csv.gz"),
    index_row_html("05 March, 2020", "early,1", "calendar.csv.gz"),
    index_row_html("4 January, 2020", "old", " listings.csv.gz"),
    index_row_html("soon", "undated", "reviews.csv.gz"),
)


def landed(spark, *paths, at="2020-02-01"):
    return make_df(
        spark,
        [(path, 0, utc_datetime(at)) for path in paths],
        TABLE_SCHEMAS["landed_files"],
    )


def read_csv(path):
    with path.open(newline="") as file:
        return list(csv.DictReader(file))


def test_publish_overwrites_catalog_with_single_json_array(spark, tmp_path):
    other_city_html = city_table_html("b", index_row_html("1 May, 2020", "u", "f"))
    jobs.publish_catalogs(
        make_pages_df(spark, [INDEX_HTML + other_city_html]), str(tmp_path)
    )
    assert [
        row["url"] for row in read_quarantined_rows(tmp_path, "incomplete_rows")
    ] == ["undated"]

    updated_html = city_table_html("são", index_row_html("1 June, 2020", "new", " é"))
    published_df = jobs.publish_catalogs(
        make_pages_df(spark, [updated_html]), str(tmp_path)
    )
    assert json.loads((tmp_path / "são.json").read_bytes().decode()) == [
        {"url": "new", "date": "2020-06-01", "city": "são", "file": " é"}
    ]
    assert collect_sorted_rows(published_df, "city", "url") == [
        ("b", "u"),
        ("são", "new"),
    ]
    assert collect_sorted_rows(scan_catalog(spark, str(tmp_path), "b"), "url") == [
        ("u",)
    ]
    assert scan_catalog(spark, str(tmp_path), "c").isEmpty()


def test_fetch_plan_includes_only_missing_files(spark, tmp_path):
    catalogs_dir = tmp_path / "catalogs"
    plans_dir = tmp_path / "plans"
    jobs.publish_catalogs(make_pages_df(spark, [INDEX_HTML]), str(catalogs_dir))
    (catalogs_dir / "cut.json").write_text('[{"url": "u", "da')
    (catalogs_dir / "odd.json").write_text('[{"url": "u"}]')
    entries_df = jobs.load_catalogs(spark, str(catalogs_dir), reports=str(plans_dir))
    assert read_quarantined_rows(plans_dir, "malformed_catalogs") == [{"city": "cut"}]

    january_path = "são/2020-01-listings.csv.gz"
    march_path = "são/2020-03-calendar.csv.gz"
    jobs.plan_fetches(entries_df, landed(spark, january_path), str(plans_dir))
    planned = [
        (r["url"], r["destination"], r["attempt"])
        for r in read_csv(plans_dir / "são.csv")
    ]
    assert planned == [("late", march_path, "1"), ("early,1", march_path, "2")]
    assert read_quarantined_rows(plans_dir, "unusable_entries") == [
        {"city": "odd", "ordinal": 1, "url": "u"}
    ]

    assert jobs.plan_fetches(
        entries_df, landed(spark, january_path, march_path), str(plans_dir), "são"
    ).isEmpty()
    assert read_csv(plans_dir / "são.csv") == []


def test_weekly_run_is_idempotent(spark, tmp_path):
    def run():
        output_dirs = str(tmp_path / "catalogs"), str(tmp_path / "orders")
        jobs.crawl_to_work_orders(
            make_pages_df(spark, [INDEX_HTML]), landed(spark), *output_dirs
        )
        return {file: file.read_bytes() for file in tmp_path.glob("*/são.*")}

    assert run() == run()
    orders = read_csv(tmp_path / "orders/são.csv")
    assert [(row["url"], row["candidates"]) for row in orders] == [
        ("old", "1"),
        ("late", "2"),
    ]


def test_reconciled_manifest_can_be_reconciled_again(spark, tmp_path):
    manifest_path = tmp_path / "links.csv"
    started_at = utc_datetime("2020-02-01")
    manifest_path.write_text(
        "\N{BOM}Link,Region,Data,my.note\n"
        'h/2020-01-04/x,a,listings,"say ""hi"",\nthen \\"\n'
        "h/2020-03-20/x,a,calendar, padded \n"
        "h/latest/x,a,calendar,\n"
    )
    existing_files_df = landed(
        spark, "a/2020-01-listings.csv.gz", at="2020-01-31 23:59"
    )
    first_df = jobs.reconcile_manifest_file(
        str(manifest_path), existing_files_df, started_at, str(tmp_path / "first")
    )
    assert collect_sorted_rows(first_df, "result") == [
        ("error",),
        ("error",),
        ("exists",),
    ]

    all_files_df = existing_files_df.union(landed(spark, "a/2020-03-calendar.csv.gz"))
    second_df = jobs.reconcile_manifest_file(
        str(tmp_path / "first"), all_files_df, started_at, str(tmp_path / "2")
    )
    assert second_df.columns == first_df.columns
    assert collect_sorted_rows(second_df, "result", "`my.note`") == [
        ("downloaded", " padded "),
        ("error", None),
        ("exists", 'say "hi",\nthen \\'),
    ]


def test_scan_manifest_rejects_missing_file_or_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="required"):
        scan_manifest(spark, "")
    with pytest.raises(FileNotFoundError):
        scan_manifest(spark, str(tmp_path / "links.csv"))
    (tmp_path / "links.csv").write_text("Link,Data\nx,y\n")
    with pytest.raises(ValueError, match="Region"):
        scan_manifest(spark, str(tmp_path / "links.csv"))


def test_archive_manifest_contains_delisted_links(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [INDEX_HTML, city_table_html("são", index_row_html("?", "late", "f"))]
    )
    output_dir = tmp_path / "manifest"
    jobs.build_archive_manifest(
        pages_df, landed(spark, "são/2020-01-listings.csv.gz"), str(output_dir)
    )
    rows = [
        row for part_file in output_dir.glob("*.csv") for row in read_csv(part_file)
    ]
    assert rows == [{"Link": "early,1", "Region": "são", "Data": "calendar"}]


def test_catalog_supports_city_exceeding_file_name_limit(spark, tmp_path):
    city = "é" * 300
    catalogs_dir = str(tmp_path / "catalogs")
    pages_df = make_pages_df(
        spark,
        [INDEX_HTML + city_table_html(city, index_row_html("1 May, 2020", "u", "f"))],
    )
    orders_df = jobs.crawl_to_work_orders(
        pages_df, landed(spark), catalogs_dir, str(tmp_path / "orders")
    )
    assert set(collect_sorted_rows(orders_df, "city")) == {("são",), (city,)}
    assert collect_sorted_rows(
        scan_catalog(spark, catalogs_dir, city), "city", "url"
    ) == [(city, "u")]


def test_manifest_round_trips_null_empty_and_nul_character_notes(spark, tmp_path):
    rows = [(n, "l", "r", "d", note) for n, note in enumerate([None, "", "\0"])]
    write_manifest(
        make_df(spark, rows, TABLE_SCHEMAS["link_manifest"]), str(tmp_path / "m")
    )
    assert collect_sorted_rows(scan_manifest(spark, str(tmp_path / "m")), "note") == [
        (None,),
        ("",),
        ("\0",),
    ]


def test_plan_from_folder_treats_empty_and_hidden_files_as_present(spark, tmp_path):
    entries_df = jobs.publish_catalogs(
        make_pages_df(spark, [INDEX_HTML]), str(tmp_path / "catalogs")
    )
    rows = [(1, "h/2020-03", "são", "calendar"), (2, "h/2020-03", "_b", "calendar")]
    manifest_df = make_df(spark, rows, TABLE_SCHEMAS["link_manifest"])
    raw_dir = tmp_path / "raw"
    assert (
        collect_sorted_rows(
            jobs.plan_from_folder(entries_df, manifest_df, str(raw_dir)), "action"
        )
        == [("fetch",)] * 3
    )
    for city, content in (("são", b""), ("_b", b"abc")):
        (raw_dir / city).mkdir(parents=True)
        (raw_dir / city / "2020-03-calendar.csv.gz").write_bytes(content)
    assert collect_sorted_rows(
        jobs.plan_from_folder(entries_df, manifest_df, str(raw_dir))
    ) == [
        ("_b/2020-03-calendar.csv.gz", "manifest", "skip", 3),
        ("são/2020-01-listings.csv.gz", "catalog", "fetch", None),
        ("são/2020-03-calendar.csv.gz", "both", "skip", 0),
    ]


def test_quarantine_moves_corrupt_files_intact_and_loses_no_data_on_failure(
    spark, tmp_path
):
    entries_df = jobs.publish_catalogs(
        make_pages_df(spark, [INDEX_HTML]), str(tmp_path / "catalogs")
    )
    raw_dir = tmp_path / "raw"
    quarantine_dir = tmp_path / "quarantine"
    valid_path = "são/2020-01-listings.csv.gz"
    truncated_path = "são/2020-03-calendar.csv.gz"
    write_gzip_files(raw_dir, {valid_path: "id\n1\n"})
    corrupt_files = {
        truncated_path: (raw_dir / valid_path).read_bytes()[:-4],
        ".empty": b"",
        "são/page": b"<h1>Gone</h1>",
    }
    for path, content in corrupt_files.items():
        (raw_dir / path).write_bytes(content)
    versions_before = file_versions(raw_dir, "*listings*")

    with pytest.raises(ValueError, match="outside"):
        jobs.quarantine_corrupt_downloads(
            entries_df, str(raw_dir), str(raw_dir / "quarantine")
        )
    with fail_after(jobs, "move_files"), pytest.raises(SimulatedFailure):
        jobs.quarantine_corrupt_downloads(entries_df, str(raw_dir), str(quarantine_dir))
    rerun_df = jobs.quarantine_corrupt_downloads(
        entries_df, str(raw_dir), str(quarantine_dir)
    )

    assert collect_sorted_rows(rerun_df) == [(valid_path, "ok", 5, None)]
    assert file_versions(raw_dir, "*listings*") == versions_before
    (run_dir,) = quarantine_dir.iterdir()
    assert {
        path: (run_dir / "files" / path).read_bytes() for path in corrupt_files
    } == corrupt_files
    assert collect_sorted_rows(
        spark.read.json(str(run_dir / "refetch")), "path", "status", "refetch_url"
    ) == [
        (".empty", "empty", None),
        (truncated_path, "damaged", "late"),
        ("são/page", "not_gzip", None),
    ]
