"""Reader for the download folder: gzipped CSV files named ``{city}/{YYYY}-{MM}-{kind}.csv.gz``.

Column count and order vary between files, but Spark's CSV reader applies one header to all of
them, and one corrupt file fails the whole scan. Tasks therefore validate each file and read its
header first. A single scan then reads only the selected files with a positional schema, and each
row's fields are resolved using the column positions of its source file.
"""

import datetime
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    expr,
    lit,
    nullif,
    posexplode,
    size,
    when,
)

from nightledger.functions.dates import parse_iso_date
from nightledger.functions.numbers import parse_whole_number
from nightledger.functions.text import missing_to_null
from nightledger.operators.inventory import filter_listings_and_calendar_files
from nightledger.operators.scaling import checkpoint_reliably, lookup_join
from nightledger.schemas import (
    TABLE_NAMES_BY_KIND,
    REQUIRED_FIELDS,
    SNAPSHOT_KEYS,
    TABLE_SCHEMAS,
    to_ddl,
    normalize_file_kind,
)
from nightledger.session import mute_warnings
from nightledger.sources.folders import (
    BINARY_FILE_SCHEMA,
    list_files_recursively,
    landed_files,
    read_files,
    flat_map_files,
)
from nightledger.taskio import Folder

# Columns derived from file metadata rather than file contents.
FILE_COLUMNS = [*SNAPSHOT_KEYS, "landed_at"]

# Setting lineSep to LF preserves quoted CRLFs and allows mixed line endings in one file. A CRLF
# ending then leaves a trailing CR: the comment option drops it on empty lines, and it is trimmed
# from a record's last field after parsing.
_CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "comment": "\r",
}

# This logger would warn once per file that the header does not match the positional schema.
_HEADER_CHECKER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"

# The parser allocates a new buffer for every file, with a default size of a million characters.
_BUFFER_CHARS = 2**15

# Limit on distinct column names across all headers; more would make the table too wide to plan.
_MAX_FIELDS = 5000


@dataclass(frozen=True)
class DownloadFolder:
    """The listings and calendar files under ``root``, as of first access."""

    spark: SparkSession
    root: str
    city: str | None = None
    snapshot: datetime.date | None = None
    wanted: DataFrame | None = None
    kind: str | None = None

    def select(
        self, city: str | None = None, snapshot: datetime.date | None = None
    ) -> Self:
        city = self.city if city is None else city
        return replace(self, city=city, snapshot=snapshot or self.snapshot)

    def only(self, snapshots: DataFrame) -> Self:
        if self.wanted is not None:
            snapshots = snapshots.join(self.wanted, SNAPSHOT_KEYS, "left_semi")
        return replace(self, wanted=snapshots)

    def of_kind(self, kind: str) -> Self:
        """Restrict the folder to one file kind, which skips validation of the other kind."""
        return (
            self
            if self.kind == normalize_file_kind(kind)
            else replace(self, kind=normalize_file_kind(kind))
        )

    def snapshots(self) -> DataFrame:
        return self._names.select(*SNAPSHOT_KEYS).distinct()

    def status(self, calendar_keys: DataFrame | None = None) -> DataFrame:
        def describe_problem(kind: str) -> Column:
            matches_kind = col("kind") == kind
            message = concat(
                lit(f"{kind} file "), F.max(when(matches_kind, col("problem")))
            )
            return when(bool_or(matches_kind), message).otherwise(f"no {kind}")

        problems = concat_ws("; ", *map(describe_problem, REQUIRED_FIELDS))
        return self.files.groupBy(*SNAPSHOT_KEYS).agg(
            nullif(problems, lit("")).alias("problem")
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The listing rows of the complete snapshots, checkpointed to avoid repeated parsing."""
        return checkpoint_reliably(self._paired("listings"))

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar rows of the complete snapshots."""
        return self._paired("calendar")

    @cached_property
    def files(self) -> DataFrame:
        """One row per file, with its ``columns``, ``missing_fields`` and any ``problem``."""
        required_by_kind = create_map(
            *(
                lit(item)
                for kind, fields in REQUIRED_FIELDS.items()
                for item in (kind, sorted(fields))
            )
        )
        problem = (
            when(col("status") == "damaged", "is damaged")
            .when(col("status") == "not_gzip", "is not gzipped")
            .when(size("columns") == 0, "has no header")
            .when(
                ~has_required_fields(),
                concat(lit("lacks "), array_join("missing_fields", ", ")),
            )
            .when(~col("has_records"), "has no records")
        )
        valid_file_count = count_if(col("problem").isNull()).over(
            Window.partitionBy(*SNAPSHOT_KEYS)
        )
        return checkpoint_reliably(
            self._with_headers(self._names)
            .withColumn(
                "missing_fields", array_except(required_by_kind[col("kind")], "columns")
            )
            .withColumn("problem", problem)
            .withColumn("paired", valid_file_count == len(REQUIRED_FIELDS))
        )

    def records(
        self,
        kind: str,
        fields: Sequence[str] | None = None,
        file_filter: Column | None = None,
    ) -> DataFrame:
        """Read records of one kind as the snapshot key, ``landed_at`` and the typed ``fields``.

        ``fields`` defaults to the union of all files' columns. Fields missing from a file are null.
        Conflicting names, such as ``city``, get a trailing underscore. ``file_filter`` is a
        predicate on :attr:`files`.
        """
        kind = normalize_file_kind(kind)
        selected_files = self.files.where((col("kind") == kind) & col("has_records"))
        if file_filter is not None:
            selected_files = selected_files.where(file_filter)
        if fields is None:
            fields = _collect_header_fields(selected_files)
        positions = array(*(array_position("columns", field) for field in fields))
        file_layouts = selected_files.withColumn("places", positions.cast("array<int>"))
        # Spark's reader cannot distinguish a trailing CR in a quoted field from a line-ending CR.
        standard_files, quoted_cr_files = (
            file_layouts.where(col("has_quoted_cr") == flag).select(
                "path", *FILE_COLUMNS, "places"
            )
            for flag in (False, True)
        )
        raw_df = self._scan(standard_files, len(fields))
        if not quoted_cr_files.isEmpty():
            raw_df = raw_df.union(self._parse(quoted_cr_files, len(fields)))
        schema = TABLE_SCHEMAS[TABLE_NAMES_BY_KIND[kind]]
        typed_cols = (
            _parse_field(f"text_{i}", schema.get(field))
            for i, field in enumerate(fields)
        )
        return raw_df.select(*FILE_COLUMNS, *typed_cols).toDF(
            *_disambiguate_names([*FILE_COLUMNS, *fields])
        )

    @cached_property
    def _names(self) -> DataFrame:
        if self.wanted is None or self.city is not None:
            files = filter_listings_and_calendar_files(
                landed_files(self.spark, self.root, self.city)
            )
        else:
            cities = self.wanted.selectExpr("city AS name").distinct()
            files = filter_listings_and_calendar_files(
                list_files_recursively(cities, self.root)
            )
        if self.snapshot is not None:
            files = files.where(col("snapshot") == self.snapshot)
        if self.kind is not None:
            files = files.where(col("kind") == self.kind)
        return (
            files
            if self.wanted is None
            else files.join(self.wanted, SNAPSHOT_KEYS, "left_semi")
        )

    def _paired(self, kind: str) -> DataFrame:
        return self.records(kind, list(REQUIRED_FIELDS[kind]), col("paired"))

    def _with_headers(self, files: DataFrame) -> DataFrame:
        def inspect_file(folder: Folder, file: dict) -> Iterator[dict]:
            gzip_check = folder.test_gzip(file["path"])
            head = (
                list(islice(folder.csv_records(file["path"]), 2))
                if gzip_check.status == "ok"
                else []
            )
            header_info = {
                "columns": head[0] if head else [],
                "has_records": len(head) > 1,
            }
            yield file | gzip_check._asdict() | header_info

        metadata_ddl = "status string, has_quoted_cr boolean, columns array<string>, has_records boolean"
        output_schema = f"{files.schema.toNullable().toDDL()}, {metadata_ddl}"
        return flat_map_files(files, self.root, inspect_file, output_schema)

    def _scan(self, file_layouts: DataFrame, num_fields: int) -> DataFrame:
        """Read the fields at each file's 1-based ``places`` as ``text_0``, ``text_1``, etc."""
        files = file_layouts.select("path", "places").toArrow()
        paths = files["path"].to_pylist()
        unique_layouts = set(map(tuple, files["places"].to_pylist()))
        max_position = max(
            (pos for layout in unique_layouts for pos in layout), default=0
        )
        schema = to_ddl(
            {f"cell_{pos}": "string" for pos in range(1, max(max_position, 1) + 1)}
        )
        mute_warnings(self.spark, _HEADER_CHECKER_LOGGER)
        reader = self.spark.read.format("csv").options(
            inputBufferSize=_BUFFER_CHARS, **_CSV_READ_OPTIONS
        )
        df = read_files(self.spark, reader, schema, self.root, paths).drop("path")
        # Rows identify their source file by URI. Decode it once per file rather than once per row.
        binary_reader = self.spark.read.format("binaryFile")
        uris = read_files(
            self.spark, binary_reader, BINARY_FILE_SCHEMA, self.root, paths
        ).select("uri", "path")
        # URIs are already unique; dropDuplicates tells the optimizer that the join cannot fan out.
        df = lookup_join(
            df,
            uris.join(file_layouts, "path").dropDuplicates(["uri"]),
            ["uri"],
            "inner",
        )
        cols = (
            _extract_field(i, {layout[i] for layout in unique_layouts} - {0})
            for i in range(num_fields)
        )
        return df.select(*FILE_COLUMNS, *cols)

    def _parse(self, file_layouts: DataFrame, num_fields: int) -> DataFrame:
        """Read the same columns as :meth:`_scan` using Python's slower CSV parser."""

        def parse_file(folder: Folder, file: dict) -> Iterator[dict]:
            for record in islice(folder.csv_records(file["path"]), 1, None):
                values = map(dict(enumerate(record, start=1)).get, file["places"])
                yield file | {f"text_{i}": value for i, value in enumerate(values)}

        metadata_ddl = file_layouts.select(*FILE_COLUMNS).schema.toNullable().toDDL()
        output_schema = ", ".join(
            [metadata_ddl, *(f"text_{i} string" for i in range(num_fields))]
        )
        return flat_map_files(file_layouts, self.root, parse_file, output_schema)


def has_required_fields() -> Column:
    """Check whether a file's header contains all required fields for its kind."""
    return size("missing_fields") == 0


def scan_snapshots(
    spark: SparkSession,
    root: str,
    kind: str,
    fields: Sequence[str] | None = None,
    city: str | None = None,
) -> DataFrame:
    """Read all ``listings`` or all ``calendar`` files, aligning columns by name."""
    folder = DownloadFolder(spark, root, city).of_kind(kind)
    return folder.records(kind, fields or None).drop("landed_at")


def _collect_header_fields(files: DataFrame) -> list[str]:
    """Collect the distinct header names, one per output column, ordered by earliest position."""
    header_fields = files.select(posexplode("columns").alias("place", "name"))
    sorted_df = (
        header_fields.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    if len(fields := sorted_df.take(_MAX_FIELDS + 1)) > _MAX_FIELDS:
        raise ValueError(
            f"the files have over {_MAX_FIELDS} different columns; name those to read"
        )
    return [field.name for field in fields]


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Append underscores until names are unique under Spark's case-insensitive resolution."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _extract_field(field_index: int, positions: set[int]) -> Column:
    """Extract a field from one of its candidate ``positions`` and trim any line-ending CR."""
    when_clauses = "".join(f"WHEN {pos} THEN cell_{pos} " for pos in sorted(positions))
    case_expr = f"CASE places[{field_index}] {when_clauses}WHEN 0 THEN string(NULL) END"
    return expr(rf"trim(TRAILING '\r' FROM {case_expr})").alias(f"text_{field_index}")


def _parse_field(cell: str, data_type: str | None) -> Column:
    if data_type in ("int", "bigint"):
        return parse_whole_number(cell, data_type)
    return parse_iso_date(cell) if data_type == "date" else missing_to_null(cell)
