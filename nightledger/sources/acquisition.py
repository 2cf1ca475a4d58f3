"""Readers for catalog folders and link manifests."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, regexp_replace, when

from nightledger import storage
from nightledger.functions.paths import is_digest_name, name_to_city, city_file_name_str
from nightledger.operators.catalog import parse_catalog_entries
from nightledger.schemas import MANIFEST_HEADER, require_columns
from nightledger.sources.folders import read_folder


def read_catalog_files(
    spark: SparkSession, root: str, city: str | None = None
) -> DataFrame:
    """Read each ``{city}.json`` in a folder as a ``(city, body)`` row, optionally for one city."""
    reader = spark.read.format("text").option("wholetext", True)
    city_file = None if city is None else city_file_name_str(city, ".json")
    files = read_folder(spark, reader, "body string", root, city_file, "*.json")
    path_city = name_to_city(regexp_replace("path", r"\.json\z", ""))
    city_col = when(
        is_digest_name("path"), get_json_object("body", "$[0].city")
    ).otherwise(path_city)
    return files.where(~col("path").contains("/")).select(
        city_col.alias("city"), "body"
    )


def scan_catalog(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Read the stored catalog entries. A missing or malformed catalog yields no rows."""
    return parse_catalog_entries(read_catalog_files(spark, root, city))


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a link manifest with ``link``, ``region`` and ``data``; extra columns stay strings."""
    if not path:
        raise ValueError("the manifest's path is required")
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"there is no manifest at {path}")
    # With a random nullValue sentinel, only unquoted empty fields are null and "" stays a string.
    manifest = spark.read.options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        nullValue=uuid.uuid4().hex,
    ).csv(storage.escape_glob(path))
    require_columns(manifest, dict.fromkeys(MANIFEST_HEADER, "string"), "manifest")
    return manifest.withColumnsRenamed({name: name.lower() for name in MANIFEST_HEADER})
