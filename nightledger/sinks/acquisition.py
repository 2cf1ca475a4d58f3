"""Writers for catalogs, download plans and manifests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json

from nightledger.functions.paths import city_file_name
from nightledger.schemas import MANIFEST_HEADER
from nightledger.sinks.files import CSV_DIALECT, write_csv_files, write_files


def write_catalog(entries: DataFrame, root: str) -> None:
    """Write each city's entries, in order, as a JSON array in ``{city}.json``."""
    entry_json = concat(lit("\n  "), to_json(struct("url", "date", "city", "file")))
    path = city_file_name("city", ".json")
    chunks = entries.select(path.alias("path"), entry_json.alias("text"), "ordinal")
    write_files(
        chunks, root, order_by=["ordinal"], header="[", separator=",", footer="\n]\n"
    )


def restore_catalogs(catalogs: DataFrame, root: str) -> None:
    """Restore catalog files from an archive table of ``(city, body)`` rows."""
    chunks = catalogs.select(
        city_file_name("city", ".json").alias("path"), col("body").alias("text")
    )
    write_files(chunks.where(col("text").isNotNull()), root, footer="\n")


def write_city_csv_files(
    df: DataFrame, cities: DataFrame, root: str, order_by: str
) -> None:
    """Write ``{city}.csv`` for each of ``cities``; a city with no rows gets a header-only file."""
    columns = [name for name in df.columns if name != "city"]
    df = df.unionByName(cities.select("city").distinct(), allowMissingColumns=True)
    write_csv_files(df, root, city_file_name("city", ".csv"), columns, order_by)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a link manifest as CSV with a header. ``path`` must not exist yet."""
    renamed_df = manifest.withColumnsRenamed(
        {name.lower(): name for name in MANIFEST_HEADER}
    )
    renamed_df.write.options(header=True, **CSV_DIALECT).csv(path)
