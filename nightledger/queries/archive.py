"""Read the tables in an archive folder and prepare them as job inputs."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.catalog import parse_catalog_entries
from nightledger.operators.scaling import repartition_if_small
from nightledger.session import apply_defaults
from nightledger.sinks.files import restore_files
from nightledger.sources.downloads import DownloadFolder
from nightledger.sources.snapshots import LoadedSnapshots
from nightledger.sources.tables import read_input_table
from nightledger.storage import join, new_scratch_folder

# Default cutoff for reports that split the archive into earlier and later periods.
CUTOFF = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)


@dataclass(frozen=True)
class Archive:
    """Reader for the input tables in ``folder``, each a ``{name}.parquet`` file or folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def path(self, name: str) -> str:
        return join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return read_input_table(self.spark, self.path(name), name)

    @property
    def listings(self) -> DataFrame:
        return self.table("listing_snapshots")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar_nights")

    @property
    def snapshots(self) -> LoadedSnapshots:
        return LoadedSnapshots(self.listings, self.calendar)

    @property
    def pages(self) -> DataFrame:
        """The crawled pages, evenly partitioned because parsing is more expensive than reading."""
        return repartition_if_small(self.table("index_pages"), "page_id")

    @property
    def catalog(self) -> DataFrame:
        """The parsed entries of the stored city catalogs."""
        return parse_catalog_entries(
            repartition_if_small(self.table("city_catalogs"), "city")
        )

    @property
    def manifest(self) -> DataFrame:
        return self.table("link_manifest")

    @property
    def landed(self) -> DataFrame:
        return self.table("landed_files")

    def restore_downloads(self) -> DownloadFolder:
        """Restore the archived raw files to a new download folder."""
        root = new_scratch_folder(self.spark, "downloads")
        restore_files(self.table("snapshot_files"), root)
        return DownloadFolder(self.spark, root)
