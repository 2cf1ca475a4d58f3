"""Path utilities for the cluster's shared file system."""

import re
import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from nightledger.session import is_local, parallelism

SHARED_MOUNT_SETTING = "spark.nightledger.sharedMount"

# Cache of (application ID, folder) pairs that passed the shared mount probe, to avoid repeating it.
_PROVEN_MOUNTS: set[tuple[str, str]] = set()


def join(root: str, *parts: str) -> str:
    """Append ``parts`` to a path or URI."""
    return "/".join([root.rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which would otherwise treat it as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def glob_with_hidden_folders(spark: SparkSession, root: str) -> str:
    """Build a glob matching ``root`` and its hidden subfolders, which Spark skips by default."""
    hidden = [name for name in child_names(spark, root) if name.startswith((".", "_"))]
    # Escape twice because brace expansion runs first and consumes one level of escaping.
    escaped = (re.sub(r"[\\,{}]", r"\\\g<0>", escape_glob(name)) for name in hidden)
    alternatives = "".join(f",/{name}" for name in escaped)
    return escape_glob(root) + (f"{{{alternatives}}}" if hidden else "")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI that resolves identically on every node."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toString()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder for intermediate data that is accessible to all executors.

    Uses the session's ``spark.checkpoint.dir``. Only local sessions may leave it unset, in which
    case a temporary folder is created. On a cluster, a local file system path is accepted only
    if it is mounted on every node. This is verified with a small probe write, unless
    ``spark.nightledger.sharedMount`` overrides the check.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="nightledger-")
    elif not is_local(spark) and qualified_uri(spark, folder).startswith("file:"):
        if not _is_shared_mount(spark, folder):
            raise RuntimeError(
                f"spark.checkpoint.dir is {folder}, which only one machine can see"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _is_shared_mount(spark: SparkSession, folder: str) -> bool:
    """Check that the driver sees every probe file (one per core) that tasks write to ``folder``."""
    if (override := spark.conf.get(SHARED_MOUNT_SETTING, None)) is not None:
        return override == "true"
    cache_key = spark.sparkContext.applicationId, folder
    if cache_key not in _PROVEN_MOUNTS:
        probe_path = new_run_folder(join(folder, "nightledger", "mount_trial"))
        num_tasks = parallelism(spark)
        spark.range(num_tasks, numPartitions=num_tasks).write.parquet(probe_path)
        if (
            sum(name.startswith("part-") for name in child_names(spark, probe_path))
            < num_tasks
        ):
            return False
        _PROVEN_MOUNTS.add(cache_key)
    return True


def new_run_folder(root: str) -> str:
    """Return a unique run folder path under ``root``. Folder names sort chronologically."""
    return join(root, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return new_run_folder(join(get_shared_folder(spark), "nightledger", purpose))
