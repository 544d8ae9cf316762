"""Folder listings and marker files on any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``df`` is under ``folder``."""
    prefix = f"{qualify_path(df.sparkSession, folder)}/"
    # Spark returns percent-encoded URIs, which have two extra slashes when there is no host.
    paths = (unquote(uri).replace(":///", ":/", 1) for uri in df.inputFiles())
    return any(path.startswith(prefix) for path in paths)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file, as opposed to a folder or glob pattern."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted full paths of the folders under ``path`` that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{path}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the file and folder names directly in ``path``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def get_modification_times(spark: SparkSession, path: str) -> dict[str, float]:
    """Map each file in ``path`` to its modification time in seconds, using the storage clock."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def supports_non_ascii_names(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` supports non-ASCII names. Locally, this depends on the JVM locale."""
    encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
    return encoding == "UTF-8" or not qualify_path(spark, path).startswith("file:")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step is complete."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


class ManagedFolder:
    """A new, uniquely named folder, so that cleanup deletes only files the library created."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "basketlake"):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._made = _resolve(spark, self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._made, True)


class HeartbeatMarker:
    """A new, uniquely named empty file whose age indicates whether its owner is still running."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        self._file_system, self._made = _resolve(spark, f"{parent}/{self.name}")
        self.renew()

    def renew(self) -> None:
        """Rewrite the marker file to update its modification time."""
        self._file_system.create(self._made, True).close()

    def remove(self) -> None:
        """Delete the marker file."""
        self._file_system.delete(self._made, False)
