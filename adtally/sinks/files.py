"""File and folder operations on any Hadoop file system (HDFS, object store or local)."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_data_folders(
    spark: SparkSession, root: str, folder: str = "."
) -> Iterator[str]:
    """Yield relative paths of folders containing data files, skipping hidden paths as Spark does.

    Listing of a leaf folder stops at its first data file.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, f"{root}/{folder}")
    if not file_system.exists(hadoop_path):
        return
    entries = file_system.listStatusIterator(hadoop_path)
    has_data = False
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if entry.isDirectory():
            yield from list_data_folders(
                spark, root, f"{folder}/{name}".removeprefix("./")
            )
        elif not has_data:
            has_data = True
            yield folder
            if file_system.getContentSummary(hadoop_path).getDirectoryCount() == 1:
                return


def list_children(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map child names to modification times in milliseconds; empty if ``folder`` is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder; raise ``OSError`` if the path already exists or creation fails."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path} as a new folder")


class ManagedFolder:
    """A newly created folder owned by the library, which deletes nothing outside such folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        make_folder(spark, path)
        self._spark = spark
        self.path = qualify_path(spark, path)

    def remove(self, path: str) -> None:
        """Recursively delete this folder or a path inside it; else raise ``PermissionError``."""
        if not f"{qualify_path(self._spark, path)}/".startswith(f"{self.path}/"):
            raise PermissionError(f"{path} is not inside {self.path}")
        file_system, hadoop_path = _get_filesystem_and_path(self._spark, path)
        file_system.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    make_folder(spark, path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
