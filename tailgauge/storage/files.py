"""Small-file I/O and folder listings on any file system Spark is configured for."""

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Stored tables are long-lived, so they use a Parquet codec with a higher compression ratio than Spark's default.
CODEC = "zstd"


class DiskUsage(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    size: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of a path's file system, such as file or hdfs."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        name for name in _list_all_names(spark, folder) if not _is_hidden(name)
    )


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files and folders that Spark's readers skip as hidden."""
    if get_scheme(spark, folder) == "file":
        mount_path = absolute_path(spark, folder)
        return sorted(
            folder + path.removeprefix(mount_path)
            for path in _iter_hidden_mount_paths(mount_path)
        )
    names = _list_all_names(spark, folder)
    hidden_paths = [f"{folder}/{name}" for name in names if _is_hidden(name)]
    # A metadata lookup per file is slow in large folders, so stop once all subfolders have been found.
    remaining_folders = _count_folders(spark, folder) - 1
    for name in sorted(names, key=lambda name: "." in name):
        if remaining_folders <= 0:
            break
        remaining_folders -= (folder_count := _count_folders(spark, f"{folder}/{name}"))
        if folder_count and not _is_hidden(name):
            hidden_paths += list_hidden_paths(spark, f"{folder}/{name}")
    return sorted(hidden_paths)


def get_disk_usage(spark: SparkSession, folder: str) -> DiskUsage:
    """Return the number of files under a folder and their total size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def get_total_disk_usage(spark: SparkSession, folders: Iterable[str]) -> DiskUsage:
    """Return the combined disk usage of several folders."""
    usages = [get_disk_usage(spark, folder) for folder in folders]
    return DiskUsage(
        sum(usage.files for usage in usages), sum(usage.size for usage in usages)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Atomically create a small text file. Raises FileExistsError instead of overwriting an existing file."""
    file_system, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/_{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"another writer has already published {folder}/{name}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder that is deleted when the Spark application exits."""
    path = f"{parent.rstrip('/')}/tailgauge-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _list_all_names(spark: SparkSession, folder: str) -> list[str]:
    """List all entry names in a folder. Paths are concatenated in the JVM to avoid several Py4J calls per entry."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{joined_paths[1:-1]}".split(
        f",{paths[0].toString().rpartition('/')[0]}/"
    )[1:]


def _iter_hidden_mount_paths(folder: str) -> Iterator[str]:
    """Yield hidden paths on a local mount. Unlike Hadoop, `os.scandir` detects folders without a lookup per file."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if _is_hidden(entry.name):
                yield entry.path
            elif entry.is_dir():
                yield from _iter_hidden_mount_paths(entry.path)


def _count_folders(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getDirectoryCount()


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )
