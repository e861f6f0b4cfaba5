"""File and folder utilities for any Hadoop-compatible file system configured on the cluster."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Search a folder recursively and return the first non-empty, non-hidden file found, or None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        path = status.getPath()
        if path.getName().startswith((".", "_")):
            continue
        if status.isFile() and status.getLen():
            return path.toString()
        if status.isDirectory() and (
            data_file := find_first_data_file(spark, path.toString())
        ):
            return data_file
    return None


def list_numbered_folders(spark: SparkSession, folder: str, key: str) -> dict[int, str]:
    """Return the paths of the subfolders named ``key=NUMBER``, keyed by number."""
    paths_by_number = {}
    for name in list_names(spark, folder):
        prefix, _, number = name.partition("=")
        if prefix == key and number.removeprefix("-").isdecimal():
            paths_by_number[int(number)] = f"{folder}/{name}"
    return paths_by_number


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI for PyArrow to open on any executor. Raise OSError if PyArrow cannot access it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://")
    )
    try:
        arrow_fs, arrow_path = FileSystem.from_uri(uri)
        arrow_fs.get_file_info(arrow_path)
    except (pa.ArrowException, OSError) as error:
        raise OSError(
            f"tasks write whole files through PyArrow, which cannot reach {uri}"
        ) from error
    return uri


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute OS path if ``path`` is on a local or mounted file system, otherwise None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and register it for deletion on application exit. The path must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder immediately, but only if it was created by ``make_temporary_folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)
