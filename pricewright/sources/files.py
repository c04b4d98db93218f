"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import atexit
from collections.abc import Sequence
from contextlib import suppress

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden direct children, or [] if it is missing."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith("."))


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count a folder's children that match a glob pattern, without fetching their names."""
    return len(_list_matching(spark, folder, pattern))


def sizes(spark: SparkSession, folder: str, pattern: str, below: int) -> dict[str, int]:
    """Map file name to size in bytes for each matching file smaller than `below` bytes."""
    matches = (
        (status, status.getLen()) for status in _list_matching(spark, folder, pattern)
    )
    return {
        status.getPath().getName(): size for status, size in matches if size < below
    }


def address(spark: SparkSession, location: str) -> tuple[str, str, str]:
    """Return the URI scheme, authority and absolute path of a location."""
    fs, path = _resolve_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = _resolve_path(spark, location)
    fs.create(path, False).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve_path(spark, source)
    if not fs.rename(path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def move_into(
    spark: SparkSession, folder: str, names: Sequence[str], target: str
) -> None:
    """Move the named children of `folder` into `target`, creating it if needed."""
    if not names:
        return
    (fs, target_path), path_cls = _resolve_path(spark, target), _get_path_class(spark)
    fs.mkdirs(target_path)
    for name in names:
        if not fs.rename(path_cls(f"{folder}/{name}"), path_cls(f"{target}/{name}")):
            raise OSError(f"Could not move {folder}/{name} to {target}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder that this run created.

    Never pass a user-supplied path.
    """
    fs, path = _resolve_path(spark, folder)
    fs.delete(path, True)


def remove_own_folder_at_exit(spark: SparkSession, folder: str) -> None:
    """Like `remove_own_folder`, but at process exit, if the file system is still reachable."""
    fs, path = _resolve_path(spark, folder)

    @atexit.register
    def remove() -> None:
        with suppress(Py4JError, OSError):
            fs.delete(path, True)


def _list_matching(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return fs.listStatus(
        path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _get_path_class(spark)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
