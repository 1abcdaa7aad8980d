"""File and directory operations on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a Hadoop glob pattern, in descending name order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    return any(glob_paths(spark, pattern))


def is_small_file(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Check whether an existing path is a file, not a directory, of at most `max_bytes`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.isFile() and status.getLen() <= max_bytes


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves to the same location on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create folder {path}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file. Not atomic: a concurrent reader may see it empty or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it is missing or currently unreadable."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError:
        return ""


def folder_pattern(spark: SparkSession, column: str, value: str | None) -> str:
    """Return a glob pattern that matches only the `column=value` partition directory, using Spark's escaping."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value).replace("}", "\\}")


def set_modification_time(spark: SparkSession, pattern: str, millis: int) -> None:
    """Set the modification time of the files that match a pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        fs.setTimes(status.getPath(), millis, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Cannot move {source} to {target}")
