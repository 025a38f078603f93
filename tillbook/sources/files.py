"""Path utilities built on the Hadoop FileSystem API."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under the folder that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains any non-hidden files or subfolders."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/[!_.]*")
    return len(file_system.globStatus(path) or ()) > 0


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's path and size, including hidden files that Spark skips."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(path):
        child = status.getPath().toString()
        yield from (
            walk_files(spark, child)
            if status.isDirectory()
            else [(child, status.getLen())]
        )


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(path)


def _resolve_hadoop_path(spark: SparkSession, path_str: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path_str)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
