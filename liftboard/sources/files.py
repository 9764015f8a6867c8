"""File system helpers that use Spark's Hadoop client, so they work with any supported URI scheme."""

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    size: int
    modified: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that the catalog and the writers resolve the same location."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's entries, sorted by name. Return one entry for a file and an empty list for a missing path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        FileEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in file_system.listStatus(hadoop_path)
    )
