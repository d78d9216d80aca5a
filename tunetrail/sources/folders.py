"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, in descending order. They are fetched lazily from the JVM."""
    file_system, hadoop_path = locate(spark, pattern)
    sorted_statuses = file_system.globStatus(hadoop_path) or []
    return (
        sorted_statuses[index].getPath().toString()
        for index in reversed(range(len(sorted_statuses)))
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the path already exists."""
    file_system, hadoop_path = locate(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``. Fails if the target already exists."""
    file_system, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
