"""Hadoop FileSystem helpers that support any path the Spark session can read."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark import RDD
from pyspark.sql import SparkSession


class TempFolder:
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = ensure_folder(spark, f"{parent}/offermill-{uuid.uuid4().hex}")
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the temporary folder and its contents."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


class TempCheckpoint:
    """A temporary checkpoint, written to a dedicated folder by the next job on the RDD."""

    def __init__(self, spark: SparkSession, rdd: RDD):
        if rdd.isCheckpointed():
            raise ValueError("the RDD has a checkpoint already")
        rdd.checkpoint()
        self._spark, self._rdd = spark, rdd

    def remove(self) -> None:
        """Delete the checkpoint files. The RDD must not be read afterwards."""
        if checkpoint_path := self._rdd.getCheckpointFile():
            filesystem, hadoop_path = _resolve_hadoop_path(self._spark, checkpoint_path)
            filesystem.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return a file's size or a folder's recursive size, or 0 if the path does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.getContentSummary(hadoop_path).getLength()
        if filesystem.exists(hadoop_path)
        else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or folder within its file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"cannot move {path} to {destination}")


def files_in(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, size and modification time (ns) from a paginated listing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if (entry := entries.next()).isFile():
            yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime() * 10**6


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def copy(spark: SparkSession, path: str, destination: str) -> None:
    """Copy a file within or across file systems."""
    copy_args = *_resolve_hadoop_path(spark, path), *_resolve_hadoop_path(
        spark, destination
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
