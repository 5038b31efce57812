"""Folder utilities for any Hadoop-compatible file system available to the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Always write the success marker that `list_completed_folders` looks for, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_SUCCESS_MARKER = "_SUCCESS"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (left_fs, left_path), (right_fs, right_path) = _locate(spark, one), _locate(
        spark, other
    )
    return left_fs.makeQualified(left_path).equals(right_fs.makeQualified(right_path))


def create(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_folders_containing(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the names of subfolders that contain a file or folder called `name`."""
    fs, pattern = _locate(spark, f"{folder}/*/{name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def list_completed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of subfolders that have a success marker."""
    return list_folders_containing(spark, folder, _SUCCESS_MARKER)


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    touch_file(spark, f"{folder}/{_SUCCESS_MARKER}")


class ScratchFolder:
    """A randomly named temporary folder that is private to this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "auctionlake"):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def publish_as(self, path: str) -> None:
        """Rename the folder to its final path, which must not already exist."""
        fs, hadoop_path = _locate(self._spark, self.path)
        if exists(self._spark, path) or not fs.rename(
            hadoop_path, _locate(self._spark, path)[1]
        ):
            raise FileExistsError(
                f"Could not publish {path}. Is another job writing there?"
            )

    def remove(self) -> None:
        # Delete the success marker first, so a partially deleted folder is never mistaken for a completed one.
        for path in (f"{self.path}/{_SUCCESS_MARKER}", self.path):
            fs, hadoop_path = _locate(self._spark, path)
            fs.delete(hadoop_path, True)
