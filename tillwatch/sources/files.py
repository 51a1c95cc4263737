"""Helpers for metadata files and path listings on any Hadoop-compatible file system."""

import json
import time
from collections.abc import Sequence
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

_TICK_SEC = 0.02


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(
    spark: SparkSession, pattern: str, limit: int | None = None
) -> list[str]:
    """Return the sorted paths matching a glob pattern. `limit` selects an arbitrary subset before sorting."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in islice(fs.globStatus(hadoop_path) or [], limit)
    )


def write_metadata(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small JSON object, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode() + b"\n")
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object written by `write_metadata`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def try_read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Like `read_metadata`, but return None if the file is missing or partially written."""
    try:
        return read_metadata(spark, path) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def delete_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def can_be_dated(spark: SparkSession, path: str) -> bool:
    """Write a probe file and return whether its modification time can be set. Object stores do not support this."""
    write_metadata(spark, path, {})
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, 0, -1)
    return fs.getFileStatus(hadoop_path).getModificationTime() == 0


def set_sequential_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set the files' modification times one second apart, ending just before the current time."""
    for mtime_sec, path in enumerate(paths, int(time.time()) - len(paths)):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, 1000 * mtime_sec, -1)


def wait_for_mtime_change(spark: SparkSession, path: str) -> None:
    """Rewrite a probe file until its modification time changes, so that later files are newer than all earlier ones."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def touch_and_get_mtime() -> int:
        write_metadata(spark, path, {})
        return fs.getFileStatus(hadoop_path).getModificationTime()

    initial_mtime = touch_and_get_mtime()
    while touch_and_get_mtime() == initial_mtime:
        time.sleep(_TICK_SEC)
