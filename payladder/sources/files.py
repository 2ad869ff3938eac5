"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import re
import uuid
from contextlib import suppress
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

_RENAMING = Lock()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    (first_fs, first_path), (second_fs, second_path) = _resolve_hadoop_path(
        spark, first
    ), _resolve_hadoop_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def list_data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map the URI of each data file under ``path`` to a ``<size>-<mtime>`` stamp, without opening any files."""
    stamp_expr = "concat_ws('-', length, unix_millis(modificationTime))"
    return dict(
        spark.read.load(path, "binaryFile")
        .selectExpr("_metadata.file_path", stamp_expr)
        .collect()
    )


def get_file_size(stamp: str) -> int:
    """Extract the file size in bytes from a stamp returned by ``list_data_files``."""
    return int(stamp.partition("-")[0])


def path_of(address: str) -> str:
    """Decode a file URI and escape its glob characters, so that Spark's readers match exactly that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(address))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create ``path`` with ``content`` if it does not exist. Return whether this call created it.

    This is safe across processes on HDFS and on local file systems with hard links. Elsewhere it is only thread-safe.
    """
    fs, target = _resolve_hadoop_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    write_bytes(spark, temp_path, content)
    _, source = _resolve_hadoop_path(spark, temp_path)
    created = _claim(fs, source, target)
    fs.delete(source, False)
    if not (created or fs.exists(target)):
        raise OSError(f"{path} could not be written")
    return created


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small piece of job state to a JSON metadata file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_metadata_file(spark: SparkSession, path: str) -> Any:
    """Read a JSON metadata file written by ``write_note``. Return ``None`` if it is missing or truncated."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except ValueError:
        return None


class StagingDirectory:
    """A new, uniquely named staging directory that only the run that created it can delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._target = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._target)

    def remove(self) -> None:
        self._system.delete(self._target, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._target)


def _claim(system: Any, source: Any, target: Any) -> bool:
    """Link or rename ``source`` to ``target`` unless it exists. Try a hard link locally, where a rename would overwrite."""
    if system.getUri().getScheme() == "file":
        with suppress(OSError):
            os.link(
                *(
                    system.makeQualified(path).toUri().getPath()
                    for path in (source, target)
                )
            )
            return True
    with _RENAMING:
        return not system.exists(target) and system.rename(source, target)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
