"""File and directory utilities for any file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-|\.?_SUCCESS|_temporary|\.spark-staging|\w+="
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark resolves for it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from ``qualify_path`` to a ``pyarrow.fs`` file system and path, for use in a task."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        raise ValueError(
            f"{path} names no file system, so each machine would take it for its own disk"
        )
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def as_stream_source(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since a streaming file source requires a directory or a glob."""
    return path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{table_path}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a unique temporary directory whose path starts with ``prefix``, and delete it on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is not a completed table and contains anything but Spark output."""
    if not is_complete(spark, path):
        unexpected_entries = [
            name
            for name in list_folder(spark, path)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]
        if unexpected_entries:
            raise FileExistsError(
                f"{path} is not a table that could be replaced: it holds {unexpected_entries[0]}"
            )
