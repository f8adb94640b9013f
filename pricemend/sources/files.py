"""Helpers for small control files on Spark's configured Hadoop file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_url(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URL for use across machines and libraries."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if ``path`` is on HDFS or in an object store."""
    fs, hadoop_path = locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory at ``path`` if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_url_path(spark: SparkSession, path: str) -> str:
    """Return the URL-encoded directory path for ``path``, using its parent if it is a file."""
    fs, hadoop_path = locate(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    directory = (
        qualified_path
        if fs.getFileStatus(hadoop_path).isDirectory()
        else qualified_path.getParent()
    )
    return directory.toUri().getRawPath().rstrip("/") + "/"


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the modification time of ``path``."""
    fs, hadoop_path = locate(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"could not create {path}")
        )
