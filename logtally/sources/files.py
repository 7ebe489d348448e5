"""Helpers for small metadata files and directory listings, using the Hadoop FileSystem API."""

import json
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with slashes. ``os.path`` and ``pathlib`` would mangle URIs."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the ``pyarrow`` file system and path, for use in Python workers, which have no JVM."""
    return FileSystem.from_uri(
        quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )


def open_uri(uri: str) -> BinaryIO:
    """Open a file for reading in a Python worker, without decompressing it."""
    fs, path = resolve_arrow_path(uri)
    return fs.open_input_stream(path, compression=None, buffer_size=2**23)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as resolved by this session."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory exists and is non-empty, without listing it in full."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_by_size(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's file names, smallest first, excluding hidden files that Spark ignores."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = [
        (status.getLen(), status.getPath().getName())
        for status in fs.listStatus(hadoop_path)
    ]
    return [name for _, name in sorted(entries) if not name.startswith((".", "_"))]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its file system. Do nothing if ``target`` already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if not fs.exists(target_path) and not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write one record as a single line of JSON, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(record)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a record written by ``write_json``. Return None if the file is missing or incomplete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return json.loads(content) if content.endswith(b"\n") else None
