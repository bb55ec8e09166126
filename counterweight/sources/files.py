"""File utilities for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Fingerprint a file or folder by its path, size and modification time. Return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return f"{path}: {size_in_bytes(spark, path)} bytes at {fs.getFileStatus(hadoop_path).getModificationTime()}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check for the ``_SUCCESS`` marker, which shows that the last Spark write to the folder completed."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark a path as an output of this library and return it.

    Raises ``FileExistsError`` if the path exists without a marker file, so unrelated data is never overwritten.
    """
    _, hadoop_path = resolve_hadoop_path(spark, path)
    marker_path = join_path(
        hadoop_path.getParent().toString() or ".", f".{hadoop_path.getName()}.output"
    )
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not an earlier output; choose another output folder."
            )
        write_json(spark, marker_path, {"written_by": "counterweight"})
    return str(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    encoded = json.dumps(content, default=str).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(encoded)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file. Return None if it is missing or malformed, for example after an interrupted write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
