"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, for libraries that open files directly."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`, which may be a glob."""
    file_system, hadoop_path = _resolve(spark, path)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as one string to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def make_folder(spark: SparkSession, folder: str, temporary: bool = False) -> None:
    """Create a new folder. If `temporary`, it is deleted when the application exits."""
    file_system, hadoop_path = _resolve(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    if temporary:
        file_system.deleteOnExit(hadoop_path)


def remove_temporary(spark: SparkSession, folder: str) -> None:
    """Immediately delete a temporary folder created by this application. Ignore other paths."""
    file_system, hadoop_path = _resolve(spark, folder)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to `target`, which must not already exist."""
    file_system, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))
