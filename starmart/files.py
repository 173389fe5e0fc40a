"""File utilities for any Hadoop-compatible file system (local, HDFS or object storage)."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so equivalent paths compare equal."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.isFile(path)


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a directory, skipping the hidden ones that Spark's readers ignore."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. If the target folder exists already, it gains the source's entries."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if fs.isDirectory(target_path):
        for name in list(list_visible_names(spark, source)):
            move(spark, f"{source}/{name}", f"{target}/{name}")
    elif not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, path = resolve_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    fs, path = resolve_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file by writing a hidden temporary file and renaming it."""
    parent_dir, _, name = location.rpartition("/")
    write_bytes(spark, f"{parent_dir}/_{name}", content)
    move(spark, f"{parent_dir}/_{name}", location)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file or directory tree, including hidden files."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()
