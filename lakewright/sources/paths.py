"""Path utilities for any file system the Spark session is configured to use."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def get_hadoop_class(spark: SparkSession, name: str):
    """Return a Hadoop file system class. Using the fully qualified name takes one JVM call instead of one per segment."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for ``path``."""
    hadoop_path = get_hadoop_class(spark, "Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves the same way on every node."""
    return resolve_path(spark, path)[1].toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but percent-encoded."""
    return resolve_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, resolved = resolve_path(spark, path)
    return file_system.exists(resolved)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a path or glob pattern."""
    file_system, resolved = resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(resolved) or []
    ]


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory. Raises ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Refusing to write into an existing path: {path}")
    file_system, folder = resolve_path(spark, path)
    file_system.mkdirs(folder)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    file_system, source = resolve_path(spark, old)
    if exists(spark, new) or not file_system.rename(
        source, resolve_path(spark, new)[1]
    ):
        raise OSError(f"Cannot rename {old} to {new}")


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI, for use on executors. Maps Hadoop's S3 schemes to ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
