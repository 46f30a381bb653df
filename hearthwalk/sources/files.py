"""File system helpers built on the Hadoop FileSystem API, so any path Spark supports works."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote, urlparse

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path, for use in Python code on executors.

    Pass a path returned by ``qualify_path``.
    """
    if not urlparse(path).scheme:
        return FileSystem.from_uri(Path(path).absolute().as_uri())
    # Arrow requires percent-encoded URIs and uses the s3 scheme instead of Hadoop's s3a.
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified URI."""
    return qualify_path(spark, one) == qualify_path(spark, other)


def iter_names_descending(
    spark: SparkSession, folder: str, suffix: str = ""
) -> Iterator[str]:
    """Lazily yield the names in ``folder`` that end with ``suffix``, in descending order."""
    fs, pattern = resolve_hadoop_path(
        spark, f"{_escape_glob(folder)}/*{_escape_glob(suffix)}"
    )
    for file_status in reversed(fs.globStatus(pattern) or []):
        yield file_status.getPath().getName()


def touch(spark: SparkSession, path: str, again: bool = False) -> None:
    """Create an empty marker file, which cannot be partially written.

    If the file already exists, overwrite it when ``again`` is true and fail otherwise.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, again).close()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the modification time of ``path`` in epoch seconds, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0.0
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def _escape_glob(text: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)
