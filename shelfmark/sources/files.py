"""File utilities backed by the Hadoop file system that Spark uses for a given path."""

import math
import re
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when

_FILES_TO_MEASURE = 32


class StorageUsage(NamedTuple):
    files: int
    bytes: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority so it resolves to the same location on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so Spark readers treat them literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Callers must only pass paths they generated and wrote in this run."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def get_storage_usage(spark: SparkSession, folder: str) -> StorageUsage:
    """Return the file count and total size of ``folder``, including subdirectories."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = filesystem.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match the glob ``pattern``."""
    filesystem, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        match.getPath().getName() for match in filesystem.globStatus(hadoop_path) or ()
    ]


def last_matching_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in ``folder`` that matches the glob ``pattern``, or None."""
    filesystem, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    matches = filesystem.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises FileExistsError if it already exists."""
    filesystem, target = resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(target) or not filesystem.rename(temp_path, target):
        raise FileExistsError(path)


def input_paths(rows: DataFrame) -> list[str]:
    """Return the URI-decoded input file paths of ``rows``."""
    return [unquote(uri) for uri in rows.inputFiles()]


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Estimate the input size of ``rows`` from an evenly spaced sample of its files. Returns None if it has none."""
    paths = input_paths(rows)
    if not paths:
        return None
    sampled = [
        resolve_hadoop_path(rows.sparkSession, path)
        for path in paths[:: math.ceil(len(paths) / _FILES_TO_MEASURE)]
    ]
    return (
        sum(filesystem.getFileStatus(path).getLen() for filesystem, path in sampled)
        * len(paths)
        // len(sampled)
    )


def source_file_name() -> Column:
    """Return a column with the URI-decoded name of each row's source file."""
    name = col("_metadata.file_name")
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)
