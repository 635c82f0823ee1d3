"""Readers for downloaded ``.tar.gz`` and ``.zip`` archives.

Compressed streams are not splittable, so each tar archive or zip member is decompressed once, by a single task.
That task only extracts lines; Spark parses them downstream.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.scratch import ScratchTable
from shelfmark.sources import files, unpacking
from shelfmark.sources.dumps import parse_dump_records, rejected_lines
from shelfmark.sources.unpacking import (
    DAMAGE,
    format_archive_error,
    inspect_archive,
    filesystem_for,
    iter_member_lines,
    unpack,
)

cloudpickle.register_pickle_by_value(unpacking)

log = logging.getLogger(__name__)

DUMP_SUFFIX = ".sql"

_BYTES_PER_TASK = 32 << 20
_MAX_TASKS_PER_ARCHIVE = 64

_WORK_ITEM_TYPE = pa.struct(
    {
        "file_name": pa.string(),
        "uri": pa.string(),
        "share": pa.int32(),
        "shares": pa.int32(),
    }
)
_LINES_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "member_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "error": pa.string(),
    }
)
_MEMBERS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "member_name": pa.string(),
        "readable": pa.bool_(),
        "size_bytes": pa.int64(),
        "line_feeds": pa.int64(),
        "md5": pa.string(),
        "written": pa.bool_(),
        "error": pa.string(),
    }
)


class Archive(NamedTuple):
    name: str
    uri: str
    size: int


def list_archives(spark: SparkSession, folder: str, suffix: str = "") -> list[Archive]:
    """Recursively list files ending in ``suffix``, including empty and hidden ones, named by their relative paths."""
    folder = files.qualify_path(spark, folder)
    filesystem, path = filesystem_for(folder)
    file_infos = filesystem.get_file_info(pyarrow.fs.FileSelector(path, recursive=True))
    return sorted(
        Archive(
            name := info.path.removeprefix(path).lstrip("/"),
            f"{folder}/{name}",
            info.size,
        )
        for info in file_infos
        if info.is_file
        and info.base_name.endswith(suffix)
        and not unpacking.is_temp_file(info.base_name)
    )


def archive_names(spark: SparkSession, archives: Sequence[Archive]) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {"file_name": pa.array([archive.name for archive in archives], pa.string())}
        )
    )


def _num_splits(archive: Archive) -> int:
    is_splittable = archive.name.endswith(unpacking.ZIP_SUFFIX)
    return (
        min(1 + archive.size // _BYTES_PER_TASK, _MAX_TASKS_PER_ARCHIVE)
        if is_splittable
        else 1
    )


def _distribute_splits(
    spark: SparkSession,
    archives: Sequence[Archive],
    count_splits: Callable[[Archive], int],
) -> DataFrame:
    """Return one (file_name, uri, share, shares) row per split, assigned to tasks round-robin, largest archive first."""
    by_size = sorted(archives, key=lambda archive: -archive.size)
    splits = [
        (archive.name, archive.uri, i, count_splits(archive))
        for archive in by_size
        for i in range(count_splits(archive))
    ]
    target_tasks = max(
        sum(archive.size for archive in archives) // _BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    num_tasks = max(1, min(len(splits), target_tasks))
    table = pa.Table.from_struct_array(pa.array(splits, _WORK_ITEM_TYPE))
    table = table.append_column(
        "task", pa.array(np.arange(len(splits), dtype=np.int32) % num_tasks)
    )
    return spark.createDataFrame(table).repartitionById(num_tasks, "task")


def _read_lines_and_errors(
    spark: SparkSession, archives: Sequence[Archive]
) -> DataFrame:
    schema, suffix = _LINES_SCHEMA, DUMP_SUFFIX

    def read_split(
        file_name: str, uri: str, share: int, shares: int
    ) -> Iterator[pa.RecordBatch]:
        try:
            for member, first_line_no, lines in iter_member_lines(
                uri, suffix, share, shares
            ):
                count = len(lines)
                source_cols = [
                    pa.repeat(file_name, count),
                    pa.repeat(member, count),
                    np.arange(first_line_no, first_line_no + count),
                ]
                yield pa.record_batch(
                    [*source_cols, lines, pa.nulls(count, pa.string())], schema
                )
        except DAMAGE as error:
            yield pa.RecordBatch.from_pylist(
                [{"file_name": file_name, "error": format_archive_error(error)}], schema
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.drop_columns("task").to_pylist():
                yield from read_split(**split)

    return _distribute_splits(spark, archives, _num_splits).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


class UnpackedLines:
    """Extracted archive lines, materialized in a scratch table so that parsing can use the whole cluster.

    ``rows`` holds the numbered lines of every ``*.sql`` member of the readable archives, with the archive's name as
    ``file_name``. ``broken`` lists the unreadable archives. All of their lines are excluded, even those read before
    the error occurred.
    """

    def __init__(self, spark: SparkSession, archives: Sequence[Archive]):
        failed_archives = collect_set(when(isnotnull("error"), col("file_name")))
        self._stored = ScratchTable(
            _read_lines_and_errors(spark, archives), broken=failed_archives
        )
        self.broken: list[str] = sorted(self._stored.metrics["broken"])
        self.rows = self._stored.rows.where(~col("file_name").isin(self.broken))
        if not archives:
            log.warning("There are no archives to load.")
        elif self.broken:
            log.warning(
                "%d of %d archives can't be unpacked.", len(self.broken), len(archives)
            )

    def rejects(self, schema: StructType) -> DataFrame:
        """Return the rejected lines, plus one row with an ``error`` for each unreadable archive."""
        errors_df = (
            self._stored.rows.where(isnotnull("error"))
            .groupBy("file_name")
            .agg(F.min("error").alias("error"))
        )
        unreadable_df = errors_df.withColumn("reason", lit("unreadable_archive"))
        return rejected_lines(self.rows, schema).unionByName(
            unreadable_df, allowMissingColumns=True
        )

    def discard(self) -> None:
        self._stored.discard()


def read_archived_dump(
    spark: SparkSession, folder: str, schema: StructType, suffix: str = ""
) -> DataFrame:
    """Read the dump records from all readable archives in ``folder`` whose names end in ``suffix``."""
    return parse_dump_records(
        UnpackedLines(spark, list_archives(spark, folder, suffix)).rows, schema
    )


def unpack_archive_members(
    spark: SparkSession, archives: Sequence[Archive], target_folder: str
) -> DataFrame:
    """Return one row per regular file with its size, line feed count and MD5, or one error row per unreadable archive.

    Evaluating the result extracts each archive into a folder of the same name under ``target_folder``. Members that
    are already extracted are skipped and have ``written`` set to false.
    """
    schema = _MEMBERS_SCHEMA
    target_uri = files.qualify_path(spark, target_folder)

    def extract_archive(name: str, uri: str) -> list[dict]:
        members, error = inspect_archive(uri)
        if error:
            return [{"file_name": name, "readable": False, "error": error}]
        return [
            {
                "file_name": name,
                "member_name": member.name,
                "readable": True,
                "written": written,
                **member._asdict(),
            }
            for member, written in zip(
                members, unpack(uri, members, f"{target_uri}/{name}")
            )
        ]

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    extract_archive(archive["file_name"], archive["uri"]), schema
                )

    return _distribute_splits(spark, archives, lambda _: 1).mapInArrow(
        extract_partition, from_arrow_schema(schema)
    )
