"""Convert keyword dumps to Parquet chunks and load the chunks into the keyword table."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from shelfmark.operators.cleaning import union_slices
from shelfmark.plans.warehouse import Warehouse
from shelfmark.schemas import KEYWORDS_SCHEMA, KEYWORD_TABLE
from shelfmark.scratch import ScratchTable
from shelfmark.session import run_concurrently
from shelfmark.sources import files
from shelfmark.sources.archives import UnpackedLines, list_archives
from shelfmark.sources.dumps import (
    COPY_PREFIX,
    prefilter_suspect_lines,
    parse_dump_records,
    read_lines,
    rejected_lines,
)
from shelfmark.sources.stage import parse_staged, read_chunks
from shelfmark.sources.tables import Layout, Table
from shelfmark.sources.unpacking import ZIP_SUFFIX

CHUNK_ROWS = 10_000_000

CHUNK_TABLE = "keyword_chunks"
QUARANTINE_TABLE = "keyword_quarantine"
STAGE_QUARANTINE_TABLE = "stage_quarantine"
DUMP_CHUNK_TABLE = "dump_chunks"
DUMP_QUARANTINE_TABLE = "dump_quarantine"
DUMP_REPORT_TABLE = "dump_report"
DUMP_SOURCE_TABLE = "dump_sources"

_PROBLEMS_TO_LOG = 20

log = logging.getLogger(__name__)


def _build_dump_report(sources: DataFrame, **lines_by_kind: DataFrame) -> DataFrame:
    """Return each source file's status and counts, based on its ``copy``, ``records`` and ``rejected`` lines."""
    tagged = [
        df.select("file_name", lit(kind).alias("kind"))
        for kind, df in {"name": sources, **lines_by_kind}.items()
    ]
    counts = union_slices(tagged).groupBy("file_name")
    counts = counts.agg(
        *(
            count_if(col("kind") == kind).alias(kind)
            for kind in ("name", *lines_by_kind)
        )
    )
    status = (
        when(col("copy") == 0, "no_copy")
        .when(col("records") == 0, "no_records")
        .otherwise("ok")
    )
    return counts.filter(col("name") > 0).select(
        "file_name", status.alias("status"), "records", "rejected"
    )


def _check_source_conflicts(sources: DataFrame, source_table: Table) -> None:
    """Raise if converting ``sources`` would overwrite the chunks of a same-named dump from a different path."""
    if source_table.current():
        conflicts = (
            source_table.read()
            .join(sources, "file_name", "left_semi")
            .join(sources, "path", "left_anti")
        )
        if paths := [row.path for row in conflicts.take(_PROBLEMS_TO_LOG)]:
            raise ValueError(
                f"Dumps of the same names were converted before: {paths}. Rename or supersede them."
            )


def dump_to_parquet(
    spark: SparkSession,
    dump_paths: str | Sequence[str],
    output_folder: str,
    chunk_rows: int = CHUNK_ROWS,
    schema: StructType = KEYWORDS_SCHEMA,
    supersede: bool = False,
) -> DataFrame:
    """Convert plain dumps to typed, gzip-compressed Parquet chunks of at most ``chunk_rows`` rows, without a shuffle.

    Chunks are partitioned by dump file name, and reconverting a dump overwrites its partition. A dump whose name
    matches one already converted from another folder raises an error unless ``supersede`` is set. Rejected lines are
    quarantined, and a report flags files with no ``COPY`` line or no records. Returns all chunks as read from storage.
    """
    warehouse = Warehouse(spark, output_folder)
    layout = Layout.in_chunks(chunk_rows, partition_by="file_name")
    lines = read_lines(spark, dump_paths)
    paths = files.input_paths(lines)
    names = [path.rpartition("/")[2] for path in paths]
    sources = spark.createDataFrame(
        pa.table({"file_name": names, "path": paths}), "file_name string, path string"
    )
    if not supersede:
        _check_source_conflicts(sources, warehouse[DUMP_SOURCE_TABLE])

    def write(
        table_name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        return warehouse[table_name].replace_values("file_name", set(names), df, layout)

    def write_quarantine() -> tuple[ScratchTable, DataFrame]:
        candidates = ScratchTable(prefilter_suspect_lines(lines, schema))
        return candidates, write(
            DUMP_QUARANTINE_TABLE,
            rejected_lines(candidates.rows, schema),
            Layout("file_name"),
        )

    write(DUMP_SOURCE_TABLE, sources.coalesce(1))
    records = parse_dump_records(lines, schema, "file_name")
    chunks, (suspect_lines, rejected) = run_concurrently(
        spark, lambda: write(DUMP_CHUNK_TABLE, records, layout), write_quarantine
    )
    copy_lines = suspect_lines.rows.filter(col("line_text").startswith(COPY_PREFIX))
    report = write(
        DUMP_REPORT_TABLE,
        _build_dump_report(sources, copy=copy_lines, records=chunks, rejected=rejected),
    )
    suspect_lines.discard()
    for problem in report.filter(col("status") != "ok").take(_PROBLEMS_TO_LOG):
        log.warning(
            "%s: %s (the table %s lists all files)",
            problem.file_name,
            problem.status,
            DUMP_REPORT_TABLE,
        )
    return chunks


def build_keywords(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Extract the ``*.zip`` archives in a folder, convert them to chunks and rebuild the keyword table from the chunks.

    Rejected lines and unreadable archives are quarantined. Each step overwrites its table atomically, so an
    interrupted job can simply be rerun. Returns the keyword table.
    """
    warehouse = Warehouse(spark, output_folder)
    layout = Layout.in_chunks(chunk_rows)
    lines = UnpackedLines(spark, list_archives(spark, archive_folder, ZIP_SUFFIX))
    chunks, _ = run_concurrently(
        spark,
        lambda: warehouse[CHUNK_TABLE].replace(
            parse_dump_records(lines.rows, KEYWORDS_SCHEMA), layout
        ),
        lambda: warehouse[QUARANTINE_TABLE].replace(lines.rejects(KEYWORDS_SCHEMA)),
    )
    lines.discard()
    return warehouse[KEYWORD_TABLE].replace(chunks)


def load_stage(spark: SparkSession, chunk_folder: str, output_folder: str) -> DataFrame:
    """Overwrite the keyword table with the rows of staged ``*.parquet.gz`` chunks, and return it.

    Rows that are incomplete or fail type conversion are quarantined with their chunk's file name.
    """
    warehouse = Warehouse(spark, output_folder)
    parsed = parse_staged(
        read_chunks(spark, chunk_folder, KEYWORDS_SCHEMA), KEYWORDS_SCHEMA
    )
    keywords, _ = run_concurrently(
        spark,
        lambda: warehouse[KEYWORD_TABLE].replace(parsed.records()),
        lambda: warehouse[STAGE_QUARANTINE_TABLE].replace(parsed.rejects()),
    )
    return keywords
