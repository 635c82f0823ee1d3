"""Load metadata dumps into the merged table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from shelfmark.plans.derived_tables import refresh_derived
from shelfmark.plans.warehouse import Warehouse
from shelfmark.schemas import (
    METADATA_SCHEMA,
    METADATA_TABLE,
    RECENT_TABLE,
    RECORD_COLUMNS,
)
from shelfmark.session import run_concurrently
from shelfmark.sources.archives import (
    Archive,
    UnpackedLines,
    archive_names,
    list_archives,
)
from shelfmark.sources.dumps import parse_dump_records, read_lines, rejected_lines
from shelfmark.sources.tables import write_clustered
from shelfmark.sources.unpacking import TAR_SUFFIX

QUARANTINE_TABLE = "metadata_quarantine"
LOADED_TABLE = "metadata_by_archive"
LOADED_QUARANTINE_TABLE = "metadata_by_archive_quarantine"
LEDGER_TABLE = "finished_archives"


def _store_merged(
    warehouse: Warehouse, lines: DataFrame, rejects: DataFrame
) -> DataFrame:
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: write_clustered(
            parse_dump_records(lines, METADATA_SCHEMA),
            "dkey",
            warehouse[METADATA_TABLE],
        ),
        lambda: warehouse[QUARANTINE_TABLE].replace(rejects),
    )
    return merged


def _store_derived(warehouse: Warehouse, as_of_year: int | None) -> DataFrame:
    refresh_derived(warehouse, as_of_year)
    return warehouse[RECENT_TABLE].read().select(*RECORD_COLUMNS, "year")


def merge_slices(
    spark: SparkSession, dump_paths: str | Sequence[str], output_folder: str
) -> DataFrame:
    """Overwrite the merged table with the records of plain dump slices, clustered by key, and return it.

    All slices are read in one scan. Rejected lines are quarantined with their file name.
    """
    warehouse = Warehouse(spark, output_folder)
    lines = read_lines(spark, dump_paths)
    return _store_merged(warehouse, lines, rejected_lines(lines, METADATA_SCHEMA))


def build_metadata(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    as_of_year: int | None = None,
) -> DataFrame:
    """Rebuild the merged, clean and recent tables from a folder of ``*.tar.gz`` archives; return the recent table.

    The merged table retains every record and is clustered for lookup by key. ``as_of_year`` sets the recent table's
    window and defaults to the current year. Rejected lines and unreadable archives are quarantined.
    """
    warehouse = Warehouse(spark, output_folder)
    lines = UnpackedLines(spark, list_archives(spark, archive_folder, TAR_SUFFIX))
    _store_merged(warehouse, lines.rows, lines.rejects(METADATA_SCHEMA))
    lines.discard()
    return _store_derived(warehouse, as_of_year)


def _load_batch(warehouse: Warehouse, archives: Sequence[Archive]) -> None:
    """Append a batch of archives, then commit it by recording the archives in the ledger.

    The batch ID is the ledger's version number. If a batch is interrupted before the commit, the next one reuses its
    ID and replaces any data it had appended.
    """
    spark = warehouse.spark
    ledger = warehouse[LEDGER_TABLE]
    ledger_version = ledger.current()
    batch_id = ledger_version.number if ledger_version else 0

    lines = UnpackedLines(spark, archives)
    run_concurrently(
        spark,
        lambda: warehouse[LOADED_TABLE].append(
            parse_dump_records(lines.rows, METADATA_SCHEMA, "file_name"), batch_id
        ),
        lambda: warehouse[LOADED_QUARANTINE_TABLE].append(
            lines.rejects(METADATA_SCHEMA), batch_id
        ),
    )
    status = when(col("file_name").isin(lines.broken), "unreadable").otherwise("loaded")
    ledger.append(
        archive_names(spark, archives)
        .select("file_name", status.alias("status"))
        .coalesce(1)
    )
    lines.discard()


def load_new_archives(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    archives_per_batch: int = 5000,
    max_batches: int | None = None,
) -> int:
    """Append unprocessed ``*.tar.gz`` archives to a single merged table, and return the number processed.

    Progress is checkpointed after every batch, so a rerun resumes after an interruption or reaching ``max_batches``.
    """
    warehouse = Warehouse(spark, output_folder)
    pending = list_archives(spark, archive_folder, TAR_SUFFIX)
    if warehouse[LEDGER_TABLE].current():
        unprocessed = archive_names(spark, pending).join(
            warehouse[LEDGER_TABLE].read(), "file_name", "left_anti"
        )
        pending_names = {row.file_name for row in unprocessed.collect()}
        pending = [archive for archive in pending if archive.name in pending_names]

    offsets = range(0, len(pending), archives_per_batch)[:max_batches]
    batches = [pending[offset : offset + archives_per_batch] for offset in offsets]
    if not batches and not warehouse[LEDGER_TABLE].current():
        batches = [[]]
    for archives in batches:
        _load_batch(warehouse, archives)
    return sum(map(len, batches))


def publish_loaded_metadata(
    spark: SparkSession, output_folder: str, as_of_year: int | None = None
) -> DataFrame:
    """Rebuild the merged, clean and recent tables from the archives loaded so far; return the recent table."""
    warehouse = Warehouse(spark, output_folder)
    write_clustered(
        warehouse[LOADED_TABLE].read().drop("file_name"),
        "dkey",
        warehouse[METADATA_TABLE],
    )
    return _store_derived(warehouse, as_of_year)


def archive_load_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return each processed archive's status and counts of stored ``records``, ``documents`` and ``rejected`` lines."""
    warehouse = Warehouse(spark, output_folder)
    loaded = warehouse[LOADED_TABLE].read().groupBy("file_name")
    loaded = loaded.agg(
        count("*").alias("records"), count_distinct("dkey").alias("documents")
    )
    rejected = (
        warehouse[LOADED_QUARANTINE_TABLE]
        .read()
        .groupBy("file_name")
        .agg(count("line_no").alias("rejected"))
    )
    processed = warehouse[LEDGER_TABLE].read()
    return (
        processed.join(loaded, "file_name", "left")
        .join(rejected, "file_name", "left")
        .fillna(0)
    )
