"""Incrementally load a new delivery of dump lines into the stored tables, avoiding a full rebuild."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from shelfmark.functions.missing import is_present
from shelfmark.operators.deliveries import find_new_rows
from shelfmark.plans.warehouse import Warehouse
from shelfmark.schemas import (
    KEYWORDS_SCHEMA,
    KEYWORD_TABLE,
    METADATA_SCHEMA,
    METADATA_TABLE,
)
from shelfmark.scratch import ScratchTable
from shelfmark.session import run_concurrently
from shelfmark.sources import files
from shelfmark.sources.dumps import parse_dump_records, parse_lines, rejected_lines
from shelfmark.sources.tables import Layout, Table

REJECT_TABLE = "delivery_rejects"
METADATA_QUARANTINE_TABLE = "metadata_delivery_quarantine"
KEYWORD_QUARANTINE_TABLE = "keyword_delivery_quarantine"


def quarantine_rejects(
    metadata_lines: DataFrame, keyword_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return the rejected metadata and keyword lines, without loading the valid ones."""
    metadata = rejected_lines(metadata_lines, METADATA_SCHEMA).withColumn(
        "kind", lit("metadata")
    )
    keywords = rejected_lines(keyword_lines, KEYWORDS_SCHEMA).withColumn(
        "kind", lit("keywords")
    )
    columns = (
        "kind",
        "file_name",
        "line_no",
        "field_count",
        "reason",
        "column_name",
        "line_text",
    )
    return warehouse[REJECT_TABLE].replace(metadata.union(keywords).select(*columns))


def _write_quarantine(lines: DataFrame, rejects: DataFrame, table: Table) -> None:
    """Overwrite a delivery's partition of the quarantine table with its rejected lines.

    The delivery ID is derived from the input paths and size, so same-named dumps in different deliveries don't collide.
    """
    paths = sorted(files.input_paths(lines))
    delivery_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, repr((paths, files.estimate_input_bytes(lines))))
        if paths
        else uuid.uuid4()
    ).hex
    table.replace_values(
        "delivery",
        [delivery_id],
        rejects.withColumn("delivery", lit(delivery_id)),
        Layout("delivery"),
    )


def upsert_metadata(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert records by ``dkey``, replacing all existing rows of each delivered document, and return the merged table.

    Only the delivery is written, and the update is atomic for readers. Records without a key are
    quarantined along with the rejected lines.
    """
    parsed = parse_lines(lines, METADATA_SCHEMA)
    reason = coalesce("reason", when(~is_present("dkey"), "missing_key"))
    parsed = replace(parsed, rows=parsed.rows.withColumn("reason", reason))
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[METADATA_TABLE].upsert(parsed.records(), "dkey"),
        lambda: _write_quarantine(
            lines, parsed.rejects(), warehouse[METADATA_QUARANTINE_TABLE]
        ),
    )
    return merged


def append_keywords(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the distinct keyword rows that are not already in the table, and return them as read back from storage."""
    table = warehouse[KEYWORD_TABLE]
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: ScratchTable(parse_dump_records(lines, KEYWORDS_SCHEMA)),
        lambda: _write_quarantine(
            lines,
            rejected_lines(lines, KEYWORDS_SCHEMA),
            warehouse[KEYWORD_QUARANTINE_TABLE],
        ),
    )
    appended = table.append(find_new_rows(table.read(), staged.rows))
    staged.discard()
    return appended
