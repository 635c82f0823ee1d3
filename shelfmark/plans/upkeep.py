"""Compact and vacuum frequently updated tables to limit storage growth."""

import logging
from typing import NamedTuple

from shelfmark.sources import files
from shelfmark.sources.tables import FILE_BYTES, Table

log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """Storage usage before and after compaction. ``left`` lists unused paths retained because other runs wrote them."""

    before: files.StorageUsage
    after: files.StorageUsage
    left: list[str]


def compact_and_vacuum(table: Table, file_bytes: int = FILE_BYTES) -> CompactionResult:
    """Compact a table into files of about ``file_bytes``, then vacuum the superseded data and versions.

    Nothing is deleted until the compacted table is published, so an interrupted run leaves it readable. Only files
    written by this run are deleted; unused paths from other runs are returned for their owner to remove.
    The operation is idempotent.
    """
    before = files.get_storage_usage(table.spark, table.path)
    table.compact(file_bytes)
    skipped_paths = table.free()
    after = files.get_storage_usage(table.spark, table.path)
    log.info(
        "%s: %d files of %d bytes are now %d files of %d bytes.",
        table.path,
        *before,
        *after
    )
    return CompactionResult(before, after, skipped_paths)
