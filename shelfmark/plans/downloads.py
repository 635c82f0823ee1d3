"""Extract a folder of downloaded archives."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.warehouse import Warehouse
from shelfmark.sources.archives import list_archives, unpack_archive_members

MEMBER_TABLE = "archive_members"
UNPACKED_FOLDER = "unpacked"


def unpack_archives(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> DataFrame:
    """Extract every archive in a folder to ``unpacked/``, then write and return a manifest of the archive members.

    Members extracted by a previous run are skipped. A corrupt archive is listed as unreadable and leaves no files.
    """
    members = unpack_archive_members(
        spark,
        list_archives(spark, archive_folder),
        f"{output_folder}/{UNPACKED_FOLDER}",
    )
    return Warehouse(spark, output_folder)[MEMBER_TABLE].replace(members)
