"""Build and maintain the tables derived from the merged metadata and the keywords."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfmark.operators import cleaning, keyword_quality, text_quality
from shelfmark.operators.cleaning import RECENT_YEARS
from shelfmark.plans.warehouse import Warehouse
from shelfmark.schemas import CLEAN_TABLE, RECENT_TABLE, TEXT_COLUMNS
from shelfmark.session import run_concurrently
from shelfmark.sources.collection import (
    Collection,
    clean_table_lineage,
    recent_table_lineage,
)
from shelfmark.sources.tables import Layout

BEST_RECORD_TABLE = "metadata_best_records"
REPAIRED_TABLE = "metadata_repaired"
REPAIR_LOG_TABLE = "metadata_repairs"
DEDUPLICATED_TABLE = "keywords_deduplicated"
VALID_KEYWORD_TABLE = "keywords_sound"
FLAGGED_KEYWORD_TABLE = "keywords_flagged"


def store_clean(
    collection: Collection, warehouse: Warehouse, trim: bool = False
) -> DataFrame:
    """Overwrite the clean table and return it."""
    lineage = clean_table_lineage(collection.metadata_state, trim)
    return warehouse[CLEAN_TABLE].replace(
        cleaning.clean_metadata(collection.metadata, trim), source=lineage
    )


def store_recent(
    collection: Collection,
    warehouse: Warehouse,
    as_of_year: int | None = None,
    years: int = RECENT_YEARS,
    by_year: bool = True,
    lowercase: bool = False,
) -> DataFrame:
    """Overwrite the recent table and return it. ``as_of_year`` defaults to the current year.

    ``by_year`` partitions the table by year, so that a rollover doesn't rewrite the retained years.
    """
    lineage = recent_table_lineage(collection.metadata_state, as_of_year, years)
    recent = cleaning.recent_metadata(collection.metadata, as_of_year, years)
    recent, layout = (
        (recent.hint("rebalance", "year"), Layout("year"))
        if by_year
        else (recent, Layout())
    )
    return warehouse[RECENT_TABLE].replace(
        cleaning.lowercase_columns(recent) if lowercase else recent, layout, lineage
    )


def refresh_derived(warehouse: Warehouse, as_of_year: int | None = None) -> list[str]:
    """Rebuild the clean and recent tables if they are stale, and return the names of the rebuilt tables.

    Freshness is checked against the merged table and ``as_of_year``. Each table's lineage records the merged table
    state it was built from, so an interrupted run leaves it either up to date or detectably stale.
    """
    collection = Collection(warehouse.spark, warehouse.folder)
    rebuilds = {}
    if collection.stored_clean() is None:
        rebuilds[CLEAN_TABLE] = lambda: store_clean(collection, warehouse)
    if collection.stored_recent(as_of_year) is None:
        rebuilds[RECENT_TABLE] = lambda: store_recent(
            collection, warehouse, as_of_year, lowercase=True
        )
    run_concurrently(warehouse.spark, *rebuilds.values())
    return list(rebuilds)


def add_lowercase_columns(warehouse: Warehouse) -> DataFrame:
    """Add lowercase copies of the text columns to the stored recent table if they are missing, and return the table."""
    table = warehouse[RECENT_TABLE]
    recent = table.read()
    extended = cleaning.lowercase_columns(recent)
    return (
        recent
        if extended.columns == recent.columns
        else table.replace(extended, source=table.current().source)
    )


def roll_recent_window(
    collection: Collection,
    warehouse: Warehouse,
    as_of_year: int | None = None,
    years: int = RECENT_YEARS,
) -> DataFrame:
    """Roll the recent table's window to ``as_of_year``, reading only the missing years from the collection.

    A stale table remains stale, since the retained years aren't recomputed.
    Returns every record in the old or new table, with a ``change`` column: removed, kept or added.
    """
    table = warehouse[RECENT_TABLE]
    state = collection.metadata_state
    metadata = collection.metadata
    before = after = table.read()
    was_current = (table.current().source or {}).get("state") == state
    first_year, last_year = cleaning.recent_year_range(as_of_year, years)
    target_years = set(range(first_year, last_year + 1))
    stored_years = {row.year for row in before.select("year").distinct().collect()}
    expired = sorted(stored_years - target_years)
    missing = sorted(target_years - stored_years)

    year = col("year")
    if expired or missing:
        added = before.limit(0)
        if missing:
            added = cleaning.recent_metadata(
                metadata, missing[-1], missing[-1] - missing[0]
            ).filter(year.isin(missing))
            columns_to_lowercase = [
                name for name in TEXT_COLUMNS if f"{name}_lwr" in before.columns
            ]
            added = cleaning.lowercase_columns(added, columns_to_lowercase)
        lineage = recent_table_lineage(
            state if was_current else None, as_of_year, years
        )
        after = table.replace_values("year", expired, added, source=lineage)
    removed = before.filter(year.isin(expired)).withColumn("change", lit("removed"))
    return removed.union(
        after.withColumn("change", when(year.isin(missing), "added").otherwise("kept"))
    )


def store_best_records(metadata: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the best-record table with one consolidated record per document, and return it."""
    return warehouse[BEST_RECORD_TABLE].replace(cleaning.consolidate_records(metadata))


def store_repaired(metadata: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a copy of the metadata with mojibake repaired, along with a repair log, and return the log."""
    _, repairs = run_concurrently(
        warehouse.spark,
        lambda: warehouse[REPAIRED_TABLE].replace(
            text_quality.repair_mojibake(metadata)
        ),
        lambda: warehouse[REPAIR_LOG_TABLE].replace(
            text_quality.mojibake_repairs(metadata)
        ),
    )
    return repairs


def store_deduplicated(keywords: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the deduplicated keyword rows, with each row's occurrence count in ``copies``."""
    return warehouse[DEDUPLICATED_TABLE].replace(cleaning.count_duplicates(keywords))


def store_validated(keywords: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid and flagged keyword rows to separate tables, and return the flagged rows."""
    valid, flagged = keyword_quality.validate_keywords(keywords)
    _, quarantine = run_concurrently(
        warehouse.spark,
        lambda: warehouse[VALID_KEYWORD_TABLE].replace(valid),
        lambda: warehouse[FLAGGED_KEYWORD_TABLE].replace(flagged),
    )
    return quarantine
