"""Queries that derive, write and maintain tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.operators import cleaning, ranking
from shelfmark.plans import derived_tables, exports
from shelfmark.plans.warehouse import Warehouse
from shelfmark.queries.sql_parts import (
    CLEAN,
    NOT_PLACEHOLDER,
    RECENT,
    RECORD_COLUMNS_SQL,
    is_missing_sql,
    lower,
)
from shelfmark.schemas import (
    METADATA_SCHEMA,
    METADATA_TABLE,
    RECENT_TABLE,
    RECORD_COLUMNS,
)
from shelfmark.sources import tables
from shelfmark.sources.collection import Collection

METADATA_PREVIEW_SQL = "SELECT * FROM pub_metadata ORDER BY ALL NULLS LAST LIMIT 10"


def metadata_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the merged table: the first ten rows in sort order."""
    return ranking.preview(
        Collection(spark, data_dir).metadata, 10, METADATA_SCHEMA.names
    )


CLUSTERED_METADATA_SQL = "SELECT * FROM pub_metadata"


def clustered_metadata(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the merged table clustered by document key for lookups, and return it."""
    table = Warehouse.at(spark, output_folder)[METADATA_TABLE]
    return tables.write_clustered(Collection(spark, data_dir).metadata, "dkey", table)


METADATA_KEY_LOOKUP_SQL = """
SELECT * FROM pub_metadata WHERE dkey IN (SELECT entry FROM watch_list WHERE entry_kind = 'dkey')
"""


def metadata_key_lookup(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the merged table clustered by document key, then look up the keys on the watch list."""
    collection = Collection(spark, data_dir)
    table = Warehouse.at(spark, output_folder)[METADATA_TABLE]
    tables.write_clustered(collection.metadata, "dkey", table)
    return table.lookup(collection.watched("dkey"))


CLEAN_METADATA_SQL = f"SELECT * FROM {CLEAN}"


def clean_metadata(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Rebuild the clean table used by the reports: the main columns plus the publication year."""
    return derived_tables.store_clean(
        Collection(spark, data_dir), Warehouse.at(spark, output_folder)
    )


DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM pub_metadata"


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bibliographic records across all years."""
    return cleaning.distinct_records(Collection(spark, data_dir).metadata)


RECENT_METADATA_SQL = f"SELECT * FROM {RECENT}"


def recent_metadata(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int = LAST_YEAR,
) -> DataFrame:
    """Rebuild the table of distinct records from ``as_of_year`` and the preceding twenty years."""
    warehouse = Warehouse.at(spark, output_folder)
    return derived_tables.store_recent(
        Collection(spark, data_dir), warehouse, as_of_year
    )


RECENT_METADATA_LOWERCASE_SQL = f"""
SELECT *, {lower("title")} AS title_lwr, {lower("author")} AS author_lwr, {lower("journal")} AS journal_lwr
FROM {RECENT}
"""


def recent_metadata_lowercase(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int = LAST_YEAR,
) -> DataFrame:
    """Write the recent table, then add lowercase title, author and journal columns to it."""
    warehouse = Warehouse.at(spark, output_folder)
    derived_tables.store_recent(Collection(spark, data_dir), warehouse, as_of_year)
    return derived_tables.add_lowercase_columns(warehouse)


RECENT_METADATA_ROLLOVER_SQL = f"""
SELECT DISTINCT {RECORD_COLUMNS_SQL}, year, CASE year WHEN 2003 THEN 'removed' WHEN 2024 THEN 'added' ELSE 'kept' END AS change
FROM {CLEAN} WHERE year BETWEEN 2003 AND 2024
"""


def recent_metadata_rollover(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int = LAST_YEAR,
) -> DataFrame:
    """Write the recent table, advance its window by one year and label each record as added, kept or removed."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)
    derived_tables.store_recent(collection, warehouse, as_of_year)
    return derived_tables.roll_recent_window(collection, warehouse, as_of_year + 1)


def _escaped_sql(column: str) -> str:
    expr = f"{column}::VARCHAR"
    for char_code, escape_char in zip((92, 9, 10, 13, 8, 12, 11), "\\tnrbfv"):
        expr = f"replace({expr}, chr({char_code}), '\\{escape_char}')"
    return f"coalesce({expr}, '\\N')"


RECENT_METADATA_EXPORT_SQL = f"""
SELECT concat_ws(chr(9), {", ".join(map(_escaped_sql, [*RECORD_COLUMNS, "year"]))}) AS line_text FROM {RECENT}
"""


def recent_metadata_export(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int = LAST_YEAR,
) -> DataFrame:
    """Export the recent records as dump files for a relational database, and return their data lines."""
    recent_df = (
        Collection(spark, data_dir).recent(as_of_year).select(*RECORD_COLUMNS, "year")
    )
    return exports.export_dumps(
        recent_df, RECENT_TABLE, Warehouse.at(spark, output_folder)
    )


EXPLODE_AUTHORS_SQL = """
SELECT dkey, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS position, unnest(pieces) AS author
FROM (SELECT dkey, string_split(author, ';') AS pieces FROM pub_metadata)
"""


def explode_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each author list into one row per author, with their position in the list."""
    return cleaning.explode_authors(Collection(spark, data_dir).metadata)


PUB_DATE_NORMALIZE_SQL = """
WITH parts AS (
    SELECT dkey, pub_date, trim(pub_date, ' ') AS written, left(written, 4) AS y,
        y || '-' || lpad(split_part(written, '-', 2), 2, '0') AS ym,
        ym || '-' || lpad(split_part(written, '-', 3), 2, '0') AS ymd
    FROM pub_metadata
), judged AS (
    SELECT *, CASE
        WHEN y IS NULL OR y = '0000' OR NOT regexp_full_match(y, '[0-9]{4}') THEN 'none'
        WHEN regexp_full_match(written, '....-[0-9]{1,2}-[0-9]{1,2}') AND try_cast(ymd AS DATE) IS NOT NULL THEN 'day'
        WHEN regexp_full_match(written, '....-(0?[1-9]|1[0-2])') THEN 'month'
        ELSE 'year' END AS date_precision
    FROM parts
)
SELECT dkey, pub_date,
    CASE date_precision WHEN 'day' THEN ymd WHEN 'month' THEN ym WHEN 'year' THEN y END AS iso_date, date_precision
FROM judged
"""


def pub_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize publication dates to ISO strings, preserving their year, month or day precision."""
    return cleaning.normalize_dates(Collection(spark, data_dir).metadata)


_MAIN_COLUMNS = ("title", "doi", "author", "journal", "pub_date")
_LATEST = (
    "first({0} ORDER BY insert_date DESC NULLS LAST, {0}) FILTER (WHERE {0} "
    + NOT_PLACEHOLDER
    + ") AS {0}"
)
_CONFLICT = (
    "CAST(count(DISTINCT m.{0}) FILTER (WHERE m.{0} "
    + NOT_PLACEHOLDER
    + ") > 1 AS INTEGER)"
)
METADATA_BEST_RECORD_SQL = f"""
SELECT dkey, {", ".join(map(_LATEST.format, _MAIN_COLUMNS))}, count(*) AS source_rows,
    {" + ".join(map(_CONFLICT.format, _MAIN_COLUMNS))} AS conflicts
FROM pub_metadata m WHERE dkey {NOT_PLACEHOLDER} GROUP BY dkey
"""


def metadata_best_record(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write one record per document, using the latest non-missing value of each main column."""
    return derived_tables.store_best_records(
        Collection(spark, data_dir).metadata, Warehouse.at(spark, output_folder)
    )


def mojibake_repair(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write a copy of the metadata with incorrectly decoded UTF-8 repaired, and return the repairs."""
    return derived_tables.store_repaired(
        Collection(spark, data_dir).metadata, Warehouse.at(spark, output_folder)
    )


KEYWORD_DEDUPLICATE_SQL = "SELECT *, count(*) AS copies FROM pub_keywords GROUP BY ALL"


def keyword_deduplicate(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the keyword table without exact duplicates, recording each row's occurrence count in ``copies``."""
    return derived_tables.store_deduplicated(
        Collection(spark, data_dir).keywords, Warehouse.at(spark, output_folder)
    )


KEYWORD_VALIDATION_SQL = f"""
SELECT *, length(dkey) IS DISTINCT FROM 32 AS bad_key, {is_missing_sql("keywords")} AS missing_phrase,
    keywords IS NOT NULL AND {lower("keywords")} IS DISTINCT FROM keywords_lc AS case_mismatch,
    NOT coalesce(keyword_tokens >= 0 AND keyword_score >= 0, false) AS missing_number
FROM pub_keywords WHERE bad_key OR missing_phrase OR case_mismatch OR missing_number
"""


def keyword_validation(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write valid and invalid keyword rows separately, and return the invalid rows with their failed checks."""
    return derived_tables.store_validated(
        Collection(spark, data_dir).keywords, Warehouse.at(spark, output_folder)
    )
