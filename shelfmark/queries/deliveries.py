"""Queries for validating and loading incremental deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.operators.cleaning import union_slices
from shelfmark.operators.deliveries import delivery_diff
from shelfmark.plans import deliveries, reports
from shelfmark.plans.warehouse import Warehouse
from shelfmark.queries.sql_parts import (
    NOT_PLACEHOLDER,
    RECORD_COLUMNS_SQL,
    YEAR,
    count_where,
    validated_lines,
    lower,
    select_valid_records,
    watched,
)
from shelfmark.schemas import (
    KEYWORDS_SCHEMA,
    KEYWORD_TABLE,
    METADATA_SCHEMA,
    METADATA_TABLE,
)
from shelfmark.sources.collection import Collection
from shelfmark.sources.dumps import audit_dump_files, parse_dump_records
from shelfmark.sources.tables import write_clustered

DUMP_FILE_AUDIT_SQL = r"""
WITH lines AS (
    SELECT 'metadata' AS kind, * FROM meta_dump_lines UNION ALL SELECT 'keywords', * FROM keyword_dump_lines
), started AS (
    SELECT *, min(line_no) FILTER (WHERE starts_with(line_text, 'COPY'))
        OVER (PARTITION BY kind, file_name) AS copy_line
    FROM lines
), ended AS (
    SELECT *, min(line_no) FILTER (WHERE line_text = '\.' AND line_no > copy_line)
        OVER (PARTITION BY kind, file_name) AS end_line
    FROM started
)
SELECT kind, file_name, count(*) AS line_count, copy_line, end_line,
    count(*) FILTER (WHERE line_no > copy_line AND coalesce(line_no < end_line, true)) AS data_lines,
    CASE WHEN copy_line IS NULL THEN 'no_copy' WHEN end_line IS NULL THEN 'cut_off'
        WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status
FROM ended GROUP BY kind, file_name, copy_line, end_line
"""


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before loading that each dump file has a COPY header, data rows and an end-of-data marker."""
    collection = Collection(spark, data_dir)
    metadata_audit = audit_dump_files(collection.metadata_delivery).select(
        lit("metadata").alias("kind"), "*"
    )
    return metadata_audit.union(
        audit_dump_files(collection.keyword_delivery).select(lit("keywords"), "*")
    )


_REJECT = "file_name, line_no, field_count, reason, column_name, line_text"
DUMP_REJECTS_SQL = f"""
SELECT 'metadata' AS kind, {_REJECT} FROM {validated_lines("meta_dump_lines", METADATA_SCHEMA)} WHERE reason IS NOT NULL
UNION ALL
SELECT 'keywords', {_REJECT} FROM {validated_lines("keyword_dump_lines", KEYWORDS_SCHEMA)} WHERE reason IS NOT NULL
"""


def dump_rejects(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Quarantine invalid dump lines with their file name, line number and rejection reason."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)
    return deliveries.quarantine_rejects(
        collection.metadata_delivery, collection.keyword_delivery, warehouse
    )


METADATA_WITH_DELIVERY_SQL = f"SELECT * FROM pub_metadata UNION ALL {select_valid_records('meta_dump_lines', METADATA_SCHEMA)}"


def metadata_with_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the merged metadata table with the delivered slices without deduplicating."""
    collection = Collection(spark, data_dir)
    return union_slices(
        [
            collection.metadata,
            parse_dump_records(collection.metadata_delivery, METADATA_SCHEMA),
        ]
    )


_DELIVERED = f"delivered AS (SELECT * FROM ({select_valid_records('meta_dump_lines', METADATA_SCHEMA)}) WHERE dkey {NOT_PLACEHOLDER})"
METADATA_DELIVERY_DIFF_SQL = f"""
WITH {_DELIVERED},
gained AS (SELECT * FROM delivered EXCEPT SELECT * FROM pub_metadata),
lost AS (SELECT * FROM pub_metadata EXCEPT SELECT * FROM delivered),
counts AS (
    SELECT dkey, (SELECT count(*) FROM pub_metadata WHERE dkey = d.dkey) AS held_rows, count(*) AS delivered_rows,
        (SELECT count(*) FROM gained WHERE dkey = d.dkey) AS added,
        (SELECT count(*) FROM lost WHERE dkey = d.dkey) AS dropped
    FROM delivered d GROUP BY dkey
)
SELECT dkey, CASE WHEN held_rows = 0 THEN 'new' WHEN added + dropped = 0 THEN 'unchanged' ELSE 'changed' END AS status,
    held_rows, delivered_rows, added, dropped
FROM counts
"""


def metadata_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document in the metadata delivery as new, changed or unchanged."""
    collection = Collection(spark, data_dir)
    return delivery_diff(
        collection.metadata,
        parse_dump_records(collection.metadata_delivery, METADATA_SCHEMA),
    )


METADATA_DELIVERY_UPSERT_SQL = f"""
WITH {_DELIVERED}
SELECT * FROM pub_metadata ANTI JOIN delivered USING (dkey) UNION ALL SELECT * FROM delivered
"""


def metadata_delivery_upsert(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert the metadata delivery by document key, seeding the target table from the collection if needed."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)
    if warehouse[METADATA_TABLE].current() is None:
        write_clustered(collection.metadata, "dkey", warehouse[METADATA_TABLE])
    return deliveries.upsert_metadata(collection.metadata_delivery, warehouse)


METADATA_REFRESH_REPORT_SQL = f"""
WITH dated AS (
    SELECT *, {YEAR} AS year FROM (
        SELECT 'before' AS stage, * FROM pub_metadata UNION ALL SELECT 'after', * FROM ({METADATA_DELIVERY_UPSERT_SQL})
    )
), records AS (
    SELECT stage, year, {RECORD_COLUMNS_SQL}, count(title) AS titled, year BETWEEN 2003 AND 2023 AS is_recent
    FROM dated GROUP BY ALL
), searched AS (
    SELECT *, EXISTS (
        SELECT 1 FROM {watched("term")}
        WHERE {" OR ".join(f"contains({lower(name)}, {lower('entry')})" for name in ("title", "author", "journal"))}
    ) AS matches FROM records
)
SELECT stage, year, CAST(sum(titled) AS BIGINT) AS publications, {count_where("is_recent")} AS recent_records,
    {count_where("is_recent AND matches")} AS matching_records
FROM searched GROUP BY stage, year
"""


def metadata_refresh_report(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int = LAST_YEAR,
) -> DataFrame:
    """Report yearly metrics from the stored clean and recent tables before and after the metadata upsert."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)

    def build_report(stage: str) -> DataFrame:
        yearly_metrics = reports.yearly_report(
            warehouse, collection.watched("term"), as_of_year
        )
        return yearly_metrics.select(lit(stage).alias("stage"), "*")

    if warehouse[METADATA_TABLE].current() is None:
        write_clustered(collection.metadata, "dkey", warehouse[METADATA_TABLE])
    before_report = build_report("before")
    deliveries.upsert_metadata(collection.metadata_delivery, warehouse)
    return before_report.union(build_report("after"))


KEYWORD_DELIVERY_APPEND_SQL = f"{select_valid_records('keyword_dump_lines', KEYWORDS_SCHEMA)} EXCEPT SELECT * FROM pub_keywords"


def keyword_delivery_append(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Append and return the delivery's new keyword rows, seeding the target table from the collection if needed."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)
    if warehouse[KEYWORD_TABLE].current() is None:
        warehouse[KEYWORD_TABLE].replace(collection.keywords)
    return deliveries.append_keywords(collection.keyword_delivery, warehouse)
