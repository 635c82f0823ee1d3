"""Metadata quality queries: missing values, duplicates, dates and encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField

from shelfmark.operators import (
    charsets,
    completeness,
    date_quality,
    dois,
    metadata_quality,
    text_quality,
)
from shelfmark.plans import reports
from shelfmark.plans.warehouse import Warehouse
from shelfmark.queries.sql_parts import (
    CLEAN,
    NOT_PLACEHOLDER,
    PLACEHOLDER_LIST,
    is_missing_sql,
    count_where,
    percent_where,
    rounded_percent,
)
from shelfmark.schemas import KEYWORDS_SCHEMA, METADATA_SCHEMA, TEXT_COLUMNS
from shelfmark.sources.collection import Collection

_ALL_ROWS = "(SELECT count(*) FROM pub_metadata)"
_DUPLICATE_KEY = ", ".join(metadata_quality.DUPLICATE_KEY)


def _is_placeholder_sql(column: StructField, date_condition: str) -> str:
    if isinstance(column.dataType, StringType):
        return f"{column.name} IN {PLACEHOLDER_LIST}"
    return (
        date_condition
        if isinstance(column.dataType, DateType)
        else f"{column.name} < 0"
    )


_MISSING = {
    column.name: _is_placeholder_sql(column, "insert_date IS NULL")
    for column in METADATA_SCHEMA
}

METADATA_MISSING_SQL = f"""
SELECT {", ".join(f"{percent_where(condition)} AS pct_missing_{name}" for name, condition in _MISSING.items())} FROM pub_metadata
"""


def metadata_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the percentage of placeholders, negative numbers or null dates per metadata column."""
    return completeness.metadata_missing(Collection(spark, data_dir).metadata)


MISSING_PROFILE_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, round_even({percent_where(condition)} * 100, 0) / 100 AS percentage FROM pub_metadata"
    for name, condition in _MISSING.items()
)


def missing_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the missing-value percentages to one row per column, ordered from most to least complete."""
    return completeness.missing_profile_long(metadata_missing(spark, data_dir))


COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS total_rows,
        count(*) - count({column.name}) AS null_rows, {count_where(_is_placeholder_sql(column, "false"))} AS placeholder_rows,
        100e0 * (null_rows + placeholder_rows) / nullif(total_rows, 0) AS pct_missing FROM {table}"""
    for table, schema in (
        ("pub_metadata", METADATA_SCHEMA),
        ("pub_keywords", KEYWORDS_SCHEMA),
    )
    for column in schema
)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and placeholders in each column of the metadata and keyword tables."""
    collection = Collection(spark, data_dir)
    metadata_completeness = completeness.column_completeness(
        collection.metadata, "pub_metadata"
    )
    return metadata_completeness.union(
        completeness.column_completeness(collection.keywords, "pub_keywords")
    )


def missing_journal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 rows with a placeholder journal for manual review."""
    return completeness.missing_journal_rows(Collection(spark, data_dir).metadata)


MISSING_JOURNAL_PATTERNS_SQL = f"""
SELECT NOT {is_missing_sql("isbn")} AS has_isbn, NOT {is_missing_sql("doi")} AS has_doi,
    coalesce(contains(title, '||'), false) AS chapter_title, count(*) AS n,
    {count_where(is_missing_sql("journal"))} AS missing_journals, {percent_where(is_missing_sql("journal"))} AS pct_missing
FROM pub_metadata GROUP BY ALL
"""


def missing_journal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down missing journals by the presence of an ISBN, a DOI and a chapter-style title."""
    return completeness.missing_journal_patterns(Collection(spark, data_dir).metadata)


METADATA_DUPLICATES_SQL = f"""
SELECT {_ALL_ROWS} - count(*) AS duplicate_count FROM (SELECT DISTINCT {_DUPLICATE_KEY} FROM pub_metadata)
"""


def metadata_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate metadata rows, excluding first occurrences."""
    return metadata_quality.metadata_duplicates(Collection(spark, data_dir).metadata)


METADATA_DUPLICATE_GROUPS_SQL = f"""
SELECT {_DUPLICATE_KEY}, count(*) - 1 AS duplicate_count, count(DISTINCT whole_row) AS versions
FROM pub_metadata whole_row GROUP BY ALL HAVING count(*) > 1
"""


def metadata_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of duplicate metadata rows."""
    return metadata_quality.duplicate_groups(Collection(spark, data_dir).metadata)


MULTI_ROW_SHARE_SQL = f"""
SELECT count(*) AS duplicate_count, {rounded_percent("count(*)", _ALL_ROWS)} AS pct_of_total
FROM pub_metadata WHERE multi_row_flag = 'multi-row' GROUP BY multi_row_flag
"""


def multi_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of rows that the publisher flags as duplicates."""
    return metadata_quality.multi_row_share(Collection(spark, data_dir).metadata)


MULTI_ROW_FLAG_AUDIT_SQL = f"""
SELECT multi_row_flag, count(*) AS n, {rounded_percent("count(*)", _ALL_ROWS)} AS pct_of_total,
    {count_where(f"dkey {NOT_PLACEHOLDER} AND key_rows > 1")} AS repeated_key_rows,
    {count_where(f"dkey {NOT_PLACEHOLDER} AND key_rows = 1")} AS single_key_rows
FROM (SELECT *, count(*) OVER (PARTITION BY dkey) AS key_rows FROM pub_metadata) GROUP BY multi_row_flag
"""


def multi_row_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the multi-row flag against the actual duplicate keys."""
    return metadata_quality.multi_row_flag_audit(Collection(spark, data_dir).metadata)


def doi_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by shared DOIs to find merge candidates."""
    return dois.doi_duplicate_clusters(Collection(spark, data_dir).metadata)


SOURCE_FIELD_AGREEMENT_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS field,
        CASE WHEN {is_missing_sql(f"doc_{field}")} AND {is_missing_sql(f"meta_{field}")} THEN 'neither'
            WHEN {is_missing_sql(f"meta_{field}")} THEN 'doc_only' WHEN {is_missing_sql(f"doc_{field}")} THEN 'meta_only'
            WHEN doc_{field} = meta_{field} THEN 'equal' ELSE 'differ' END AS relation,
        count(*) AS n, {count_where(f"{field} {NOT_PLACEHOLDER} AND {field} = doc_{field}")} AS took_doc,
        {count_where(f"{field} {NOT_PLACEHOLDER} AND {field} = meta_{field}")} AS took_meta
    FROM pub_metadata GROUP BY relation"""
    for field in metadata_quality.MULTI_SOURCE_FIELDS
)


def source_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the file and catalogue agree on DOI, title, date and author, and which source was used."""
    return metadata_quality.source_field_agreement(Collection(spark, data_dir).metadata)


JOURNAL_QUALITY_SCORECARD_SQL = f"""
SELECT CASE WHEN journal {NOT_PLACEHOLDER} THEN journal END AS journal, count(*) AS n,
    count(*) - count(DISTINCT (dkey, title, doi, author, pub_date)) AS duplicate_rows,
    {percent_where(is_missing_sql("doi"))} AS pct_missing_doi, {percent_where(is_missing_sql("title"))} AS pct_missing_title,
    {percent_where(is_missing_sql("author"))} AS pct_missing_author, {percent_where("year IS NULL")} AS pct_invalid_date
FROM {CLEAN} GROUP BY 1
"""


def journal_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per journal to show where issues are concentrated."""
    return metadata_quality.journal_quality_scorecard(
        Collection(spark, data_dir).metadata
    )


DATE_VALIDITY_SQL = f"SELECT count(*) - count(year) AS invalid_dates, count(year) AS valid_dates FROM {CLEAN}"


def date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and valid dates, where a valid date starts with a year."""
    return date_quality.date_validity(Collection(spark, data_dir).metadata)


INVALID_DATE_RATE_SQL = f"""
SELECT invalid_dates AS invalid_count, invalid_dates / nullif({_ALL_ROWS}, 0) AS invalid_proportion
FROM ({DATE_VALIDITY_SQL})
"""


def invalid_date_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of rows with a null year."""
    return date_quality.invalid_date_rate(Collection(spark, data_dir).clean)


INVALID_DATE_VALUES_SQL = f"""
SELECT year, pub_date, count(title) AS frequency FROM {CLEAN} WHERE year IS NULL GROUP BY ALL
"""


def invalid_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date value that has no parsable year, with its frequency."""
    return date_quality.invalid_date_values(Collection(spark, data_dir).metadata)


DATE_QUALITY_AUDIT_SQL = f"""
SELECT 'invalid_value' AS section, pub_date, frequency AS n, NULL AS proportion FROM ({INVALID_DATE_VALUES_SQL})
UNION ALL SELECT 'valid', NULL, valid_dates, valid_dates / nullif({_ALL_ROWS}, 0) FROM ({DATE_VALIDITY_SQL})
UNION ALL SELECT 'invalid', NULL, * FROM ({INVALID_DATE_RATE_SQL})
"""


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid and invalid date counts, followed by each invalid value."""
    return date_quality.date_quality_audit(Collection(spark, data_dir).metadata)


DATE_FORMAT_COUNTS_SQL = r"""
WITH dates AS (
    SELECT trim(pub_date, ' ') AS written, string_split(written, '-') AS parts,
        CASE WHEN regexp_full_match(written, '\d{4}(-\d\d?){0,2}')
            THEN concat_ws('-', 'YYYY', repeat('M', length(parts[2])), repeat('D', length(parts[3])))
            ELSE 'other' END AS corrected,
        CASE WHEN regexp_matches(written, '~\d{4}-\d-\d') THEN 'YYYY-M-D' WHEN corrected = 'YYYY-M-D' THEN 'other'
            WHEN corrected = 'YYYY-MM' THEN 'YYYY-MM-DD' ELSE corrected END AS original
    FROM pub_metadata
)
SELECT 'original' AS rules, original AS date_format, count(*) AS n FROM dates GROUP BY original
UNION ALL SELECT 'corrected', corrected, count(*) FROM dates GROUP BY corrected
"""


def date_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publication dates by format under both the original and the corrected rules."""
    return date_quality.date_format_counts(Collection(spark, data_dir).metadata)


UNCAPTURED_DATES_SQL = r"""
SELECT pub_date, count(dkey) AS n FROM pub_metadata
WHERE NOT regexp_matches(trim(coalesce(pub_date, ''), ' '), '^\d{4}(-|$)|~\d{4}-\d-\d') GROUP BY pub_date
"""


def uncaptured_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date value that matches no known format, with its row count."""
    return date_quality.uncaptured_dates(Collection(spark, data_dir).metadata)


TOP_UNCAPTURED_DATES_SQL = f"""
SELECT *, round_even(1e6 * n / {_ALL_ROWS}, 0) / 1e6 * 100 AS pct_of_total FROM ({UNCAPTURED_DATES_SQL})
ORDER BY n DESC, pub_date NULLS LAST LIMIT 100
"""


def top_uncaptured_dates(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the counts of all dates that match no known format and return the 100 most frequent."""
    return reports.uncaptured_dates_report(
        Collection(spark, data_dir).metadata, Warehouse.at(spark, output_folder)
    )


def _encoding_label_sql(column: str) -> str:
    return rf"""CASE WHEN coalesce({column}, '') = '' THEN NULL
        WHEN regexp_full_match({column}, '[[:ascii:]]*') THEN 'ascii'
        WHEN contains({column}, chr(65533)) THEN 'replacement'
        WHEN regexp_matches({column}, '[\xc2\xc3][\x80-\xbf]|\xe2\x{{20ac}}') THEN 'mojibake'
        ELSE 'utf-8' END AS predicted_encoding_{column}"""


_LABELLED_COLUMNS = ("title", "journal", "author")
LABEL_ENCODINGS_SQL = f"""
SELECT title, journal, author, {', '.join(map(_encoding_label_sql, _LABELLED_COLUMNS))} FROM pub_metadata
"""


def label_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row's title, journal and author as ASCII, valid UTF-8 or corrupted text."""
    return text_quality.label_encodings(
        Collection(spark, data_dir).metadata, _LABELLED_COLUMNS
    )


ENCODING_COMBINATIONS_SQL = f"""
SELECT predicted_encoding_title, predicted_encoding_author, predicted_encoding_journal, count(*) AS n
FROM ({LABEL_ENCODINGS_SQL}) WHERE COLUMNS('predicted_.*') IS NOT NULL GROUP BY ALL
"""


def encoding_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of the three encoding labels to show whether encoding errors co-occur."""
    return text_quality.encoding_combinations(Collection(spark, data_dir).metadata)


ENCODING_AUDIT_SQL = f"WITH combinations AS ({ENCODING_COMBINATIONS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, predicted_encoding_{column} AS encoding, CAST(sum(n) AS BIGINT) AS n,
        sum(c.n) / (SELECT sum(n) FROM combinations) AS proportion FROM combinations c GROUP BY 2"""
    for column in TEXT_COLUMNS
)


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ASCII, valid UTF-8 and corrupted text in the title, author and journal columns."""
    return text_quality.encoding_distribution(Collection(spark, data_dir).metadata)


def charset_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles, authors and journals by likely source charset, and how many were decoded incorrectly."""
    return charsets.charset_counts(Collection(spark, data_dir).metadata)


_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT 'missing' AS section, '{name}' AS column_name, {count_where(condition)} AS n FROM pub_metadata"
    for name, condition in _MISSING.items()
)
METADATA_QUALITY_REPORT_SQL = f"""
SELECT *, {rounded_percent("n", _ALL_ROWS)} AS pct FROM (
    {_MISSING_COUNTS}
    UNION ALL SELECT 'duplicate', NULL, duplicate_count FROM ({METADATA_DUPLICATES_SQL})
    UNION ALL SELECT 'multi_row', NULL, count(*) FROM pub_metadata WHERE multi_row_flag = 'multi-row'
    UNION ALL SELECT 'invalid_date', NULL, invalid_dates FROM ({DATE_VALIDITY_SQL})
)
"""


def metadata_quality_report(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the metadata quality report and return its metrics."""
    return reports.metadata_quality_report(
        Collection(spark, data_dir).metadata, Warehouse.at(spark, output_folder)
    )
