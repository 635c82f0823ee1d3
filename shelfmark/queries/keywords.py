"""Statistics and data quality queries for the keyword table."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import completeness, keyword_quality, keyword_statistics
from shelfmark.plans import reports
from shelfmark.plans.warehouse import Warehouse
from shelfmark.queries.sql_parts import (
    NOT_PLACEHOLDER,
    PLACEHOLDER_LIST,
    count_where,
    percent_where,
)
from shelfmark.sources.collection import Collection

DOCUMENT_KEYWORD_PROFILE_SQL = """
SELECT dkey, count(*) AS keyword_rows, count(DISTINCT keywords) AS distinct_keywords, min(keyword_score) AS min_score,
    max(keyword_score) AS max_score, avg(keyword_score) AS avg_keyword_score
FROM pub_keywords GROUP BY dkey
"""


def document_keyword_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct phrase count and the minimum, maximum and mean score per document."""
    return keyword_statistics.document_profiles(Collection(spark, data_dir).keywords)


AVG_KEYWORDS_PER_DOCUMENT_SQL = f"SELECT avg(distinct_keywords) AS avg_keywords FROM ({DOCUMENT_KEYWORD_PROFILE_SQL})"


def avg_keywords_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of distinct phrases per document."""
    return keyword_statistics.avg_keywords_per_document(
        Collection(spark, data_dir).keywords
    )


TOP_DOCUMENTS_BY_SCORE_SQL = f"""
SELECT dkey, avg_keyword_score FROM ({DOCUMENT_KEYWORD_PROFILE_SQL})
ORDER BY avg_keyword_score DESC NULLS FIRST, dkey NULLS LAST LIMIT 1000
"""


def top_documents_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 documents with the highest mean score."""
    return keyword_statistics.top_documents_by_score(
        Collection(spark, data_dir).keywords
    )


SCORE_RANGE_SQL = f"""
SELECT min(min_score) AS min_score, max(max_score) AS max_score FROM ({DOCUMENT_KEYWORD_PROFILE_SQL})
"""


def score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum keyword score."""
    return keyword_statistics.score_range(Collection(spark, data_dir).keywords)


def _value_counts_sql(column: str) -> str:
    return f"SELECT {column}, count({column}) AS n FROM pub_keywords GROUP BY ALL"


TOP_KEYWORDS_SQL = (
    f"{_value_counts_sql('keywords')} ORDER BY n DESC, keywords NULLS LAST LIMIT 10"
)


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent phrases."""
    return keyword_statistics.top_keywords(Collection(spark, data_dir).keywords)


SCORE_DISTRIBUTION_SQL = _value_counts_sql("keyword_score")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword rows by exact score."""
    return keyword_statistics.score_distribution(Collection(spark, data_dir).keywords)


TOKEN_DISTRIBUTION_SQL = _value_counts_sql("keyword_tokens")


def token_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword rows by reported token count."""
    return keyword_statistics.token_distribution(Collection(spark, data_dir).keywords)


KEYWORD_STATISTICS_REPORT_SQL = f"""
SELECT 'top_document' AS section, dkey AS item, avg_keyword_score AS figure FROM ({TOP_DOCUMENTS_BY_SCORE_SQL})
UNION ALL SELECT 'top_keyword', * FROM ({TOP_KEYWORDS_SQL})
UNION ALL SELECT 'avg_keywords', NULL, * FROM ({AVG_KEYWORDS_PER_DOCUMENT_SQL})
UNION ALL SELECT 'min_score', NULL, min_score FROM ({SCORE_RANGE_SQL})
UNION ALL SELECT 'max_score', NULL, max_score FROM ({SCORE_RANGE_SQL})
"""


def keyword_statistics_report(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the keyword statistics report and return the top documents, top keywords and summary metrics."""
    return reports.keyword_statistics_report(
        Collection(spark, data_dir).keywords, Warehouse.at(spark, output_folder)
    )


_MISSING = {
    **dict.fromkeys(("dkey", "keywords", "keywords_lc"), f"IN {PLACEHOLDER_LIST}"),
    **dict.fromkeys(("keyword_tokens", "keyword_score"), "< 0"),
    **dict.fromkeys(("doc_count", "insert_date"), "IS NULL"),
}
KEYWORD_MISSING_SQL = f"""
SELECT {", ".join(percent_where(f"{name} {condition}") + f" AS pct_missing_{name}" for name, condition in _MISSING.items())}
FROM pub_keywords
"""


def keyword_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the percentage of missing values in each keyword column."""
    return completeness.keyword_missing(Collection(spark, data_dir).keywords)


KEYWORD_DUPLICATES_SQL = """
SELECT (SELECT count(*) FROM pub_keywords) - count(*) AS duplicate_count, count(*) AS single_count
FROM (SELECT DISTINCT * FROM pub_keywords)
"""


def keyword_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows (excluding first occurrences) and distinct rows in the keyword table."""
    return keyword_quality.keyword_duplicates(Collection(spark, data_dir).keywords)


_INCONSISTENT = "length(dkey) != 32 OR keywords != keywords_lc"
KEYWORD_INCONSISTENCY_SQL = f"""
SELECT {count_where(_INCONSISTENT)} AS inconsistent_count, {percent_where(_INCONSISTENT)} AS inconsistent_pct
FROM pub_keywords WHERE dkey IS NOT NULL
"""


def keyword_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of keyword rows with a malformed key or mismatched phrase columns."""
    return keyword_quality.keyword_inconsistency(Collection(spark, data_dir).keywords)


KEY_UNIQUENESS_SQL = """
SELECT count(DISTINCT dkey) AS unique_keys, 100e0 * unique_keys / nullif(count(dkey), 0) AS unique_pct FROM pub_keywords
"""


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword table's distinct key count, also as a percentage of rows with a non-null key."""
    return keyword_quality.key_uniqueness(Collection(spark, data_dir).keywords)


KEYWORD_QUALITY_REPORT_SQL = f"""
SELECT * FROM ({KEYWORD_MISSING_SQL}) POSITIONAL JOIN ({KEYWORD_DUPLICATES_SQL})
POSITIONAL JOIN ({KEYWORD_INCONSISTENCY_SQL}) POSITIONAL JOIN ({KEY_UNIQUENESS_SQL})
"""


def keyword_quality_report(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return the keyword quality report."""
    return reports.keyword_quality_report(
        Collection(spark, data_dir).keywords, Warehouse.at(spark, output_folder)
    )


KEY_RECONCILIATION_SQL = f"""
SELECT dkey, coalesce(m.n, 0) AS metadata_rows, coalesce(k.n, 0) AS keyword_rows,
    CASE WHEN k.n IS NULL THEN 'metadata_only' WHEN m.n IS NULL THEN 'keywords_only' ELSE 'both' END AS status
FROM (SELECT dkey, count(*) AS n FROM pub_metadata WHERE dkey {NOT_PLACEHOLDER} GROUP BY dkey) m
FULL JOIN (SELECT dkey, count(*) AS n FROM pub_keywords WHERE dkey {NOT_PLACEHOLDER} GROUP BY dkey) k USING (dkey)
"""


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document key appears in the metadata table, the keyword table or both."""
    collection = Collection(spark, data_dir)
    return keyword_quality.key_reconciliation(collection.metadata, collection.keywords)
