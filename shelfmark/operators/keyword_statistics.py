"""Descriptive statistics of the keyword table.

All rows are included, even duplicates, placeholders and negative scores. Null keys are treated as one document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    count_distinct,
    desc_nulls_first,
)

from shelfmark.operators.ranking import order_by_count_desc


def document_profiles(keywords: DataFrame) -> DataFrame:
    """Return the row count, distinct phrase count and min, max and mean score for each document key.

    Spark counts distinct values by shuffling on key and phrase first, so a huge document doesn't cause skew.
    Precomputed profiles are returned unchanged, so downstream functions accept them in place of the keyword table.
    """
    if "distinct_keywords" in keywords.columns:
        return keywords
    return keywords.groupBy("dkey").agg(
        count("*").alias("keyword_rows"),
        count_distinct("keywords").alias("distinct_keywords"),
        F.min("keyword_score").alias("min_score"),
        F.max("keyword_score").alias("max_score"),
        avg("keyword_score").alias("avg_keyword_score"),
    )


def avg_keywords_per_document(keywords: DataFrame) -> DataFrame:
    """Return the mean number of distinct phrases (case-sensitive) per document key."""
    return document_profiles(keywords).agg(
        avg("distinct_keywords").alias("avg_keywords")
    )


def top_documents_by_score(keywords: DataFrame, n: int = 1000) -> DataFrame:
    """Return the ``n`` document keys with the highest mean score. Keys without any score sort first."""
    avg_scores = document_profiles(keywords).select("dkey", "avg_keyword_score")
    return avg_scores.orderBy(
        desc_nulls_first("avg_keyword_score"), asc_nulls_last("dkey")
    ).limit(n)


def score_range(keywords: DataFrame) -> DataFrame:
    """Return the minimum and maximum score across the whole table."""
    return keywords.agg(
        F.min("keyword_score").alias("min_score"),
        F.max("keyword_score").alias("max_score"),
    )


def _value_counts(keywords: DataFrame, column: str) -> DataFrame:
    return keywords.groupBy(column).agg(count(column).alias("n"))


def top_keywords(keywords: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` phrases by row count, without normalizing their text."""
    return order_by_count_desc(_value_counts(keywords, "keywords"), "n").limit(n)


def score_distribution(keywords: DataFrame) -> DataFrame:
    """Count rows per exact score, in ascending score order. Null scores produce a final row with a count of 0."""
    return _value_counts(keywords, "keyword_score").orderBy(
        asc_nulls_last("keyword_score")
    )


def token_distribution(keywords: DataFrame) -> DataFrame:
    """Count rows per ``keyword_tokens`` value, in ascending order. Nulls produce a final row with a count of 0."""
    return _value_counts(keywords, "keyword_tokens").orderBy(
        asc_nulls_last("keyword_tokens")
    )
