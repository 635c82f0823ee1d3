"""Publication counts by year, journal and author.

A publication is a row with a non-null title, including empty titles and duplicate rows. Null years and journals form
their own groups unless noted otherwise. The counting functions accept the clean table or pre-aggregated counts that
still have the grouping columns, so a report can derive all its sections from one scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    percentile,
    pmod,
    substring,
    when,
    xxhash64,
)

from shelfmark.functions.authors import author_count, is_valid_author_list
from shelfmark.functions.missing import is_present
from shelfmark.functions.ratios import ratio
from shelfmark.operators.cleaning import (
    distinct_records,
    drop_null_or_empty,
    explode_authors,
)
from shelfmark.operators.ranking import order_by_count_desc

# Titles and author lists are truncated to this many characters in most_authored.
EXCERPT_LENGTH = 24

_CANDIDATES_PER_RANK = 16


def count_publications(df: DataFrame, *keys: str) -> DataFrame:
    """Count ``publications`` grouped by ``keys``. The result is unordered."""
    count_expr = (
        coalesce(F.sum("publications"), lit(0))
        if "publications" in df.columns
        else F.count("title")
    )
    return df.groupBy(*keys).agg(count_expr.alias("publications"))


def total_publications(df: DataFrame) -> DataFrame:
    """Return the total number of publications as ``total_rows``."""
    return count_publications(df).toDF("total_rows")


def publications_per_year(df: DataFrame) -> DataFrame:
    """Count publications per year, ordered by year with nulls last."""
    return count_publications(df, "year").orderBy(asc_nulls_last("year"))


def publications_per_journal(df: DataFrame) -> DataFrame:
    """Count publications per exact journal name, largest first. Also accepts the merged table."""
    return order_by_count_desc(count_publications(df, "journal"), "publications")


def _count_by_journal_year(df: DataFrame) -> DataFrame:
    return count_publications(
        drop_null_or_empty(df, not_null=["year"], not_empty=["journal"]),
        "journal",
        "year",
    )


def publications_per_journal_year(df: DataFrame) -> DataFrame:
    """Count publications per journal and year, largest first, excluding null years and empty journal names."""
    return order_by_count_desc(_count_by_journal_year(df), "publications")


def top_years(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` non-null years by publication count."""
    return order_by_count_desc(
        count_publications(drop_null_or_empty(df, not_null=["year"]), "year"),
        "publications",
    ).limit(n)


def top_journals(df: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` journals by publication count. Only empty journal names are excluded."""
    counts = count_publications(
        drop_null_or_empty(df, not_empty=["journal"]), "journal"
    )
    return order_by_count_desc(counts, "publications").limit(n)


def top_journal_history(df: DataFrame, n: int = 25) -> DataFrame:
    """Return yearly publication counts for the top ``n`` journals, ordered by year."""
    top_journal_names = broadcast(
        top_journals(df, n).select(col("journal").alias("leader"))
    )
    top_journal_rows = df.join(
        top_journal_names, col("journal").eqNullSafe(col("leader")), "left_semi"
    )
    return _count_by_journal_year(top_journal_rows).orderBy(
        "year", asc_nulls_last("journal")
    )


def most_authored(recent_records: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` distinct records by author count, with truncated titles and author lists.

    ``recent_records`` may contain duplicates. To avoid deduplicating all of it, a first pass finds an author count that
    at least ``n`` distinct records reach. Its shuffle is tiny, because records are reduced to a few hash buckets.
    """
    hash_bucket = pmod(xxhash64("dkey", "author"), lit(n * _CANDIDATES_PER_RANK))
    top_sizes = (
        recent_records.select(author_count().alias("size"), hash_bucket)
        .distinct()
        .orderBy(desc("size"))
        .limit(n)
    )
    min_authors = top_sizes.agg(
        when(F.count("*") == n, F.min("size")).otherwise(0)
    ).scalar()
    candidates = distinct_records(
        recent_records.filter(author_count() >= min_authors)
    ).select(
        "dkey",
        substring("title", 1, EXCERPT_LENGTH).alias("title_part"),
        substring("author", 1, EXCERPT_LENGTH).alias("author_part"),
        author_count().alias("author_count"),
    )
    return order_by_count_desc(candidates, "author_count").limit(n)


def author_journal_counts(recent_records: DataFrame, strict: bool = False) -> DataFrame:
    """Count occurrences of each untrimmed author name per non-null, non-empty journal, largest first.

    ``strict_publications`` excludes author lists that fail strict validation. With ``strict`` they are dropped entirely.
    """
    records = drop_null_or_empty(
        recent_records, not_null=["journal"], not_empty=["journal"]
    ).filter(is_valid_author_list(strict=strict))
    authors = explode_authors(
        records.withColumn("sound", is_valid_author_list()), keep=["journal", "sound"]
    )
    counts = authors.groupBy("author", "journal").agg(
        F.count("*").alias("publications"),
        count_if("sound").alias("strict_publications"),
    )
    return order_by_count_desc(counts, "publications")


def team_size_by_year(recent_records: DataFrame) -> DataFrame:
    """Return the mean, exact median and maximum author count, and the share of single-author records, per year.

    All metrics come from a histogram of author counts, so a year's records are never shuffled to a single task.
    """
    histogram = (
        recent_records.filter(is_present("author"))
        .groupBy("year", author_count().alias("size"))
        .count()
    )
    size, count = col("size"), col("count")
    return histogram.groupBy("year").agg(
        F.sum(count).alias("records"),
        ratio(F.sum(size * count), F.sum(count)).alias("avg_authors"),
        percentile(size, 0.5, count).alias("median_authors"),
        F.max(size).alias("max_authors"),
        ratio(F.sum(when(size == 1, count).otherwise(0)), F.sum(count)).alias(
            "solo_share"
        ),
    )
