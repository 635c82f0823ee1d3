"""Missing-value profiles. Each takes a single scan, regardless of the number of columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
)
from pyspark.sql.types import StructType

from shelfmark.functions.missing import Rule, is_present, is_missing
from shelfmark.functions.ratios import percent
from shelfmark.schemas import KEYWORDS_SCHEMA, METADATA_SCHEMA

PROFILE_PREFIX = "pct_missing_"

# Columns needed to manually trace the source of a row with a missing journal.
INSPECTION_COLUMNS = (
    "doi",
    "isbn",
    "title",
    "meta_title",
    "doc_title",
    "doc_pub_date",
    "meta_pub_date",
    "pub_date",
    "insert_date",
    "multi_row_flag",
)

# Book chapters are titled "Book || Chapter".
CHAPTER_MARKER = "||"


def missing_flags(
    schema: StructType, null_is_missing: bool = False
) -> dict[str, Column]:
    """Return a missing-value predicate per column, matching placeholders, negative numbers or null dates.

    By default, ``doc_count`` is only checked for nulls. With ``null_is_missing``, nulls count as missing in every
    column, and negative values in every numeric column.
    """
    rules = {field.name: Rule.for_type(field.dataType) for field in schema}
    if "doc_count" in rules and not null_is_missing:
        rules["doc_count"] = Rule.NULL
    return {
        name: is_missing(name, rule, null_is_missing) for name, rule in rules.items()
    }


def _missing_profile(
    df: DataFrame, schema: StructType, null_is_missing: bool
) -> DataFrame:
    flags = missing_flags(schema, null_is_missing)
    total = count("*")
    return df.agg(
        *(
            percent(count_if(flag), total).alias(PROFILE_PREFIX + name)
            for name, flag in flags.items()
        )
    )


def metadata_missing(metadata: DataFrame, null_is_missing: bool = False) -> DataFrame:
    """Return one row with the percentage of missing values in each metadata column."""
    return _missing_profile(metadata, METADATA_SCHEMA, null_is_missing)


def keyword_missing(keywords: DataFrame, null_is_missing: bool = False) -> DataFrame:
    """Return one row with the percentage of missing values in each keyword column."""
    return _missing_profile(keywords, KEYWORDS_SCHEMA, null_is_missing)


def missing_profile_long(profile: DataFrame) -> DataFrame:
    """Unpivot a profile to one row per column, rounded to two decimals, with the most complete column first."""
    wide_df = profile.toDF(
        *(name.removeprefix(PROFILE_PREFIX) for name in profile.columns)
    )
    long_df = wide_df.unpivot([], wide_df.columns, "column_name", "percentage")
    return long_df.withColumn(
        "percentage", rint(col("percentage") * 100) / 100
    ).orderBy("percentage", "column_name")


def column_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Count nulls and sentinel values (placeholders, negative numbers) separately for each column."""

    def summarize_column(name: str, rule: Rule) -> Column:
        sentinels = (
            lit(0).cast("bigint")
            if rule is Rule.NULL
            else count_if(is_missing(name, rule))
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("values"),
            sentinels.alias("stand_ins"),
        )

    summaries = array(
        *(
            summarize_column(field.name, Rule.for_type(field.dataType))
            for field in df.schema
        )
    )
    stats = df.agg(count("*").alias("total_rows"), summaries.alias("columns"))
    null_count = col("total_rows") - col("values")
    return stats.select("total_rows", inline("columns")).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "total_rows",
        null_count.alias("null_rows"),
        col("stand_ins").alias("placeholder_rows"),
        percent(null_count + col("stand_ins"), "total_rows").alias("pct_missing"),
    )


def missing_journal_rows(
    metadata: DataFrame, n: int = 1000, null_is_missing: bool = False
) -> DataFrame:
    """Return up to ``n`` arbitrary rows whose journal is a placeholder, for manual inspection."""
    return (
        metadata.filter(is_missing("journal", null_is_missing=null_is_missing))
        .select(*INSPECTION_COLUMNS)
        .limit(n)
    )


def missing_journal_patterns(metadata: DataFrame) -> DataFrame:
    """Compute the missing-journal rate, grouped by the presence of an ISBN, a DOI and a chapter-style title."""
    group_columns = (
        is_present("isbn").alias("has_isbn"),
        is_present("doi").alias("has_doi"),
        coalesce(col("title").contains(CHAPTER_MARKER), lit(False)).alias(
            "chapter_title"
        ),
    )
    counts = metadata.groupBy(*group_columns).agg(
        count("*").alias("n"),
        count_if(~is_present("journal")).alias("missing_journals"),
    )
    return counts.withColumn("pct_missing", percent("missing_journals", "n"))
