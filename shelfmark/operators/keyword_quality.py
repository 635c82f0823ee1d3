"""Data quality checks for the keyword table: duplicates, inconsistencies and rule violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lit,
    when,
)

from shelfmark.functions.missing import Rule, is_present, is_missing
from shelfmark.functions.ratios import percent
from shelfmark.functions.text import any_of, lower_case
from shelfmark.operators.cleaning import count_duplicates
from shelfmark.operators.completeness import PROFILE_PREFIX, missing_flags
from shelfmark.schemas import KEYWORDS_SCHEMA

# A document key is an MD5 digest in hex.
KEY_LENGTH = 32


def has_invalid_key() -> Column:
    """Check whether a row's key is null or has the wrong length. The result is never null."""
    return ~length("dkey").eqNullSafe(KEY_LENGTH)


def _is_inconsistent(fold_case: bool) -> Column:
    phrase = lower_case("keywords") if fold_case else col("keywords")
    return isnotnull("dkey") & (has_invalid_key() | (phrase != col("keywords_lc")))


def keyword_inconsistency(keywords: DataFrame, fold_case: bool = False) -> DataFrame:
    """Among rows with a non-null key, count those whose key has the wrong length or whose two phrase columns differ.

    The comparison is case-sensitive unless ``fold_case`` lowercases the phrase first. The score column needs no
    check because the schema already makes it numeric.
    """
    num_inconsistent = count_if(_is_inconsistent(fold_case))
    return keywords.agg(
        num_inconsistent.alias("inconsistent_count"),
        percent(num_inconsistent, count("dkey")).alias("inconsistent_pct"),
    )


def key_uniqueness(keywords: DataFrame) -> DataFrame:
    """Return the distinct key count, also as a percentage of the rows with a non-null key."""
    num_keys = count_distinct("dkey")
    return keywords.agg(
        num_keys.alias("unique_keys"),
        percent(num_keys, count("dkey")).alias("unique_pct"),
    )


def keyword_duplicates(keywords: DataFrame) -> DataFrame:
    """Count duplicates beyond the first occurrence (``duplicate_count``) and distinct rows (``single_count``)."""
    num_duplicates = coalesce(F.sum(col("copies") - 1), lit(0))
    return count_duplicates(keywords).agg(
        num_duplicates.alias("duplicate_count"), count("*").alias("single_count")
    )


def quality_summary(
    keywords: DataFrame, null_is_missing: bool = False, fold_case: bool = False
) -> DataFrame:
    """Return one row of missing-value, duplicate, inconsistency and key uniqueness metrics from a single scan."""
    occurrences = col("copies")
    checks = {
        **missing_flags(KEYWORDS_SCHEMA, null_is_missing),
        "inconsistent": _is_inconsistent(fold_case),
    }
    checks.update(keyed=isnotnull("dkey"), rows=lit(True))
    totals = count_duplicates(keywords.select(*KEYWORDS_SCHEMA.names)).agg(
        *(
            coalesce(F.sum(when(check, occurrences)), lit(0)).alias(name)
            for name, check in checks.items()
        ),
        count("*").alias("single_count"),
        count_distinct("dkey").alias("unique_keys"),
    )
    return totals.select(
        *(
            percent(name, "rows").alias(PROFILE_PREFIX + name)
            for name in KEYWORDS_SCHEMA.names
        ),
        (col("rows") - col("single_count")).alias("duplicate_count"),
        "single_count",
        col("inconsistent").alias("inconsistent_count"),
        percent("inconsistent", "keyed").alias("inconsistent_pct"),
        "unique_keys",
        percent("unique_keys", "keyed").alias("unique_pct"),
    )


def validate_keywords(keywords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into valid and invalid DataFrames, adding a flag column per rule to the invalid one."""
    numeric_columns = ("keyword_tokens", "keyword_score")
    violations = {
        "bad_key": has_invalid_key(),
        "missing_phrase": ~is_present("keywords"),
        "case_mismatch": isnotnull("keywords")
        & ~lower_case("keywords").eqNullSafe(col("keywords_lc")),
        "missing_number": any_of(
            is_missing(name, Rule.NEGATIVE, null_is_missing=True)
            for name in numeric_columns
        ),
    }
    is_invalid = any_of(violations.values())
    return keywords.filter(~is_invalid), keywords.filter(is_invalid).withColumns(
        violations
    )


def key_reconciliation(metadata: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each non-missing key with its row count per table and whether it appears in ``both`` or only one.

    Aggregating the union of both tables' keys replaces an outer join, so hot keys are reduced before the shuffle.
    """
    keys = metadata.select("dkey", lit(True).alias("in_metadata")).union(
        keywords.select("dkey", lit(False))
    )
    counts = (
        keys.filter(is_present("dkey"))
        .groupBy("dkey")
        .agg(
            count_if("in_metadata").alias("metadata_rows"),
            count_if(~col("in_metadata")).alias("keyword_rows"),
        )
    )
    status = when(col("keyword_rows") == 0, "metadata_only").when(
        col("metadata_rows") == 0, "keywords_only"
    )
    return counts.withColumn("status", status.otherwise("both"))
