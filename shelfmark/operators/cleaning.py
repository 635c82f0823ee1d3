"""Column selection, deduplication and normalisation for the two main tables."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from shelfmark.functions.authors import split_authors
from shelfmark.functions.dates import (
    date_precision,
    extract_year,
    is_in_year_range,
    to_iso_date,
)
from shelfmark.functions.missing import is_present, null_if_placeholder
from shelfmark.functions.text import lower_case
from shelfmark.schemas import RECORD_COLUMNS, TEXT_COLUMNS

RECENT_YEARS = 20

_MAIN_COLUMNS = ("title", "doi", "author", "journal", "pub_date")


def union_slices(slices: Sequence[DataFrame]) -> DataFrame:
    """Union slices by column position, using the first slice's column names. Duplicates are kept."""
    return reduce(lambda acc, df: acc.union(df), slices)


def distinct_records(
    df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Select ``columns`` and drop exact duplicates, treating nulls as equal."""
    return df.select(*columns).distinct()


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def drop_null_or_empty(
    df: DataFrame, not_null: Sequence[str] = (), not_empty: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null in ``not_null`` or an empty string in ``not_empty``. Nulls don't count as empty."""
    conditions = [isnotnull(name) for name in not_null] + [
        ~col(name).eqNullSafe("") for name in not_empty
    ]
    return df.filter(reduce(operator.and_, conditions, lit(True)))


def with_year(df: DataFrame, trim: bool = False) -> DataFrame:
    """Add a ``year`` column parsed from the start of ``pub_date``."""
    return df.withColumn("year", extract_year("pub_date", trim))


def clean_metadata(metadata: DataFrame, trim: bool = False) -> DataFrame:
    """Select the key and five main columns, and add the publication ``year``. This is the input to the reports."""
    return with_year(metadata.select("dkey", *_MAIN_COLUMNS), trim)


def recent_year_range(
    as_of_year: int | None = None, years: int = RECENT_YEARS
) -> tuple[int, int]:
    """Return the inclusive (start, end) years of the lookback window. The end defaults to the current year."""
    end_year = date.today().year if as_of_year is None else as_of_year
    return end_year - years, end_year


def recent_rows(
    metadata: DataFrame, as_of_year: int | None = None, years: int = RECENT_YEARS
) -> DataFrame:
    """Return the record columns of rows published within the lookback window, keeping duplicates."""
    return metadata.filter(
        is_in_year_range("pub_date", *recent_year_range(as_of_year, years))
    ).select(*RECORD_COLUMNS)


def recent_metadata(
    metadata: DataFrame, as_of_year: int | None = None, years: int = RECENT_YEARS
) -> DataFrame:
    """Return deduplicated recent records with their ``year``, excluding undated and future-dated records."""
    return with_year(distinct_records(recent_rows(metadata, as_of_year, years)))


def lowercase_columns(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Add or overwrite a lowercase copy of each column, named with the suffix ``_lwr``."""
    return df.withColumns({f"{name}_lwr": lower_case(name) for name in columns})


def explode_authors(df: DataFrame, keep: Sequence[str] = ("dkey",)) -> DataFrame:
    """Explode author lists into one row per untrimmed entry, with a 1-based ``position``. Null lists yield no rows."""
    exploded_df = df.select(
        *keep, posexplode(split_authors()).alias("position", "author")
    )
    return exploded_df.withColumn("position", col("position") + 1)


def normalize_dates(metadata: DataFrame) -> DataFrame:
    """Return each row's publication date as an ISO string, along with its actual precision."""
    dates_df = metadata.select("dkey", "pub_date", to_iso_date().alias("iso_date"))
    return dates_df.withColumn("date_precision", date_precision("iso_date"))


def consolidate_records(
    metadata: DataFrame, columns: Sequence[str] = _MAIN_COLUMNS
) -> DataFrame:
    """Merge each document's rows into one record, taking the most recently loaded non-missing value of each column.

    Ties go to the smallest value, and a null ``insert_date`` counts as oldest. ``conflicts`` counts the columns on
    which the document's ``source_rows`` disagree. Using min and max allows partial aggregation before the shuffle.
    """
    age = coalesce(-unix_date("insert_date"), lit(2**31 - 1)).alias("age")
    cleaned_df = metadata.filter(is_present("dkey")).select(
        "dkey", age, *(null_if_placeholder(name).alias(name) for name in columns)
    )
    latest_values = [
        F.min(when(isnotnull(name), struct("age", name)))[name].alias(name)
        for name in columns
    ]
    conflict_count = sum(
        when(F.min(name) != F.max(name), 1).otherwise(0) for name in columns
    )
    return cleaned_df.groupBy("dkey").agg(
        *latest_values,
        count("*").alias("source_rows"),
        conflict_count.alias("conflicts"),
    )
