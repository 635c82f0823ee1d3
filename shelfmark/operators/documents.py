"""Document-level views of the corpus. Each non-missing key is one document, regardless of its row count.

Duplicate input rows do not affect the document-level results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, trim

from shelfmark.functions.authors import split_authors, is_valid_name
from shelfmark.functions.dates import LAST_YEAR, extract_valid_year
from shelfmark.functions.missing import is_present
from shelfmark.operators.joins import Salting


def document_authors(metadata: DataFrame) -> DataFrame:
    """Return the distinct (dkey, author) pairs. Names are trimmed of spaces and otherwise compared exactly."""
    exploded_df = metadata.filter(is_present("dkey")).select(
        "dkey", explode(split_authors()).alias("piece")
    )
    return (
        exploded_df.select("dkey", trim("piece").alias("author"))
        .filter(is_valid_name("author"))
        .distinct()
    )


def phrase_rows(keywords: DataFrame) -> DataFrame:
    """Return the keyword rows that have a key and a lowercase ``phrase``, keeping duplicates."""
    return keywords.filter(
        is_present("dkey") & is_present("keywords_lc")
    ).withColumnRenamed("keywords_lc", "phrase")


def document_phrases(keywords: DataFrame, salting: Salting | None = None) -> DataFrame:
    """Return the distinct (dkey, phrase) pairs, pre-partitioned for the next join if a dkey ``salting`` is given."""
    pairs = phrase_rows(keywords).select("dkey", "phrase")
    return salting.distinct(pairs) if salting else pairs.distinct()


def document_journals(metadata: DataFrame) -> DataFrame:
    """Return the distinct (dkey, journal) pairs."""
    return (
        metadata.filter(is_present("dkey") & is_present("journal"))
        .select("dkey", "journal")
        .distinct()
    )


def document_years(metadata: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Return each document's earliest valid ``year``, or null if none of its rows has one."""
    return (
        metadata.filter(is_present("dkey"))
        .groupBy("dkey")
        .agg(F.min(extract_valid_year(last=last_year)).alias("year"))
    )
