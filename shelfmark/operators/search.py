"""Case-insensitive search of the collection for a list of terms, supplied in the ``entry`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, contains, lit

from shelfmark.functions.missing import is_present, null_if_placeholder
from shelfmark.functions.text import any_of, lower_case
from shelfmark.operators.cleaning import distinct_records, lowercase_columns, with_year
from shelfmark.operators.joins import semi_join
from shelfmark.operators.matching import filter_equals_any, join_contained_entries
from shelfmark.operators.ranking import top_per_group
from shelfmark.schemas import RECORD_COLUMNS, TEXT_COLUMNS
from shelfmark.scratch import stash


def _lowercase_terms(terms: DataFrame) -> DataFrame:
    return terms.select(lower_case("entry").alias("entry"))


def keyword_search(
    keywords: DataFrame, metadata: DataFrame, terms: DataFrame, n: int = 20
) -> DataFrame:
    """Return the ``n`` documents with the best (lowest) keyword score for each term, with title and DOI if known."""
    scored_phrases = keywords.filter(
        is_present("dkey") & (col("keyword_score") >= 0)
    ).withColumnRenamed("keywords_lc", "term")
    matches = filter_equals_any(scored_phrases, "term", _lowercase_terms(terms))
    best_scores = matches.groupBy("term", "dkey").agg(
        F.min("keyword_score").alias("best_score")
    )
    top_docs = stash(top_per_group(best_scores, "term", ["best_score", "dkey"], n))
    doc_metadata = semi_join(metadata, top_docs, "dkey").groupBy("dkey")
    doc_metadata = doc_metadata.agg(
        *(F.min(null_if_placeholder(name)).alias(name) for name in ("title", "doi"))
    )
    return top_docs.join(doc_metadata, "dkey", "left").select(
        "term", "place", "dkey", "best_score", "title", "doi"
    )


def record_search(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct records whose title, author or journal contains each term, flagging the matching columns.

    ``records`` may contain duplicates; only the matches are deduplicated. Existing lowercase columns are reused.
    """
    lowercased = lowercase_columns(
        records, [name for name in TEXT_COLUMNS if f"{name}_lwr" not in records.columns]
    )
    search_text = concat_ws("\n", *(f"{name}_lwr" for name in TEXT_COLUMNS))
    flags = {
        f"in_{name}": coalesce(contains(f"{name}_lwr", "entry"), lit(False))
        for name in TEXT_COLUMNS
    }
    matches = join_contained_entries(
        lowercased, search_text, _lowercase_terms(terms)
    ).withColumns(flags)
    matches = matches.filter(any_of(map(col, flags)))
    return matches.select(
        col("entry").alias("term"), *RECORD_COLUMNS, *flags
    ).distinct()


def matching_records(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct records that ``record_search`` finds for any of the terms, with their ``year``."""
    return with_year(distinct_records(record_search(records, terms)))
