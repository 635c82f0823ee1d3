"""Author profiles and co-authorship analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.functions.ratios import ratio
from shelfmark.operators.components import connected_components
from shelfmark.operators.documents import (
    document_authors,
    document_journals,
    document_years,
)
from shelfmark.operators.joins import Salting, salted_join
from shelfmark.operators.pairs import frequent_pairs, build_journal_pairs
from shelfmark.scratch import self_contained, stash


@self_contained
def author_profiles(metadata: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Return each author's document, single-author document and distinct journal counts, and first and last year."""
    authors_df = stash(document_authors(metadata))
    journals_df = document_journals(metadata)
    salting = Salting.measure(authors_df, "dkey")

    author_counts_df = authors_df.groupBy("dkey").agg(count("*").alias("team"))
    documents_df = author_counts_df.join(document_years(metadata, last_year), "dkey")
    profiles_df = (
        salting.join(authors_df, documents_df)
        .groupBy("author")
        .agg(
            count("*").alias("documents"),
            count_if(col("team") == 1).alias("solo_documents"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )

    pairs = build_journal_pairs(journals_df, authors_df, "author", "journal", salting)
    journal_counts_df = pairs.listed.filter(~col("in_deferred")).select(
        "author", lit(1).alias("count")
    )
    if pairs.deferred is not None:
        deferred_counts_df = salted_join(
            pairs.deferred, pairs.wide_targets.groupBy("dkey").count(), "dkey"
        )
        journal_counts_df = journal_counts_df.union(
            deferred_counts_df.select("author", "count")
        )
    profiles_df = profiles_df.join(
        journal_counts_df.groupBy("author").agg(F.sum("count").alias("journals")),
        "author",
        "left",
    )
    return profiles_df.fillna({"journals": 0}).select(
        "author", "documents", "solo_documents", "journals", "first_year", "last_year"
    )


@self_contained
def coauthor_pairs(metadata: DataFrame, min_documents: int = 2) -> DataFrame:
    """Return author pairs sharing at least ``min_documents`` documents. ``overlap`` is their Jaccard similarity."""
    pairs_df = frequent_pairs(
        stash(document_authors(metadata)), "author", min_documents
    )
    jaccard = ratio("documents", expr("documents_a + documents_b - documents"))
    return pairs_df.select(
        "author_a", "author_b", "documents", jaccard.alias("overlap")
    )


def coauthor_components(metadata: DataFrame) -> DataFrame:
    """Return each author's connected component in the co-authorship graph, labelled by the name that sorts first."""
    return connected_components(document_authors(metadata), "dkey", "author")
