"""Queries for watched author coverage and the co-authorship network of all authors."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.learning.people import disambiguate_authors
from shelfmark.operators import authors, coverage, networks
from shelfmark.queries.sql_parts import (
    CLEAN,
    DOCUMENT_AUTHORS,
    DOCUMENT_JOURNALS,
    DOCUMENT_YEARS,
    AUTHOR_TOKENS,
    watched,
)
from shelfmark.sources.collection import Collection

AUTHOR_VARIANTS_SQL = f"""
SELECT piece AS author, count(dkey) AS publications FROM {AUTHOR_TOKENS}
WHERE EXISTS (SELECT 1 FROM {watched("author")} WHERE contains(piece, entry)) GROUP BY piece
"""


def author_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants of the watched authors, with their publication counts."""
    collection = Collection(spark, data_dir)
    return coverage.author_variants(collection.metadata, collection.watched("author"))


AUTHOR_COVERAGE_SQL = f"""
SELECT entry AS author, count(dkey) AS publications FROM {AUTHOR_TOKENS} JOIN {watched("author")} ON contains(piece, entry)
GROUP BY entry
"""


def author_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per watched author, across all name variants."""
    collection = Collection(spark, data_dir)
    return coverage.author_coverage(collection.metadata, collection.watched("author"))


COMPARE_AUTHOR_COUNTS_SQL = f"""
SELECT author, own.publications AS publications_corpus, other.publications AS publications_external
FROM ({AUTHOR_COVERAGE_SQL}) own FULL JOIN external_authors other USING (author)
"""


def compare_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watched authors' publication counts with those in the external citation index."""
    external = Collection(spark, data_dir).external_authors
    return coverage.compare_author_counts(author_coverage(spark, data_dir), external)


AUTHOR_COVERAGE_COMPARISON_SQL = rf"""
WITH compared AS ({COMPARE_AUTHOR_COUNTS_SQL})
SELECT regexp_replace(author, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS author, source, publications
FROM (
    SELECT author, 'corpus' AS source, publications_corpus AS publications FROM compared
    UNION ALL SELECT author, 'external', publications_external FROM compared
) WHERE publications IS NOT NULL
"""


def author_coverage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author count comparison in long format, with one row per author and source."""
    return coverage.author_comparison_long(compare_author_counts(spark, data_dir))


SELECTED_AUTHOR_ARTICLES_SQL = f"""
SELECT DISTINCT entry AS selected_author, dkey, title, doi, journal, year
FROM (SELECT *, unnest(string_split(author, ';')) AS piece FROM {CLEAN})
JOIN {watched("author")} ON contains(piece, entry)
"""


def selected_author_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched author's publications, for reconciliation with the external index."""
    collection = Collection(spark, data_dir)
    return coverage.selected_author_articles(
        collection.clean, collection.watched("author")
    )


AUTHOR_COVERAGE_WITH_INITIALS_SQL = f"""
SELECT entry AS author, short_form,
    count(DISTINCT dkey) FILTER (WHERE contains(piece, entry)) AS full_documents,
    count(DISTINCT dkey) FILTER (WHERE starts_with(trim(piece, ' '), short_form)) AS initial_documents,
    count(DISTINCT dkey) AS documents
FROM (SELECT entry, left(entry, 1) || '. ' || string_split(entry, ' ')[-1] AS short_form FROM {watched("author")})
LEFT JOIN {AUTHOR_TOKENS} ON contains(piece, entry) OR starts_with(trim(piece, ' '), short_form)
GROUP BY entry, short_form
"""


def author_coverage_with_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each watched author's documents matched by full name, by initial and surname, and by either."""
    collection = Collection(spark, data_dir)
    return coverage.author_coverage_with_initials(
        collection.metadata, collection.watched("author")
    )


AUTHOR_PROFILES_SQL = f"""
SELECT author, count(DISTINCT dkey) AS documents, count(DISTINCT dkey) FILTER (WHERE team = 1) AS solo_documents,
    count(DISTINCT journal) AS journals, min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, count(*) OVER (PARTITION BY dkey) AS team FROM {DOCUMENT_AUTHORS})
LEFT JOIN {DOCUMENT_JOURNALS} USING (dkey) LEFT JOIN {DOCUMENT_YEARS} USING (dkey) GROUP BY author
"""


def author_profiles(
    spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Return each author's document, single-author document and journal counts, and first and last active years."""
    return authors.author_profiles(Collection(spark, data_dir).metadata, as_of_year)


COAUTHOR_PAIRS_SQL = f"""
WITH authors AS (SELECT *, count(*) OVER (PARTITION BY author) AS total FROM {DOCUMENT_AUTHORS})
SELECT a.author AS author_a, b.author AS author_b, count(*) AS documents,
    count(*) / (a.total + b.total - count(*)) AS overlap
FROM authors a JOIN authors b ON a.dkey = b.dkey AND a.author < b.author
GROUP BY a.author, b.author, a.total, b.total HAVING count(*) >= 2
"""


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author pairs that share at least two documents, with the Jaccard similarity of their document sets."""
    return authors.coauthor_pairs(Collection(spark, data_dir).metadata)


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-authorship network."""
    return authors.coauthor_components(Collection(spark, data_dir).metadata)


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's centrality in the co-authorship network."""
    return networks.author_rank(Collection(spark, data_dir).metadata)


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's nearest watched author and the shortest-path distance in the co-authorship network."""
    collection = Collection(spark, data_dir)
    return networks.collaboration_distance(
        collection.metadata, collection.watched("author")
    )


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's author names to people, based on name, co-authors, journals and phrases."""
    collection = Collection(spark, data_dir)
    return disambiguate_authors(collection.metadata, collection.keywords)
