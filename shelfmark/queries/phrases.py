"""Queries for searching the collection and analysing key phrases."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.operators import phrases, search
from shelfmark.queries.sql_parts import (
    DOCUMENT_JOURNALS,
    DOCUMENT_PHRASES,
    DOCUMENT_YEARS,
    NOT_PLACEHOLDER,
    RECENT,
    RECORD_COLUMNS_SQL,
    count_where,
    lower,
    watched,
)
from shelfmark.schemas import TEXT_COLUMNS
from shelfmark.sources.collection import Collection

_TERMS = f"(SELECT DISTINCT {lower('entry')} AS term FROM {watched('term')})"

KEYWORD_SEARCH_SQL = f"""
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY best_score, dkey) AS INTEGER) AS place, dkey,
    best_score, (SELECT min(title) FROM pub_metadata WHERE dkey = hits.dkey AND title {NOT_PLACEHOLDER}) AS title,
    (SELECT min(doi) FROM pub_metadata WHERE dkey = hits.dkey AND doi {NOT_PLACEHOLDER}) AS doi
FROM (
    SELECT term, dkey, min(keyword_score) AS best_score FROM pub_keywords JOIN {_TERMS} ON keywords_lc = term
    WHERE dkey {NOT_PLACEHOLDER} AND keyword_score >= 0 GROUP BY ALL
) hits QUALIFY place <= 20
"""


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents per watchlist term, ranked by keyword score (lower is better)."""
    collection = Collection(spark, data_dir)
    return search.keyword_search(
        collection.keywords, collection.metadata, collection.watched("term")
    )


RECENT_METADATA_SEARCH_SQL = f"""
WITH lowered AS (SELECT *, {", ".join(f"{lower(name)} AS {name}_lwr" for name in TEXT_COLUMNS)} FROM {RECENT})
SELECT term, {RECORD_COLUMNS_SQL}, {", ".join(f"coalesce(contains({name}_lwr, term), false) AS in_{name}" for name in TEXT_COLUMNS)}
FROM lowered JOIN {_TERMS} ON {" OR ".join(f"contains({name}_lwr, term)" for name in TEXT_COLUMNS)}
"""


def recent_metadata_search(
    spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Return recent records whose title, author or journal contains a watchlist term (case-insensitive)."""
    collection = Collection(spark, data_dir)
    return search.record_search(
        collection.recent(as_of_year, with_repeats=True), collection.watched("term")
    )


DOCUMENT_LEADING_KEYWORDS_SQL = f"""
SELECT dkey, CAST(row_number() OVER (PARTITION BY dkey ORDER BY best_score, phrase) AS INTEGER) AS place, phrase,
    best_score
FROM (
    SELECT dkey, keywords_lc AS phrase, min(keyword_score) AS best_score FROM pub_keywords
    WHERE dkey {NOT_PLACEHOLDER} AND keywords_lc {NOT_PLACEHOLDER} AND keyword_score >= 0 GROUP BY ALL
) QUALIFY place <= 5
"""


def document_leading_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 phrases per document, ranked by keyword score (lower is better)."""
    return phrases.document_leading_keywords(Collection(spark, data_dir).keywords)


_DATED = (
    f"dated AS (SELECT * FROM {DOCUMENT_PHRASES} JOIN {DOCUMENT_YEARS} USING (dkey))"
)
KEYWORD_YEAR_TRENDS_SQL = f"""
WITH {_DATED}
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY documents DESC, phrase) AS INTEGER) AS place, phrase,
    documents, documents / total AS share
FROM (SELECT year, phrase, count(*) AS documents FROM dated GROUP BY ALL)
JOIN (SELECT year, count(DISTINCT dkey) AS total FROM dated GROUP BY ALL) USING (year) QUALIFY place <= 10
"""


def keyword_year_trends(
    spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Return the top 10 phrases by document frequency for each publication year."""
    collection = Collection(spark, data_dir)
    return phrases.keyword_year_trends(
        collection.keywords, collection.metadata, last_year=as_of_year
    )


EMERGING_KEYWORDS_SQL = f"""
WITH {_DATED}
SELECT phrase, {count_where("year BETWEEN 2014 AND 2017")} AS earlier,
    {count_where("year BETWEEN 2018 AND 2021")} AS later, (later + 1) / (earlier + 1) AS growth
FROM dated GROUP BY phrase HAVING later > earlier ORDER BY growth DESC, phrase LIMIT 100
"""


def emerging_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 phrases by relative growth in document frequency from 2014-2017 to 2018-2021."""
    collection = Collection(spark, data_dir)
    return phrases.emerging_keywords(collection.keywords, collection.metadata)


JOURNAL_SIGNATURE_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT journal, phrase, count(*) AS documents FROM {DOCUMENT_PHRASES} JOIN {DOCUMENT_JOURNALS} USING (dkey)
    GROUP BY ALL
)
SELECT *, documents * ln((SELECT count(DISTINCT journal) FROM counts) / journals) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY phrase) AS journals FROM counts)
QUALIFY row_number() OVER (PARTITION BY journal ORDER BY weight DESC, phrase) <= 10
"""


def journal_signature_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive phrases per journal, ranked by TF-IDF."""
    collection = Collection(spark, data_dir)
    return phrases.journal_signature_keywords(collection.keywords, collection.metadata)


KEYWORD_COOCCURRENCE_SQL = f"""
WITH phrases AS (SELECT *, count(*) OVER (PARTITION BY phrase) AS total FROM {DOCUMENT_PHRASES})
SELECT a.phrase AS phrase_a, b.phrase AS phrase_b, count(*) AS documents,
    count(*) * (SELECT count(DISTINCT dkey) FROM phrases) / (a.total * b.total) AS lift
FROM phrases a JOIN phrases b ON a.dkey = b.dkey AND a.phrase < b.phrase WHERE a.total >= 3 AND b.total >= 3
GROUP BY a.phrase, b.phrase, a.total, b.total HAVING count(*) >= 3
"""


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phrase pairs that co-occur in at least 3 documents, with their lift."""
    return phrases.keyword_cooccurrence(Collection(spark, data_dir).keywords)
