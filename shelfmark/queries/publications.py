"""Queries for publication counts by year, journal and team size."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.operators import publications
from shelfmark.plans import reports
from shelfmark.plans.warehouse import Warehouse
from shelfmark.queries.sql_parts import CLEAN, NOT_PLACEHOLDER, RECENT, count_where
from shelfmark.sources.collection import Collection

_AUTHOR_COUNT = "CAST(len(string_split(coalesce(author, ''), ';')) AS INTEGER)"


TOTAL_PUBLICATIONS_SQL = "SELECT count(title) AS total_rows FROM pub_metadata"


def total_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-null title."""
    return publications.total_publications(Collection(spark, data_dir).clean)


PUBLICATIONS_PER_YEAR_SQL = (
    f"SELECT year, count(title) AS publications FROM {CLEAN} GROUP BY year"
)


def publications_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per year."""
    return publications.publications_per_year(Collection(spark, data_dir).clean)


PUBLICATIONS_PER_JOURNAL_SQL = (
    "SELECT journal, count(title) AS publications FROM pub_metadata GROUP BY journal"
)


def publications_per_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per journal, using the raw journal names from the merged table."""
    return publications.publications_per_journal(Collection(spark, data_dir).clean)


PUBLICATIONS_PER_JOURNAL_YEAR_SQL = f"""
SELECT journal, year, count(title) AS publications FROM {CLEAN}
WHERE year IS NOT NULL AND journal IS DISTINCT FROM '' GROUP BY journal, year
"""


def publications_per_journal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per journal and year."""
    return publications.publications_per_journal_year(Collection(spark, data_dir).clean)


TOP_YEARS_SQL = f"""
SELECT * FROM ({PUBLICATIONS_PER_YEAR_SQL}) WHERE year IS NOT NULL ORDER BY publications DESC, year LIMIT 10
"""


def top_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 years by publication count."""
    return publications.top_years(Collection(spark, data_dir).clean)


TOP_JOURNALS_SQL = f"""
SELECT * FROM ({PUBLICATIONS_PER_JOURNAL_SQL}) WHERE journal IS DISTINCT FROM ''
ORDER BY publications DESC, journal NULLS LAST LIMIT 25
"""


def top_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 journals by publication count."""
    return publications.top_journals(Collection(spark, data_dir).clean)


TOP_JOURNAL_HISTORY_SQL = f"""
SELECT history.* FROM ({PUBLICATIONS_PER_JOURNAL_YEAR_SQL}) history
JOIN ({TOP_JOURNALS_SQL}) leaders ON history.journal IS NOT DISTINCT FROM leaders.journal
"""


def top_journal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly publication counts for the top 25 journals."""
    return publications.top_journal_history(Collection(spark, data_dir).clean)


MOST_AUTHORED_SQL = f"""
SELECT dkey, left(title, 24) AS title_part, left(author, 24) AS author_part, {_AUTHOR_COUNT} AS author_count
FROM {RECENT} ORDER BY author_count DESC, dkey NULLS LAST, title_part NULLS LAST, author_part NULLS LAST LIMIT 100
"""


def most_authored(
    spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Return the top 100 recent records by author count."""
    return publications.most_authored(
        Collection(spark, data_dir).recent(as_of_year, with_repeats=True)
    )


AUTHOR_JOURNAL_COUNTS_SQL = rf"""
SELECT piece AS author, journal, count(*) AS publications,
    {count_where("sound")} AS strict_publications
FROM (
    SELECT journal, unnest(string_split(author, ';')) AS piece,
        author != '' AND NOT regexp_matches(author, 'blank|\.\.\.|&NA|,') AS sound
    FROM {RECENT} WHERE journal != ''
) GROUP BY piece, journal
"""


def author_journal_counts(
    spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Count recent publications per author and journal, with and without potentially malformed author lists."""
    return publications.author_journal_counts(
        Collection(spark, data_dir).recent(as_of_year)
    )


TEAM_SIZE_BY_YEAR_SQL = f"""
SELECT year, count(*) AS records, avg(size) AS avg_authors, CAST(quantile_cont(size, 0.5) AS DOUBLE) AS median_authors,
    max(size) AS max_authors, {count_where("size = 1")} / count(*) AS solo_share
FROM (SELECT year, {_AUTHOR_COUNT} AS size FROM {RECENT} WHERE author {NOT_PLACEHOLDER}) GROUP BY year
"""


def team_size_by_year(
    spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Return yearly author count statistics for recent publications."""
    return publications.team_size_by_year(
        Collection(spark, data_dir).recent(as_of_year)
    )


METADATA_STATISTICS_REPORT_SQL = f"""
SELECT 'journal_history' AS section, * FROM ({TOP_JOURNAL_HISTORY_SQL})
UNION ALL SELECT 'top_journal', journal, NULL, publications FROM ({TOP_JOURNALS_SQL})
UNION ALL SELECT 'top_year', NULL, year, publications FROM ({TOP_YEARS_SQL})
UNION ALL SELECT 'total', NULL, NULL, total_rows FROM ({TOTAL_PUBLICATIONS_SQL})
"""


def metadata_statistics_report(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int = LAST_YEAR,
) -> DataFrame:
    """Write the metadata statistics report and return the total, top years, top journals and their yearly counts."""
    warehouse = Warehouse.at(spark, output_folder)
    return reports.metadata_statistics_report(
        Collection(spark, data_dir), warehouse, as_of_year
    )
