"""Queries for journal coverage and name variants."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.operators import coverage, journals
from shelfmark.queries.sql_parts import CLEAN, NOT_PLACEHOLDER, watched
from shelfmark.sources.collection import Collection

# Year range covered by the counts from the external citation index.
EXTERNAL_PERIOD = (2018, 2021)


def _coverage_sql(year_filter: str = "true") -> str:
    return f"""
        SELECT journal, count(title) AS publications FROM {CLEAN}
        WHERE {year_filter} AND EXISTS (
            SELECT 1 FROM {watched("journal")} WHERE contains(upper(replace(journal, 'ß', 'ss')), entry)
        ) GROUP BY journal"""


def _merged_counts_sql(year_filter: str = "true") -> str:
    return f"""
        SELECT coalesce(aliases.journal, own.journal) AS journal, CAST(sum(publications) AS BIGINT) AS publications
        FROM ({_coverage_sql(year_filter)}) own LEFT JOIN journal_aliases aliases ON own.journal = alias_name GROUP BY 1"""


def _comparison_sql(year_filter: str = "true") -> str:
    return f"""
        SELECT journal, own.publications AS publications_corpus, other.publications AS publications_external
        FROM ({_merged_counts_sql(year_filter)}) own FULL JOIN external_journals other USING (journal)"""


def _merged_counts(
    collection: Collection, years: tuple[int, int] | None = None
) -> DataFrame:
    variant_counts = coverage.journal_coverage(
        collection.metadata, collection.watched("journal"), years
    )
    return coverage.merge_journal_aliases(variant_counts, collection.journal_aliases)


JOURNAL_COVERAGE_SQL = _coverage_sql()


def journal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications for each name variant of the watchlist journals."""
    collection = Collection(spark, data_dir)
    return coverage.journal_coverage(collection.metadata, collection.watched("journal"))


MERGE_JOURNAL_ALIASES_SQL = _merged_counts_sql()


def merge_journal_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per watchlist journal, mapping aliases to their canonical names."""
    return _merged_counts(Collection(spark, data_dir))


COMPARE_JOURNAL_COUNTS_SQL = _comparison_sql()


def compare_journal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare publication counts for watchlist journals against the external citation index."""
    collection = Collection(spark, data_dir)
    return coverage.compare_journal_counts(
        _merged_counts(collection), collection.external_journals
    )


JOURNAL_COVERAGE_COMPARISON_SQL = f"""
WITH compared AS ({COMPARE_JOURNAL_COUNTS_SQL})
SELECT journal, 'corpus' AS source, publications_corpus AS publications FROM compared
UNION ALL SELECT journal, 'external', publications_external FROM compared
"""


def journal_coverage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the journal count comparison to one row per journal and source."""
    return coverage.journal_comparison_long(compare_journal_counts(spark, data_dir))


JOURNAL_COMPARISON_IN_PERIOD_SQL = f"""
SELECT *, publications_corpus - publications_external AS difference FROM ({_comparison_sql("year BETWEEN 2018 AND 2021")})
"""


def journal_comparison_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare journal counts for only the years covered by the external counts."""
    collection = Collection(spark, data_dir)
    corpus_counts = _merged_counts(collection, EXTERNAL_PERIOD)
    return coverage.with_difference(
        coverage.compare_journal_counts(corpus_counts, collection.external_journals)
    )


def journal_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases by grouping journal names that differ only in case, accents, whitespace or punctuation."""
    return journals.journal_spelling_groups(Collection(spark, data_dir).metadata)


def external_journal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each external journal name to the collection's names within an edit distance of 3."""
    collection = Collection(spark, data_dir)
    return journals.external_journal_matches(
        collection.metadata, collection.external_journals
    )


JOURNAL_YEAR_GAPS_SQL = f"""
WITH covered AS (SELECT DISTINCT journal, year FROM {CLEAN} WHERE journal {NOT_PLACEHOLDER} AND year BETWEEN 1600 AND 2023)
SELECT journal, earlier.year + 1 AS first_year, min(later.year) - 1 AS last_year,
    min(later.year) - earlier.year - 1 AS years
FROM covered earlier JOIN covered later USING (journal) WHERE later.year > earlier.year
GROUP BY journal, earlier.year HAVING min(later.year) > earlier.year + 1
"""


def journal_year_gaps(
    spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR
) -> DataFrame:
    """Find ranges of missing years between each journal's first and last year in the collection."""
    return journals.journal_year_gaps(
        Collection(spark, data_dir).metadata, last_year=as_of_year
    )
