"""Corpus coverage of selected journals and authors, including comparisons with an external citation index.

Selections are DataFrames with an ``entry`` column. Entries are literal strings and may repeat or contain one another.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    startswith,
    substring,
    substring_index,
    trim,
)

from shelfmark.functions.authors import SEPARATOR
from shelfmark.functions.dates import is_in_year_range
from shelfmark.functions.text import recode, strip_white_space, upper_case
from shelfmark.operators.cleaning import explode_authors
from shelfmark.operators.joins import salted_join
from shelfmark.operators.matching import filter_contains_any, join_contained_entries
from shelfmark.operators.publications import count_publications
from shelfmark.operators.ranking import order_by_count_desc


def journal_coverage(
    clean_df: DataFrame, names: DataFrame, years: tuple[int, int] | None = None
) -> DataFrame:
    """Count publications per journal spelling whose uppercase form contains a selected name, highest count first.

    ``years`` restricts the count to a (first, last) year range.
    """
    if years:
        clean_df = clean_df.filter(is_in_year_range("pub_date", *years))
    matched_df = filter_contains_any(
        count_publications(clean_df, "journal"), upper_case("journal"), names
    )
    return order_by_count_desc(matched_df, "publications")


def merge_journal_aliases(
    counts: DataFrame, aliases: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Sum the counts of journal aliases under their canonical name. Aliases are applied once, not transitively.

    ``aliases`` is a mapping, or a table with unique ``alias_name`` values and their ``journal``.
    """
    if isinstance(aliases, Mapping):
        return count_publications(
            counts.withColumn("journal", recode("journal", aliases)), "journal"
        )
    lookup_df = aliases.select(
        col("alias_name").alias("journal"), col("journal").alias("target")
    )
    renamed_df = counts.join(lookup_df, "journal", "left").withColumn(
        "journal", coalesce("target", "journal")
    )
    return count_publications(renamed_df, "journal")


def _compare_counts(corpus: DataFrame, external: DataFrame, key: str) -> DataFrame:
    corpus = corpus.select(key, col("publications").alias("publications_corpus"))
    return corpus.join(
        external.select(key, col("publications").alias("publications_external")),
        key,
        "full_outer",
    )


def _unpivot_by_source(comparison: DataFrame, key: str) -> DataFrame:
    wide_df = comparison.withColumnsRenamed(
        {"publications_corpus": "corpus", "publications_external": "external"}
    )
    return wide_df.unpivot(key, ["corpus", "external"], "source", "publications")


def compare_journal_counts(corpus: DataFrame, external: DataFrame) -> DataFrame:
    """Join corpus and external counts on exact journal name. A source that lacks the name has a null count."""
    return _compare_counts(corpus, external, "journal")


def with_difference(comparison: DataFrame) -> DataFrame:
    """Add a ``difference`` column: the corpus publication count minus the external count."""
    return comparison.withColumn(
        "difference", col("publications_corpus") - col("publications_external")
    )


def journal_comparison_long(comparison: DataFrame) -> DataFrame:
    """Unpivot a journal comparison to one row per journal and ``source`` for charting. Null counts are kept."""
    return _unpivot_by_source(comparison, "journal")


def author_variants(clean_df: DataFrame, names: DataFrame) -> DataFrame:
    """For each untrimmed author string containing a selected name, count its occurrences with a non-null key."""
    variants = filter_contains_any(explode_authors(clean_df), "author", names)
    return variants.groupBy("author").agg(count("dkey").alias("publications"))


def canonicalize_names(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace ``column`` with the selected name it contains, emitting one row per match and dropping unmatched rows."""
    return (
        join_contained_entries(df, column, names)
        .withColumn(column, col("entry"))
        .drop("entry")
    )


def author_coverage(clean_df: DataFrame, names: DataFrame) -> DataFrame:
    """Count publications per selected author across all spellings, highest count first. Unmatched names are omitted."""
    canonical_df = canonicalize_names(author_variants(clean_df, names), "author", names)
    return order_by_count_desc(
        count_publications(canonical_df, "author"), "publications"
    )


def compare_author_counts(corpus: DataFrame, external: DataFrame) -> DataFrame:
    """Join corpus and external counts on exact author name. A source that lacks the name has a null count."""
    return _compare_counts(corpus, external, "author")


def author_comparison_long(comparison: DataFrame) -> DataFrame:
    """Unpivot an author comparison by ``source``, dropping null counts and stripping names for display."""
    long_df = _unpivot_by_source(comparison, "author").filter(isnotnull("publications"))
    return long_df.withColumn("author", strip_white_space("author"))


def selected_author_articles(clean_df: DataFrame, names: DataFrame) -> DataFrame:
    """Return the distinct publications that list each selected author.

    Author lists aren't split: a name without a separator matches the list if and only if it matches an element.
    """
    matches = join_contained_entries(
        clean_df, "author", names.filter(~col("entry").contains(SEPARATOR))
    )
    return matches.select(
        col("entry").alias("selected_author"), "dkey", "title", "doi", "journal", "year"
    ).distinct()


def author_coverage_with_initials(clean_df: DataFrame, names: DataFrame) -> DataFrame:
    """Count documents per selected author that match the full name, the form "A. Surname", and either."""
    short_form = concat(
        substring("entry", 1, 1), lit(". "), substring_index("entry", " ", -1)
    )
    selected_df = names.select(
        col("entry").alias("name"), short_form.alias("short_form")
    ).distinct()
    name_forms = selected_df.unpivot(
        "name", [col("name").alias("full_name"), "short_form"], "form", "entry"
    )

    candidates = join_contained_entries(
        explode_authors(clean_df.filter(isnotnull("dkey"))),
        "author",
        name_forms.select("entry"),
    )
    is_full = col("form") == "full_name"
    matches = salted_join(candidates, name_forms, "entry").filter(
        is_full | startswith(trim("author"), "entry")
    )
    documents = matches.groupBy("name", "dkey").agg(
        bool_or(is_full).alias("full"), bool_or(~is_full).alias("initial")
    )
    counts = documents.groupBy("name").agg(
        count_if("full").alias("full_documents"),
        count_if("initial").alias("initial_documents"),
        count("*").alias("documents"),
    )
    return (
        selected_df.join(counts, "name", "left")
        .fillna(0)
        .withColumnRenamed("name", "author")
    )
