"""Statistics and data quality reports.

Each job writes every section as a table in the report folder, and returns the summary metrics in one DataFrame.
"""

import threading
from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfmark.operators import (
    cleaning,
    completeness,
    date_quality,
    keyword_quality,
    keyword_statistics,
    metadata_quality,
    publications,
    search,
    text_quality,
)
from shelfmark.operators.ranking import distinct_preview, preview
from shelfmark.plans.derived_tables import refresh_derived
from shelfmark.plans.warehouse import Warehouse
from shelfmark.schemas import RECORD_COLUMNS
from shelfmark.scratch import stash
from shelfmark.session import run_concurrently
from shelfmark.sources.collection import Collection

Section = Callable[[], DataFrame]


def _write_sections(report: Warehouse, **sections: Section) -> dict[str, DataFrame]:
    def write(name: str) -> DataFrame:
        return report[name].replace(sections[name]())

    return dict(
        zip(
            sections,
            run_concurrently(
                report.spark, *(partial(write, name) for name in sections)
            ),
        )
    )


def _memoize_section(section: Section) -> Section:
    """Memoize a section for use by concurrent writers: the first caller computes it while the others block."""
    lock, cached = threading.Lock(), cache(section)

    def wrapper() -> DataFrame:
        with lock:
            return cached()

    return wrapper


def _union_sections(**sections: DataFrame) -> DataFrame:
    tagged = [df.withColumn("section", lit(name)) for name, df in sections.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def metadata_statistics_report(
    collection: Collection, report: Warehouse, as_of_year: int | None = None
) -> DataFrame:
    """Write previews, publication counts and the records with the most authors; return the total and top counts.

    All counts derive from a single aggregation by journal and year.
    """
    metadata = collection.metadata
    clean = collection.clean
    recent = collection.recent(as_of_year, with_repeats=True).select(*RECORD_COLUMNS)
    counts = stash(publications.count_publications(clean, "journal", "year"))
    sections = _write_sections(
        report,
        # One task reading until it has enough rows is cheaper than every task reading a few.
        merged_preview=lambda: preview(metadata.coalesce(1), 10),
        clean_preview=lambda: preview(clean.coalesce(1), 100),
        recent_preview=lambda: cleaning.with_year(distinct_preview(recent, 100)),
        most_authored=lambda: publications.most_authored(recent),
        per_year=lambda: publications.publications_per_year(counts),
        per_journal=lambda: publications.publications_per_journal(counts),
        per_journal_year=lambda: publications.publications_per_journal_year(counts),
        total=lambda: publications.count_publications(counts),
        top_year=lambda: publications.top_years(counts),
        top_journal=lambda: publications.top_journals(counts),
        journal_history=lambda: publications.top_journal_history(counts),
    )
    summary_sections = {
        name: sections[name]
        for name in ("total", "top_year", "top_journal", "journal_history")
    }
    return _union_sections(**summary_sections).select(
        "section", "journal", "year", "publications"
    )


def yearly_report(
    warehouse: Warehouse, terms: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Count ``publications``, ``recent_records`` and ``matching_records`` (recent records containing a term) per year.

    The metrics are computed only from the stored clean and recent tables, which are refreshed first if they are stale.
    """
    refresh_derived(warehouse, as_of_year)
    collection = Collection(warehouse.spark, warehouse.folder)
    recent = collection.recent(as_of_year)
    counts = _union_sections(
        publications=publications.count_publications(collection.clean, "year").toDF(
            "year", "count"
        ),
        recent_records=recent.groupBy("year").count(),
        matching_records=search.matching_records(recent, terms).groupBy("year").count(),
    )
    metrics = ["publications", "recent_records", "matching_records"]
    return counts.groupBy("year").agg(
        *(expr(f"sum(if(section = '{name}', count, 0)) AS {name}") for name in metrics)
    )


def metadata_quality_report(metadata: DataFrame, report: Warehouse) -> DataFrame:
    """Write the quality metrics and the diagnostics for journals, dates and encodings; return the metrics."""

    def write_metrics() -> DataFrame:
        summary = report["summary"].replace(metadata_quality.quality_summary(metadata))
        names = ("missing", "duplicate", "multi_row", "invalid_date")
        _write_sections(
            report,
            **{name: partial(summary.where, col("section") == name) for name in names},
        )
        return summary

    get_date_counts = _memoize_section(
        lambda: stash(date_quality.date_counts(metadata.drop("title")))
    )
    diagnostics = {
        "missing_journal_rows": lambda: completeness.missing_journal_rows(metadata),
        "date_formats": lambda: date_quality.date_format_counts(get_date_counts()),
        "top_uncaptured_dates": lambda: date_quality.top_uncaptured_dates(
            get_date_counts()
        ),
        "encodings": lambda: text_quality.encoding_distribution(metadata),
    }
    return run_concurrently(
        report.spark, write_metrics, lambda: _write_sections(report, **diagnostics)
    )[0]


def uncaptured_dates_report(
    metadata: DataFrame, report: Warehouse, n: int = 100
) -> DataFrame:
    """Write the counts of all dates that match no known format, and return the ``n`` most frequent."""
    date_counts = stash(date_quality.date_counts(metadata.drop("title")))
    report["uncaptured_dates"].replace(date_quality.uncaptured_dates(date_counts))
    return date_quality.top_uncaptured_dates(date_counts, n)


def keyword_statistics_report(keywords: DataFrame, report: Warehouse) -> DataFrame:
    """Write the keyword statistics and distributions; return the top items and summary metrics by section.

    Document profiles are computed once and shared by ``top_document``, ``avg_keywords`` and ``score_range``.
    """
    get_profiles = _memoize_section(
        lambda: stash(keyword_statistics.document_profiles(keywords))
    )
    sections = _write_sections(
        report,
        top_document=lambda: keyword_statistics.top_documents_by_score(get_profiles()),
        top_keyword=lambda: keyword_statistics.top_keywords(keywords),
        avg_keywords=lambda: keyword_statistics.avg_keywords_per_document(
            get_profiles()
        ),
        score_range=lambda: get_profiles().selectExpr(
            "min(min_score) AS min_score", "max(max_score) AS max_score"
        ),
        score_distribution=lambda: keyword_statistics.score_distribution(keywords),
        token_distribution=lambda: keyword_statistics.token_distribution(keywords),
    )
    metrics = _union_sections(
        top_document=sections["top_document"].toDF("item", "figure"),
        top_keyword=sections["top_keyword"].toDF("item", "figure"),
        avg_keywords=sections["avg_keywords"].toDF("figure"),
        min_score=sections["score_range"].select(col("min_score").alias("figure")),
        max_score=sections["score_range"].select(col("max_score").alias("figure")),
    )
    return metrics.select("section", "item", "figure")


def keyword_quality_report(keywords: DataFrame, report: Warehouse) -> DataFrame:
    """Write and return a single row of keyword quality metrics."""
    return report["keyword_quality"].replace(keyword_quality.quality_summary(keywords))
