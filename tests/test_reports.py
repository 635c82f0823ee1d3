"""Tests for the output tables written by the report jobs."""

import pytest
from pyspark.sql import DataFrameWriter

from shelfmark.queries import keywords, metadata_quality, publications
from tests.comparing import assert_matches_sql, get_physical_plan


def column(table, name):
    return [row[name] for row in table.read().collect()]


def test_metadata_statistics_sections(spark, sample_dir, warehouse):
    publications.metadata_statistics_report(spark, sample_dir, warehouse.folder)
    for section, sql in {
        "per_year": publications.PUBLICATIONS_PER_YEAR_SQL,
        "per_journal": publications.PUBLICATIONS_PER_JOURNAL_SQL,
        "per_journal_year": publications.PUBLICATIONS_PER_JOURNAL_YEAR_SQL,
        "most_authored": publications.MOST_AUTHORED_SQL,
    }.items():
        assert_matches_sql(warehouse[section].read(), sql, sample_dir)
    assert [
        warehouse[f"{name}_preview"].read().count()
        for name in ("merged", "recent", "clean")
    ] == [10, 100, 100]
    *years, last = column(warehouse["per_year"], "year")
    assert years == sorted(years) and last is None
    for section in ("per_journal", "per_journal_year"):
        counts = column(warehouse[section], "publications")
        assert counts == sorted(counts, reverse=True)


def test_metadata_quality_sections(spark, sample_dir, warehouse):
    metadata_quality.metadata_quality_report(spark, sample_dir, warehouse.folder)
    metadata_quality.top_uncaptured_dates(spark, sample_dir, warehouse.folder)
    for section, sql in {
        "date_formats": metadata_quality.DATE_FORMAT_COUNTS_SQL,
        "top_uncaptured_dates": metadata_quality.TOP_UNCAPTURED_DATES_SQL,
        "uncaptured_dates": metadata_quality.UNCAPTURED_DATES_SQL,
        "encodings": metadata_quality.ENCODING_AUDIT_SQL,
    }.items():
        assert_matches_sql(warehouse[section].read(), sql, sample_dir)
    row_counts = [
        warehouse[name].read().count()
        for name in ("missing", "duplicate", "multi_row", "invalid_date")
    ]
    assert row_counts == [21, 1, 1, 1]
    assert 0 < warehouse["missing_journal_rows"].read().count() <= 1000


def test_keyword_statistics_sections(spark, sample_dir, warehouse):
    keywords.keyword_statistics_report(spark, sample_dir, warehouse.folder)
    for section, column_name, sql in (
        ("score_distribution", "keyword_score", keywords.SCORE_DISTRIBUTION_SQL),
        ("token_distribution", "keyword_tokens", keywords.TOKEN_DISTRIBUTION_SQL),
    ):
        assert_matches_sql(warehouse[section].read(), sql, sample_dir)
        *values, last = column(warehouse[section], column_name)
        assert values == sorted(values) and last is None


@pytest.mark.parametrize(
    "query, table, most",
    [
        (keywords.keyword_statistics_report, "pub_keywords", 4),
        (metadata_quality.metadata_quality_report, "pub_metadata", 4),
        (metadata_quality.date_quality_audit, "pub_metadata", 1),
    ],
)
def test_report_sections_share_table_scans(
    spark, sample_dir, configure, monkeypatch, query, table, most
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(query(spark, sample_dir)))
    assert 0 < "".join(plans).count(f"{table}.parquet") <= most
