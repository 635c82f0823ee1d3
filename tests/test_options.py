"""Tests for operator options and ordering guarantees."""

from datetime import date

from shelfmark.operators import (
    cleaning,
    completeness,
    coverage,
    date_quality,
    keyword_quality,
    keyword_statistics,
    metadata_quality,
    publications,
    ranking,
    text_quality,
)
from shelfmark.queries.metadata_quality import missing_journal_rows
from shelfmark.sources.collection import create_entries, create_external_counts
from tests.building import make_df, key, make_keywords_df, make_metadata_df
from tests.comparing import assert_rows_equal, read_table_rows


def test_recent_window_ends_at_current_year_by_default(spark):
    current_year = date.today().year
    metadata = make_metadata_df(
        spark, [{"pub_date": str(current_year - age)} for age in (-1, 0, 0, 20, 21)]
    )
    assert_rows_equal(
        cleaning.recent_metadata(metadata).select("year"),
        [(current_year,), (current_year - 20,)],
    )


def test_union_slices_resolves_columns_by_position(spark):
    first = make_df(spark, [("a", "b")], "x string, y string")
    second = make_df(spark, [("a", "b")], "y string, x string")
    assert_rows_equal(cleaning.union_slices([first, second, first]), [("a", "b")] * 3)


def test_nulls_optionally_count_as_missing(spark):
    keywords = make_keywords_df(
        spark,
        [{"doc_count": -1, "keywords": ""}, {}, {}, {"doc_count": 0, "keywords": "a"}],
    )
    columns = (
        "pct_missing_keywords",
        "pct_missing_keyword_score",
        "pct_missing_doc_count",
    )
    assert_rows_equal(
        completeness.keyword_missing(keywords).select(*columns), [(25.0, 0.0, 50.0)]
    )
    assert_rows_equal(
        completeness.keyword_missing(keywords, True).select(*columns),
        [(75.0, 100.0, 75.0)],
    )
    metadata = make_metadata_df(
        spark, [{"journal": journal} for journal in ("N/A", None, "Atlas")]
    )
    assert [
        completeness.missing_journal_rows(metadata, 5, null_is_missing).count()
        for null_is_missing in (False, True)
    ] == [1, 2]


def test_missing_journal_sample_returns_input_rows_with_placeholder_journal(
    spark, data_dir
):
    rows = [
        row
        for row in read_table_rows(data_dir, "pub_metadata")
        if row["journal"] in ("", "N/A", "blank", "-1")
    ]
    expected = [[row[name] for name in completeness.INSPECTION_COLUMNS] for row in rows]
    assert_rows_equal(missing_journal_rows(spark, data_dir), expected)
    assert (
        completeness.missing_journal_rows(make_metadata_df(spark, rows), 7).count() == 7
    )


def test_keyword_inconsistency_is_case_sensitive_unless_fold_case_is_set(spark):
    keywords = make_keywords_df(
        spark,
        [
            (key(1), "Red", "red"),
            (key(1), "red", "blue"),
            ("short", None),
            (None, "a", "b"),
        ],
    )
    assert_rows_equal(keyword_quality.keyword_inconsistency(keywords), [(3, 100.0)])
    assert_rows_equal(
        keyword_quality.keyword_inconsistency(keywords, fold_case=True), [(2, 200 / 3)]
    )


def test_multi_row_share_reports_all_values_when_flag_is_none(spark):
    metadata = make_metadata_df(
        spark, [{"multi_row_flag": flag} for flag in ("multi-row", None, None)]
    )
    assert_rows_equal(
        metadata_quality.multi_row_share(metadata, flag=None),
        [("multi-row", 1, 33.33), (None, 2, 66.67)],
    )


def test_date_quality_with_trimming_and_explicit_total(spark):
    metadata = make_metadata_df(
        spark, [{"dkey": "k", "pub_date": value} for value in (" 2001", "2001", "soon")]
    )
    assert_rows_equal(date_quality.date_validity(metadata, trim=True), [(1, 2)])
    assert_rows_equal(
        date_quality.top_uncaptured_dates(metadata, total=3000), [("soon", 1, 0.0333)]
    )


def test_strict_counts_exclude_invalid_author_lists(spark):
    recent = make_metadata_df(
        spark,
        [{"author": authors, "journal": "J"} for authors in ("A;B", "A;Quill, C.")],
    )
    assert_rows_equal(
        publications.author_journal_counts(recent, strict=True),
        [("A", "J", 1, 1), ("B", "J", 1, 1)],
    )


def test_top_records_by_author_count_deduplicates_before_limit(spark):
    rows = [{"dkey": "big", "author": ";" * 50}] * 40
    rows += [{"dkey": f"k{size}", "author": ";" * size} for size in range(9)]
    top_records = publications.most_authored(make_metadata_df(spark, rows), 3).collect()
    assert [(row.dkey, row.author_count) for row in top_records] == [
        ("big", 51),
        ("k8", 9),
        ("k7", 8),
    ]


def test_journal_count_comparison_accepts_user_supplied_lists(spark):
    clean = make_metadata_df(
        spark,
        [
            {"journal": journal, "title": ""}
            for journal in ("Atlas", "Atlas. B", "Other")
        ],
    )
    internal_counts = coverage.merge_journal_aliases(
        coverage.journal_coverage(clean, create_entries(spark, ["ATLAS"])),
        {"Atlas. B": "Atlas"},
    )
    external_counts = create_external_counts(
        spark, [("Atlas", "40"), ("Absent", None)], "journal"
    )
    assert_rows_equal(
        coverage.compare_journal_counts(internal_counts, external_counts),
        [("Atlas", 2, 40), ("Absent", None, None)],
    )


def test_label_encodings_respects_limit(spark):
    metadata = make_metadata_df(spark, [{"title": "é"}] * 5)
    assert_rows_equal(
        text_quality.label_encodings(metadata, ["title"], limit=2), [("é", "utf-8")] * 2
    )


def test_nulls_sort_last(spark):
    clean = cleaning.clean_metadata(
        make_metadata_df(
            spark, [{"pub_date": value} for value in ("2001", None, "1999")]
        )
    )
    assert [
        row.year for row in publications.publications_per_year(clean).collect()
    ] == [1999, 2001, None]
    keywords = make_keywords_df(
        spark, [{"keyword_score": score} for score in (0.5, None, -1.0)]
    )
    assert keyword_statistics.score_distribution(keywords).collect() == [
        (-1.0, 1),
        (0.5, 1),
        (None, 0),
    ]


def test_distinct_preview_reads_past_leading_duplicates(spark):
    df = make_df(spark, [(0,)] * 500 + [(1,), (2,), (3,)], "v int")
    assert len(set(ranking.distinct_preview(df, 3).collect())) == 3
