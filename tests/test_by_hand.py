"""Small test cases with hand-computed expected results, independent of any reference SQL."""

import math
from datetime import date

from shelfmark.operators.cleaning import consolidate_records
from shelfmark.operators.deliveries import delivery_diff
from shelfmark.operators.metadata_quality import duplicate_groups, metadata_duplicates
from shelfmark.operators.phrases import journal_signature_keywords, keyword_cooccurrence
from tests.building import make_keywords_df, make_metadata_df
from tests.comparing import assert_rows_equal


def test_duplicates_differ_only_in_ignored_columns(spark):
    ignored_fields = dict.fromkeys(
        "meta_key doc_doi meta_doi doi_flag isbn doc_title meta_title".split(), "x"
    ) | {"raw_id": 1}
    text_columns = "dkey doi journal title doc_pub_date meta_pub_date pub_date author doc_author meta_author multi_row_flag"
    compared_fields = dict.fromkeys(text_columns.split(), "") | {
        "doc_size": 0,
        "insert_date": date(2022, 1, 1),
    }
    variants = [
        {"dkey": "k", name: value}
        for name, value in (ignored_fields | compared_fields).items()
    ]
    metadata_df = make_metadata_df(spark, [{"dkey": "k"}, {"dkey": "k"}, *variants])
    assert_rows_equal(
        duplicate_groups(metadata_df).select("dkey", "duplicate_count", "versions"),
        [("k", 9, 9)],
    )
    assert_rows_equal(metadata_duplicates(metadata_df), [(9,)])


def test_consolidation_keeps_latest_non_missing_values(spark):
    old_date = date(2022, 1, 1)
    new_date = date(2023, 1, 1)
    rows = [
        {
            "dkey": "k",
            "title": "Old",
            "doi": "10.1/old",
            "journal": "J",
            "insert_date": old_date,
        },
        {
            "dkey": "k",
            "title": "New B",
            "doi": "N/A",
            "journal": "J",
            "insert_date": new_date,
        },
        {"dkey": "k", "title": "New A", "insert_date": new_date},
        {"dkey": "k", "title": "Ageless", "author": "Only"},
        {"dkey": "blank", "title": "Nobody's"},
    ]
    assert_rows_equal(
        consolidate_records(make_metadata_df(spark, rows)),
        [("k", "New A", "10.1/old", "Only", "J", None, 4, 1)],
    )


def test_delivery_diff_marks_documents_new_changed_or_unchanged(spark):
    existing_df = make_metadata_df(
        spark,
        [{"dkey": dkey, "title": "T"} for dkey in ("same", "edited", "untouched")],
    )
    incoming_rows = [
        {"dkey": "same", "title": "T"},
        {"dkey": "edited", "title": "U"},
        {"dkey": "fresh"},
    ]
    diff_df = delivery_diff(existing_df, make_metadata_df(spark, incoming_rows))
    assert_rows_equal(
        diff_df.select("dkey", "status"),
        [("same", "unchanged"), ("edited", "changed"), ("fresh", "new")],
    )


def test_signature_keywords_are_ranked_by_tf_idf(spark):
    metadata_df = make_metadata_df(
        spark, [{"dkey": dkey, "journal": dkey[0]} for dkey in ("A1", "A2", "B1", "C1")]
    )
    doc_phrases = [
        ("A1", "moss"),
        ("A1", "moss"),
        ("A2", "moss"),
        ("A1", "data"),
        ("B1", "data"),
        ("C1", "data"),
    ]
    keywords_df = make_keywords_df(
        spark,
        [
            (dkey, None, phrase)
            for dkey, phrase in [*doc_phrases, ("B1", "fern"), ("C1", "fern")]
        ],
    )
    expected = [
        ("A", "moss", 2, 1, 2 * math.log(3)),
        *((journal, "fern", 1, 2, math.log(1.5)) for journal in "BC"),
    ]
    assert_rows_equal(
        journal_signature_keywords(keywords_df, metadata_df, n=1), expected
    )


def test_signatures_ignore_duplicates_and_missing_values_and_count_shared_documents_once(
    spark, any_scale
):
    doc_journals = [
        ("shared", "A"),
        ("shared", "B"),
        ("a", "A"),
        ("c", "C"),
        ("c", None),
        ("d", "N/A"),
        ("e", "E"),
    ]
    doc_journals += [(None, "F"), ("", "F")]
    doc_phrases = [("shared", "moss"), ("shared", "fern")] * 15 + [
        ("a", "moss"),
        ("c", "fern"),
        ("d", "moss"),
    ]
    doc_phrases += [("e", None), ("e", "blank"), (None, "moss"), ("", "moss")]
    metadata_df = make_metadata_df(
        spark,
        [{"dkey": dkey, "journal": journal} for dkey, journal in doc_journals * 2],
    )
    keywords_df = make_keywords_df(
        spark, [(dkey, None, phrase) for dkey, phrase in doc_phrases * 2]
    )
    expected = [
        ("A", "moss", 2, 2, 2 * math.log(1.5)),
        ("B", "moss", 1, 2, math.log(1.5)),
    ]
    expected += [(journal, "fern", 1, 3, 0.0) for journal in "ABC"]
    assert_rows_equal(journal_signature_keywords(keywords_df, metadata_df), expected)
    assert_rows_equal(
        journal_signature_keywords(keywords_df.filter("dkey IS NULL"), metadata_df), []
    )


def test_cooccurrence_counts_once_per_document_and_ignores_missing_keys(
    spark, any_scale
):
    doc_phrases = [
        (dkey, phrase)
        for dkey in ("a", "b", "c", "N/A", "", None)
        for phrase in ("fern", "moss", "", None)
    ]
    doc_phrases += [
        ("d", "fern"),
        ("e", "reed"),
        ("f", None),
        *(("a", f"rare {number}") for number in range(8)),
    ]
    keywords_df = make_keywords_df(
        spark, [(dkey, None, phrase) for dkey, phrase in doc_phrases * 2]
    )
    assert_rows_equal(
        keyword_cooccurrence(keywords_df), [("fern", "moss", 3, 3 * 5 / (4 * 3))]
    )
    assert_rows_equal(keyword_cooccurrence(keywords_df.filter("dkey IS NULL")), [])
