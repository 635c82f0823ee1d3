"""Tests that compare approximate results with exact values."""

import bisect
from collections import Counter, defaultdict

import pytest

from shelfmark.operators import charsets, estimates
from shelfmark.queries import estimates as queries
from shelfmark.queries.metadata_quality import charset_detection
from shelfmark.schemas import TEXT_COLUMNS
from shelfmark.sources.collection import Collection
from tests import brute_force
from tests.building import make_df, make_metadata_df
from tests.comparing import assert_rows_equal, read_table_rows


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = queries.approx_key_uniqueness(spark, data_dir).collect()
    assert len(rows) == 7
    for table, column, non_null_rows, estimate in rows:
        values = [
            row[column]
            for row in read_table_rows(data_dir, table)
            if row[column] is not None
        ]
        assert non_null_rows == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.02)


def test_approx_authors_per_journal_are_within_tolerance(spark, data_dir):
    authors_by_group = defaultdict(list)
    for row in read_table_rows(data_dir, "pub_metadata"):
        journal = row["journal"]
        year = brute_force.extract_year(row["pub_date"])
        if journal not in brute_force.MISSING_VALUES and year is not None:
            for group in (
                ("journal_year", journal, year),
                ("journal", journal, None),
                ("all", None, None),
            ):
                authors_by_group[group].append(
                    brute_force.parse_author_names(row["author"])
                )
    rows = queries.approx_journal_authors(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [
            (*group, len(author_lists))
            for group, author_lists in authors_by_group.items()
        ],
    )
    for row in rows:
        assert row.approx_authors == pytest.approx(
            len(set().union(*authors_by_group[row[:3]])), rel=0.06
        )


def test_approx_score_percentiles_are_within_rank_error(spark, data_dir):
    scores_by_length = defaultdict(list)
    for row in read_table_rows(data_dir, "pub_keywords"):
        if row["keyword_score"] is not None and row["keyword_score"] >= 0:
            bisect.insort(scores_by_length[row["keyword_tokens"]], row["keyword_score"])
    rows = queries.approx_score_quantiles(spark, data_dir).collect()
    expected = [
        (n_tokens, percentile, len(scores))
        for n_tokens, scores in scores_by_length.items()
        for percentile in estimates.PERCENTILES
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for n_tokens, percentile, n, score in rows:
        lower_rank = bisect.bisect_left(scores_by_length[n_tokens], score)
        upper_rank = bisect.bisect_right(scores_by_length[n_tokens], score)
        assert (
            lower_rank < upper_rank
            and lower_rank - 1 - n / 1000
            <= percentile / 100 * n
            <= upper_rank + 1 + n / 1000
        )


@pytest.mark.parametrize("tasks", [1, 3])
def test_approx_frequent_keywords_are_within_error_bounds(spark, data_dir, tasks):
    exact_counts = Counter(
        row["keywords"]
        for row in read_table_rows(data_dir, "pub_keywords")
        if row["keywords"] is not None
    )
    total = exact_counts.total()
    rows = estimates.approx_frequent_keywords(
        Collection(spark, data_dir).keywords.repartition(tasks)
    ).collect()
    assert {row.keywords for row in rows} >= {
        phrase for phrase, count in exact_counts.items() if count >= total / 1000
    }
    for phrase, count, total_rows in rows:
        assert (
            total_rows == total
            and exact_counts[phrase] >= 0.75 * total / 1000
            and 0 <= exact_counts[phrase] - count <= total / 4000
        )


# Synthetic titles that the test deliberately decodes with the wrong charset.
ENCODING_BY_TEXT = {
    "Исследование свойств тонких плёнок": "windows-1251",
    "О теории чисел и её приложениях": "koi8-r",
    "Μελέτη της ιστορίας των επιστημών": "windows-1253",
    "Właściwości materiałów złożonych": "windows-1250",
    "Işığın kırılması üzerine çalışmalar": "windows-1254",
    "Étude des propriétés électriques": "utf-8",
}


def test_detects_source_charset_of_mojibake(spark):
    expected = [
        (title.encode(encoding).decode("cp1252"), encoding, True)
        for title, encoding in ENCODING_BY_TEXT.items()
    ]
    cp1252_titles = [
        "Étude à l'été",
        "Größe über 5 cm³",
        "São João",
        "Søren Ångström",
        "“Quoted” – ±3 °C",
        "Þórður Ævar",
    ]
    expected += [(title, "windows-1252", False) for title in cp1252_titles]
    expected += [
        ("Plain", "ascii", False),
        ("漢字 é", "utf-8", False),
        ("Lost �", "unknown", True),
    ]
    metadata_df = make_metadata_df(
        spark, [{"title": title, "author": ""} for title, _, _ in expected]
    ).coalesce(1)
    assert_rows_equal(
        charsets.detect_charsets(metadata_df).select("value", "charset", "misread"),
        expected,
    )


def test_detected_charsets_agree_with_manual_labels(spark, sample_dir):
    titles_df = spark.read.parquet(f"{sample_dir}/legacy_titles.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/charset_labels.parquet")
    predictions = (
        charsets.detect_charsets(titles_df, ["title"])
        .join(labels_df.toDF("dkey", "label"), "dkey")
        .collect()
    )
    assert len(predictions) > 500 and sum(
        row.charset == row.label for row in predictions
    ) > 0.85 * len(predictions)


def test_detects_charset_of_undecoded_bytes(spark):
    raw_df = make_df(
        spark,
        [("k", "Теория чисел".encode("windows-1251"))],
        "dkey string, title binary",
    )
    detected_df = charsets.detect_charsets(
        raw_df.selectExpr("dkey", "string(title) AS title"), ["title"]
    )
    assert_rows_equal(detected_df.select("charset"), [("windows-1251",)])


def test_assigns_one_charset_per_non_empty_value(spark, data_dir):
    metadata = read_table_rows(data_dir, "pub_metadata")
    totals_df = (
        charset_detection(spark, data_dir).groupBy("column_name").sum("n", "proportion")
    )
    assert_rows_equal(
        totals_df,
        [
            (name, sum(bool(row[name]) for row in metadata), 1.0)
            for name in TEXT_COLUMNS
        ],
    )
