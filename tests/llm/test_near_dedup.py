import random

from shelfmark.llm import queries
from shelfmark.llm.near_dedup import (
    DocumentSimilarity,
    find_near_duplicates,
    remove_near_duplicates,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import documents, apply_random_edits, make_random_text


def test_query_matches_reference_sql(spark, sample_dir, matches_sql):
    matches_sql(
        queries.near_duplicate_documents(spark, sample_dir),
        queries.NEAR_DUPLICATE_DOCUMENTS_SQL,
    )


def test_connected_components_match_brute_force(spark, small_tiles):
    rng = random.Random(7)
    original, mutated, shared_suffix = (make_random_text(rng, 150) for _ in range(3))
    texts = [original] * 30 + [
        apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(60)
    ]
    texts += [mutated := apply_random_edits(rng, mutated, 3) for _ in range(12)]
    texts += [
        f"{make_random_text(rng, rng.randint(10, 200))} {shared_suffix}"
        for _ in range(40)
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    assert_rows_equal(
        find_near_duplicates(documents(spark, texts_by_id)),
        brute_force.near_duplicates(texts_by_id),
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    long_text = make_random_text(random.Random(8), 100_000)
    texts = {
        1: None,
        2: "",
        3: " \n\t",
        4: "One  two",
        5: "one\x0bTWO ",
        6: "É b",
        7: "é b",
        8: "one\xa0two",
    }
    texts |= {
        10: "a b c d e f g",
        11: "a b c d e f g h",
        12: "p q r s t u",
        13: "p q r s t u v",
    }
    texts |= {20: long_text, 21: f"{long_text} more", 22: "x " * 9, 23: "x " * 900}
    result_df = find_near_duplicates(
        documents(
            spark, [*texts.items(), (4, texts[4]), (None, "one two"), (None, "alone")]
        )
    )
    extra_expected_rows = [(4, 1, 4, True), (None, 1, 4, False), (None, 1, None, True)]
    assert_rows_equal(
        result_df, [*brute_force.near_duplicates(texts), *extra_expected_rows]
    )


def test_remove_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (2, "Same text", "en", "a"),
            (1, "same text", None, "b"),
            (3, None),
            (4, None),
        ],
    )
    assert_rows_equal(remove_near_duplicates(docs_df), docs_df.filter("doc_id != 2"))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_match_threshold_is_derived_from_miss_rate():
    assert (
        DocumentSimilarity(
            threshold=0.5, coordinates=4, miss_rate=5 / 16
        ).match_threshold
        == 2
    )
    assert DocumentSimilarity(threshold=1).match_threshold == 128
