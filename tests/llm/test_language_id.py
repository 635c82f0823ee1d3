import random
import statistics
import zlib

import pytest

from shelfmark.llm import language_id, queries
from shelfmark.llm.language_id import (
    identify_languages,
    filter_known_languages,
    learn_profiles,
)
from tests.comparing import assert_rows_equal, read_table_rows
from tests.llm import brute_force
from tests.llm.building import documents, make_random_text


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    assert (
        statistics.fmean(
            row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a",
        "It's 2 É-cole,\nİ 漢字!",
        make_random_text(random.Random(1), 60_000, "abc"),
    ],
    ids=len,
)
def test_ngram_counts_match_brute_force(text):
    _, counts = language_id._count_ngrams(text, language_id._build_letter_mask())
    assert sorted(counts) == sorted(brute_force.ngram_counts(text).values())


def test_score_uses_out_of_place_distance(spark):
    profiles = learn_profiles(documents(spark, [(1, "abracadabra", "xx")]), size=10)
    ranked_ngrams = profiles.grams[profiles.rank_of.argsort()]
    assert profiles.nearest(ranked_ngrams) == ("xx", 1.0)
    swapped_and_unknown = ranked_ngrams[[2, 1, 0, 3]] + [0, 0, 0, 999]
    assert profiles.nearest(swapped_and_unknown) == (
        "xx",
        pytest.approx(1 - (2 + 0 + 2 + 10) / 40),
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    text_a = make_random_text(rng, 300, "abcd")
    text_z = make_random_text(rng, 300, "wxyz")
    training_rows = [
        (1, text_a, "b"),
        (2, text_a, "a"),
        (3, text_z, "z"),
        (4, text_z, None),
        (5, None, "n"),
        (6, "42", "n"),
    ]
    profiles = learn_profiles(documents(spark, training_rows))
    mostly_z = f"{text_a} " * 10 + f"{text_z} " * 200
    rows = [
        (1, None),
        (2, ""),
        (3, "12 - 3!"),
        (4, text_a),
        (4, text_a),
        (None, text_z),
        (5, mostly_z),
        (6, "漢字"),
    ]
    docs_df = documents(spark, rows)
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "a"),
        (4, "a"),
        (None, "z"),
        (5, "z"),
        (6, "a"),
    ]
    assert_rows_equal(identify_languages(docs_df, profiles).drop("score"), expected)
    assert_rows_equal(
        filter_known_languages(docs_df, profiles), documents(spark, rows[3:7])
    )


def test_empty_training_set_yields_undetermined_language(spark):
    profiles = learn_profiles(documents(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, {1: "text"}), profiles), [(1, "und", 0.0)]
    )
    assert_rows_equal(identify_languages(documents(spark, []), profiles), [])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        learn_profiles(
            documents(spark, [(n, "some text", str(n)) for n in range(3)]),
            size=5,
            max_languages=2,
        )
