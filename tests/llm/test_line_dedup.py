import random
import zlib

import pytest
from pyspark.sql.functions import count_distinct, xxhash64

from shelfmark.llm.line_dedup import LineSimilarity, dedup_lines, remove_duplicate_lines
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.building import documents, apply_random_edits, make_random_text


def test_connected_components_match_brute_force(spark, small_tiles):
    rng = random.Random(3)
    lines = [make_random_text(rng, rng.randint(1, 60)) for _ in range(40)] + [
        "Click here"
    ] * 60
    original = mutated = make_random_text(rng, 50)
    lines += [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(50)]
    lines += [mutated := apply_random_edits(rng, mutated, 1) for _ in range(15)]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)}
    result_df = dedup_lines(documents(spark, texts))
    assert_rows_equal(
        result_df.drop("removed_lines"), brute_force.deduplicate_lines(texts).items()
    )


def test_pairs_just_above_threshold_share_lsh_bucket(spark):
    rng = random.Random(4)
    originals = [make_random_text(rng, rng.choice([25, 50, 75])) for _ in range(1500)]
    pairs = [
        (line, apply_random_edits(rng, line, line.count(" ") // 24))
        for line in originals
    ]
    pairs = [
        pair
        for pair in pairs
        if 0.8 <= brute_force.jaccard(*map(brute_force.character_shingles, pair)) < 0.85
    ]
    lines_df = make_df(
        spark,
        [(n, line) for n, pair in enumerate(pairs) for line in pair],
        "line_hash long, line string",
    )
    postings_df = LineSimilarity().post(lines_df)
    collision_count_df = (
        postings_df.groupBy("line_hash", "bucket")
        .count()
        .filter("count > 1")
        .agg(count_distinct("line_hash"))
    )
    assert len(pairs) > 300 and collision_count_df.first()[0] >= 0.99 * len(pairs)
    assert "Python" not in get_physical_plan(postings_df)


@pytest.mark.parametrize(
    "chars, repeats, added",
    [(11, 1, 1), (15, 1, 2), (23, 1, 4), (39, 1, 8), (4, 100, 1)],
)
def test_lines_with_few_shingles_share_lsh_bucket_at_threshold(
    spark, chars, repeats, added
):
    rng = random.Random(6)
    originals = [make_random_text(rng, 20)[:chars] * repeats for _ in range(4000)]
    pairs = [(line, line + make_random_text(rng, 4)[:added]) for line in originals]
    pairs = [
        pair
        for pair in pairs
        if brute_force.jaccard(*map(brute_force.character_shingles, pair)) == 0.8
    ]
    lines_df = make_df(
        spark,
        [(n, line) for n, pair in enumerate(pairs) for line in pair],
        "line_hash long, line string",
    )
    collisions_df = (
        LineSimilarity()
        .post(lines_df)
        .groupBy("line_hash", "bucket")
        .count()
        .filter("count > 1")
    )
    assert len(pairs) > 3000 and collisions_df.select(
        "line_hash"
    ).distinct().count() >= 0.997 * len(pairs)


def test_band_contains_first_distinct_hashes_from_its_offset(spark):
    rng = random.Random(7)
    lines = [
        make_random_text(rng, 3000)[:length]
        for length in (70, 300, 2054, 2055, 2056, 4103, 9000)
    ]
    lines += [make_random_text(rng, 30) * repeats for repeats in (2, 3, 4, 60)]
    bands = []
    for line_id, line in enumerate(lines):
        hashes = {
            zlib.crc32(line[start : start + 8].encode("utf-16-be"))
            for start in range(len(line) - 7)
        }
        for band in range(12):
            bands.append(
                (
                    line_id,
                    band,
                    sorted(
                        hashes, key=lambda value: (value - band * 2**32 // 12) % 2**32
                    )[:4],
                )
            )
    expected_df = make_df(spark, bands, "line_hash long, band int, hashes array<long>")
    postings_df = LineSimilarity().post(
        make_df(spark, list(enumerate(lines)), "line_hash long, line string")
    )
    assert_rows_equal(
        postings_df, expected_df.select(xxhash64("band", "hashes"), "line_hash")
    )


def test_handles_edge_case_rows(spark):
    long_line = make_random_text(random.Random(5), 40_000)
    cases = [
        ((1, "a\n\n \na\nb\n"), "a\n\n \nb\n", [3]),
        ((1, "a\n\n \na\nb\n"), "a\n\n \nb\n", [3]),
        ((2, None), None, []),
        ((3, ""), "", []),
        ((4, "b\na"), "", [0, 1]),
        ((None, "😀\nb"), "😀", [1]),
        ((5, long_line), long_line, []),
        ((6, f"{long_line}!\nc"), "c", [0]),
        ((7, "ha" * 50 + "\n" + "ha" * 5000), "ha" * 50, [1]),
    ]
    result_df = dedup_lines(documents(spark, [row for row, _, _ in cases]))
    assert_rows_equal(
        result_df, [(row[0], text, removed_lines) for row, text, removed_lines in cases]
    )


def test_remove_duplicate_lines_preserves_columns_and_drops_emptied_documents(spark):
    docs_df = documents(
        spark,
        [
            (1, "same", "en", "a"),
            (2, "same\n", "en", "b"),
            (3, "same\nown", None, "c"),
            (4, None),
        ],
    )
    expected_df = documents(
        spark, [(1, "same", "en", "a"), (3, "own", None, "c"), (4, None)]
    )
    assert_rows_equal(remove_duplicate_lines(docs_df), expected_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(dedup_lines(documents(spark, [])), [])


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        LineSimilarity(threshold=0)
