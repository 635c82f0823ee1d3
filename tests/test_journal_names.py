"""Tests for journal name grouping and fuzzy matching against pure-Python reference implementations."""

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from shelfmark.operators import journals
from shelfmark.queries import journals as queries
from shelfmark.sources.collection import create_external_counts
from tests.brute_force import MISSING_VALUES, edit_distance
from tests.building import make_metadata_df
from tests.comparing import assert_rows_equal, read_table_rows


def test_spelling_groups(spark, data_dir):
    counts = Counter(
        row["journal"]
        for row in read_table_rows(data_dir, "pub_metadata")
        if row["journal"] not in MISSING_VALUES
    )
    groups = defaultdict(list)
    for name in counts:
        alphanumeric_chars = [
            char
            for char in unicodedata.normalize("NFD", name.lower())
            if unicodedata.category(char)[0] in "LN"
        ]
        groups["".join(alphanumeric_chars) or (name,)].append(name)
    expected = [
        (
            name,
            counts[name],
            min(group, key=lambda variant: (-counts[variant], variant)),
            sum(map(counts.get, group)),
        )
        for group in groups.values()
        for name in group
    ]
    assert_rows_equal(queries.journal_spelling_groups(spark, data_dir), expected)


def expected_fuzzy_matches(metadata, external_names, max_distance):
    title_counts = Counter()
    for row in metadata:
        if row["journal"] not in MISSING_VALUES:
            title_counts[row["journal"]] += row["title"] is not None
    for name in set(external_names):
        candidates = [
            (name, journal, edit_distance(name.lower(), journal.lower()), count)
            for journal, count in title_counts.items()
        ]
        yield from [match for match in candidates if match[2] <= max_distance] or [
            (name, None, None, None)
        ]


def test_external_matches(spark, data_dir):
    names = [row["journal"] for row in read_table_rows(data_dir, "external_journals")]
    expected = expected_fuzzy_matches(
        read_table_rows(data_dir, "pub_metadata"), names, 3
    )
    assert_rows_equal(queries.external_journal_matches(spark, data_dir), expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_fuzzy_matching_finds_all_names_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    names = [
        "".join(rng.choices("aAbİ\U0001f4da", k=rng.randint(0, 11))) for _ in range(300)
    ]
    metadata = [{"journal": name, "title": "t"} for name in names[30:]]
    external = create_external_counts(
        spark, [(name, 1) for name in names[:60]], "journal"
    )
    assert_rows_equal(
        journals.external_journal_matches(
            make_metadata_df(spark, metadata), external, max_distance
        ),
        expected_fuzzy_matches(metadata, names[:60], max_distance),
    )
