import random
from collections import Counter

import pytest

from shelfmark.llm.mixing import Budget, assign_cyclic_weights, mix_documents, mix_plan
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import documents

WEIGHT_SCHEMA = "source string, weight double"


def test_source_totals_approximate_targets_regardless_of_partitioning(
    spark, request, configure
):
    rng = random.Random(9)
    doc_counts = {
        "hot": 600,
        "B": 150,
        "a": 4,
        "é": 55,
        "\U0001f4da": 90,
        "￿": 40,
        None: 70,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w\t" * rng.randint(0, 40), None, source)
        for n, source in enumerate(sources)
    ]
    rows.append((-1, None, None, "silent"))
    docs_df = documents(spark, rows)
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(brute_force.split_words(text))

    plan_rows = mix_plan(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))).collect()
    targets = brute_force.compute_mixture_targets(word_counts)
    expected = [
        (
            n,
            len(brute_force.split_words(text)),
            word_counts[source],
            float(targets[source]),
        )
        for n, text, _, source in rows
    ]
    assert_rows_equal([row[:4] for row in plan_rows], expected)
    assert all(
        row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in plan_rows
    )
    assert 0 <= word_counts.total() - sum(row.taken for row in plan_rows) < 40
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan_rows if row.source == source) - target)
            < 40
        )

    request.getfixturevalue("large_scale")
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(
        mix_plan(docs_df.repartition(5), assign_cyclic_weights(docs_df, (1, 2, 3))),
        plan_rows,
    )


def test_every_prefix_of_mix_matches_source_weights(spark):
    docs_df = documents(
        spark, [(n, "one two", None, "big" if n < 150 else "small") for n in range(200)]
    )
    mixed_df = mix_documents(
        docs_df, make_df(spark, [("big", 1.0), ("small", 3.0)], WEIGHT_SCHEMA)
    )
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and len(mixed_rows) == 200
    assert all(
        abs(sum(row.source == "big" for row in mixed_rows[:end]) - end / 4) <= 1
        for end in range(200)
    )
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source == "small").values()
    ) == {3}
    assert max(row.doc_id for row in mixed_rows if row.source == "big") > 50


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b", None, None)] * 2 + [
        (None, "w " * 200_000, None, None),
        (2, None),
        (3, "a", None, "unweighted"),
    ]
    plan_df = mix_plan(
        documents(spark, rows),
        make_df(spark, [(None, 1.0), ("absent", 5.0)], WEIGHT_SCHEMA),
        Budget(10, 2),
    )
    assert_rows_equal(
        plan_df.select("doc_id", "taken"),
        [(1, 4), (1, 4), (None, 400_000), (2, 0), (3, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert_rows_equal(mix_plan(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))), [])


def test_rejects_invalid_budget():
    with pytest.raises(ValueError):
        Budget(max_epochs=0)
