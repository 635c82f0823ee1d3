"""All addresses, numbers and identifiers in these tests are synthetic."""

import hashlib
import random

from shelfmark.llm import queries
from shelfmark.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_KINDS,
    BootstrapConfig,
    find_personal_data,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, read_table_rows
from tests.llm import brute_force
from tests.llm.building import documents


def collect_discovered_values(spark, texts, **options):
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    }


def test_query_hashes_and_preserves_seed_spans(spark, sample_dir):
    seed_spans = {
        row["doc_id"]: brute_force.find_seed_spans(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(seed_spans)
    for row in rows:
        serialised = ",".join(
            ":".join(map(str, span)) for span in seed_spans[row.doc_id]
        )
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
        assert all(row[f"n_{kind}"] == serialised.count(kind) for kind in SEED_KINDS)


def test_seed_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(10)
    fragments = [
        "a@b.co",
        "+x@y.z",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "😀",
        "é",
    ]
    texts = [
        "".join(rng.choices([*fragments, *" \n.-@_0"], k=rng.randint(1, 12)))
        for _ in range(1500)
    ]
    texts += [
        None,
        "",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "0" * 30 + ".1.1.1",
        "x@y.z " * 20_000,
    ]
    rows = [*enumerate(texts), (None, fragments[0]), (None, fragments[2])]
    docs_df = documents(spark, [*rows, *rows[:9], (-1, "7" * 1_000_000)])
    result_df = find_personal_data(docs_df, bootstrap=BootstrapConfig(rounds=0))
    actual = [
        (row.doc_id, [span[:3] for span in row.spans]) for row in result_df.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (-1, []),
            *((doc_id, brute_force.find_seed_spans(text)) for doc_id, text in rows),
        ],
    )


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark, large_scale):
    first_round_values = [f"AB-{n}7301" for n in range(9)]
    later_round_value = "ZZ/90210"
    texts = [f"Please contact user{n}@example.org" for n in range(400)] + [
        f"Kindly contact {value}" for value in first_round_values
    ]
    texts += [
        f"Member no. {value}" for value in (*first_round_values, later_round_value)
    ]
    texts += [f"Printed in 19{n}-2001" for n in range(10, 30)] + [
        "Hosted in 10.1.2.3"
    ] * 99
    texts += ["Please contact support"]
    assert collect_discovered_values(
        spark, texts, bootstrap=BootstrapConfig(rounds=1)
    ) == set(first_round_values)
    assert collect_discovered_values(spark, texts) == {
        *first_round_values,
        later_round_value,
    }


def test_known_identifiers_are_used_as_seeds(spark):
    values = [f"P{n}884422" for n in range(10)]
    known_df = make_df(spark, zip(values[:9]), "value string")
    assert collect_discovered_values(
        spark, [f"Passport: {value}" for value in values], known=known_df
    ) == set(values)


def test_trusted_pattern_discovers_usernames_and_grouped_numbers(spark):
    values = [
        "jdoe_77",
        "123 45 6789",
        "@jdoe",
        "j_doe",
        "jane.doe",
        "XX00 1234 5678",
        "4821",
    ]
    texts = [f"Please contact {value} today" for value in values] + [
        "Ask jdoe_77",
        "Page 4821",
        "Ask jroe_78",
    ]
    texts += [f"Please contact user{n}@example.org" for n in range(10)]
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    spans = [
        (row.doc_id, span)
        for row in rows
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    ]
    assert_rows_equal(
        [(doc_id, texts[doc_id][span.start : span.end]) for doc_id, span in spans],
        enumerate([*values, "jdoe_77"]),
    )


def test_known_values_in_any_format_are_detected_and_seed_patterns(spark):
    values = ["jdoe_77", "123 45 6789", "jdoe", "Zoë Marsh", "(07) 12", "a\\E*b", "7"]
    texts = [f"😀 Login: {value}." for value in (*values, "jroe_78")] + [
        "Ask xjane and janet"
    ]
    known_df = make_df(spark, zip([*values, "jane", "", None]), "value string")
    assert collect_discovered_values(spark, texts, known=known_df) == {
        *values,
        "jroe_78",
    }


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_personal_data(documents(spark, [])), [])
