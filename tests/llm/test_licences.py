import random
import re
import textwrap

import pytest

from shelfmark.llm import queries
from shelfmark.llm.licence_templates import TEMPLATES
from shelfmark.llm.licences import scan_licences
from tests.comparing import assert_rows_equal, get_physical_plan, read_table_rows
from tests.llm import brute_force
from tests.llm.building import documents, apply_random_edits, make_random_text


def test_query_detects_licence_mentions(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].lower()
        for row in read_table_rows(sample_dir, "documents")
    }
    result_df = queries.document_licences(spark, sample_dir)
    expected = [
        (doc_id, "license" in text or "rights reserved" in text)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(result_df.selectExpr("doc_id", "licence IS NOT NULL"), expected)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(11)
    templates = [" ".join(template.split()) for _, template in TEMPLATES]
    notices = [
        apply_random_edits(rng, template, rng.randint(0, 1 + template.count(" ") // 7))
        for template in templates
    ]
    texts = [
        rng.choice([". ", "\n", " "]).join(
            [make_random_text(rng, rng.randint(0, 9)), notice]
        )
        for notice in notices
    ]
    expected = [
        (doc_id, *brute_force.match_licences(text, TEMPLATES, threshold))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        scan_licences(documents(spark, enumerate(texts)), threshold=threshold), expected
    )


def test_handles_edge_case_rows_and_similar_licences(spark):
    body = make_random_text(random.Random(12), 100_000)
    bsd_text = textwrap.fill(
        max((text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len), 40
    )
    rows = [
        (1, None, []),
        (2, "", []),
        (3, "A licensed plumber reserved all the rights to it.", []),
        (4, f"{body}\nRELEASED UNDER THE MIT LICENCE!", ["MIT"]),
        (5, f"{body}\n\n{bsd_text}\n\n{body}", ["BSD-3-Clause"]),
        (
            None,
            "Licensed under CC BY-NC 4.0. Hello. All rights reserved.",
            ["All-Rights-Reserved", "CC-BY-NC-4.0"],
        ),
        *[
            (
                6,
                "This work is licensed under the GNU General Public License, version 3.",
                ["GPL-3.0"],
            )
        ]
        * 2,
        (
            7,
            "This work is licensed under the GNU General Public License, version",
            ["GPL-2.0"],
        ),
    ]
    result_df = scan_licences(documents(spark, [row[:2] for row in rows]))
    assert_rows_equal(
        result_df.select("doc_id", "licences"), [row[::2] for row in rows]
    )


def test_detects_notices_across_line_breaks_in_long_texts(spark):
    def get_longest_template(licence):
        return " ".join(
            max((text for name, text in TEMPLATES if name == licence), key=len).split()
        )

    def format_as_paragraphs(licence):
        return re.sub(
            r" (?=\d\. |This software is)", "\n\n", get_longest_template(licence)
        )

    # The text surrounding these licence notices is synthetic.
    body = make_random_text(random.Random(13), 400)
    rows = [
        *(
            (f"\n\n{format_as_paragraphs(name)}\n\n", [name])
            for name in ("BSD-2-Clause", "BSD-3-Clause")
        ),
        *(
            (textwrap.fill(get_longest_template(name), 60), [name])
            for name in ("MIT", "GPL-2.0", "GPL-3.0", "LGPL-3.0")
        ),
        ("this project is licensed under the MIT License and", ["MIT"]),
        (
            "\nThis work is licensed under the GNU General Public License, version\n3",
            ["GPL-3.0"],
        ),
        (
            f"All rights reserved {get_longest_template('BSD-2-Clause')}",
            ["All-Rights-Reserved", "BSD-2-Clause"],
        ),
        (
            f"{get_longest_template('GPL-2.0')} {get_longest_template('GPL-3.0')}",
            ["GPL-2.0", "GPL-3.0"],
        ),
    ]
    result_df = scan_licences(
        documents(spark, enumerate(f"{body} {text} {body}" for text, _ in rows))
    )
    assert_rows_equal(
        result_df,
        [(doc_id, names[0], 1.0, names) for doc_id, (_, names) in enumerate(rows)],
    )


def test_empty_input_or_templates_return_no_matches(spark):
    assert_rows_equal(scan_licences(documents(spark, [])), [])
    assert_rows_equal(
        scan_licences(documents(spark, {1: "All rights reserved"}), []),
        [(1, None, None, [])],
    )
