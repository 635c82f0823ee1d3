"""Tests for column expressions on hand-picked values. The corrupted strings are synthetic."""

import random
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import lit

from shelfmark.functions import authors, dates, encodings, ratios, text
from shelfmark.functions.folding import normalize_text
from shelfmark.functions.missing import Rule, is_missing
from tests import brute_force
from tests.building import DATES, make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates expressions on column ``v`` and maps each input value to its results."""

    def run(values, *expressions, data_type="string"):
        rows = (
            make_df(spark, [(value,) for value in values], f"v {data_type}")
            .select("v", *expressions)
            .collect()
        )
        return {
            row[0]: row[1] if len(expressions) == 1 else tuple(row[1:]) for row in rows
        }

    return run


def test_year_extraction_and_date_format_labels(evaluate):
    expected = {
        "2001": (2001, "YYYY", "YYYY", "YYYY"),
        "2001-3": (2001, "YYYY-M", "YYYY-M", "YYYY-M"),
        "2001-11": (2001, "YYYY-MM-DD", "YYYY-MM-DD", "YYYY-MM"),
        "2001-3-7": (2001, "other", "YYYY-X", "YYYY-M-D"),
        "~2001-3-7": (None, "YYYY-M-D", "YYYY-M-D", "other"),
        "2001-3-27": (2001, "YYYY-M-DD", "YYYY-M-DD", "YYYY-M-DD"),
        "2001-11-7": (2001, "YYYY-MM-D", "YYYY-MM-D", "YYYY-MM-D"),
        "2001-13-45": (2001, "YYYY-MM-DD", "YYYY-MM-DD", "YYYY-MM-DD"),
        "2001-Spring": (2001, "other", "YYYY-X", "other"),
        "20011127": (2001, "other", "other", "other"),
        "0000": (0, "YYYY", "YYYY", "YYYY"),
        " 2001": (None, "YYYY", "YYYY", "YYYY"),
        "2001\n": (2001, "other", "other", "other"),
        **dict.fromkeys(
            ["/s2001", "May 2001", "２００１", "-200", "", None],
            (None, "other", "other", "other"),
        ),
    }
    label = dates.date_format_label
    labels = label("v"), label("v", catch_all=True), label("v", corrected=True)
    assert evaluate(expected, dates.extract_year("v"), *labels) == expected


def test_extract_year_optionally_trims_leading_whitespace(evaluate):
    expected = {" 2001": 2001, "\t\n2001-3": 2001, "x 2001": None}
    assert evaluate(expected, dates.extract_year("v", trim=True)) == expected


@pytest.mark.parametrize(
    "first, last",
    [(2003, 2023), (2010, 2019), (0, 9999), (-5, 1), (1600, 12000), (2020, 2010)],
)
def test_string_range_filter_matches_numeric_year_filter(evaluate, first, last):
    years = {value: brute_force.extract_year(value) for value in DATES}
    expected = {
        value: year is not None and first <= year <= last
        for value, year in years.items()
    }
    assert evaluate(DATES, dates.is_in_year_range("v", first, last)) == expected


def test_to_iso_date_preserves_precision_and_is_idempotent(evaluate):
    expected = {
        " 2001-3-7 ": "2001-03-07",
        "2000-2-29": "2000-02-29",
        "1900-2-29": "1900",
        "1582-10-10": "1582-10-10",
        "0001-1": "0001-01",
        "2001-13": "2001",
        "2001-3-7\n": "2001",
        "2001-3-7 noon": "2001",
        "0000-1-1": None,
        "May 2001": None,
        None: None,
    }
    assert evaluate(expected, dates.to_iso_date("v")) == expected
    assert all(
        value == result
        for value, result in evaluate(expected.values(), dates.to_iso_date("v")).items()
    )


def test_missing_values(evaluate):
    string_cases = dict.fromkeys(["", "N/A", "blank", "-1"], (True, True)) | {
        None: (False, True)
    }
    string_cases |= dict.fromkeys(["n/a", " ", "Blank", "N/A "], (False, False))
    assert (
        evaluate(string_cases, is_missing("v"), is_missing("v", null_is_missing=True))
        == string_cases
    )
    numeric_cases = {
        -1: (True, True, False),
        0: (False, False, False),
        None: (False, True, True),
    }
    rules = (
        is_missing("v", Rule.NEGATIVE),
        is_missing("v", Rule.NEGATIVE, True),
        is_missing("v", Rule.NULL),
    )
    assert evaluate(numeric_cases, *rules, data_type="int") == numeric_cases


def test_author_list_parsing_and_validation(evaluate):
    expected = {
        "A; B": (2, ["A", " B"], True, True),
        "É;;B;": (4, ["É", "", "B", ""], True, True),
        "Quill, A.": (1, ["Quill, A."], True, False),
        "A;...": (2, ["A", "..."], True, False),
        "": (1, [""], True, False),
        None: (1, None, None, None),
    }
    validity_checks = authors.is_valid_author_list(
        "v", strict=False
    ), authors.is_valid_author_list("v")
    assert (
        evaluate(
            expected,
            authors.author_count("v"),
            authors.split_authors("v"),
            *validity_checks,
        )
        == expected
    )


def test_pattern_matching_and_alias_recoding(evaluate):
    expected = {
        "Atlas B": (False, True, "Atlas"),
        "Atlas": (False, True, "A"),
        "ATLAS": (True, True, "ATLAS"),
    }
    expected[None] = (None, None, None)
    patterns = ["%ATLAS%", "x_"]
    recoded = text.recode("v", {"Atlas B": "Atlas", "Atlas": "A"})
    matches = text.like_any("v", patterns), text.like_any("v", patterns, upper=True)
    assert evaluate(expected, *matches, recoded) == expected


@contextmanager
def turkish_jvm(spark) -> Iterator[None]:
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        yield
    finally:
        locale.setDefault(original_locale)


def test_case_mapping_is_locale_independent(spark, evaluate):
    expected = {"IÉ i": ("ié i", "IÉ I"), "İß ΟΔΟΣ": ("i̇ß οδος", "İSS ΟΔΟΣ")}
    with turkish_jvm(spark):
        assert (
            evaluate(expected, text.lower_case("v"), text.upper_case("v")) == expected
        )


def test_whitespace_stripping_and_text_normalization(evaluate):
    expected = {
        " \tRevue  Numérique ²\n": ("Revue  Numérique ²", "revuenumerique²"),
        "_?": ("_?", ""),
        None: (None, None),
    }
    assert (
        evaluate(expected, text.strip_white_space("v"), normalize_text("v")) == expected
    )


def test_encoding_labels(evaluate):
    expected = {
        None: None,
        "": None,
        "N/A\t\n": "ascii",
        "Étude": "utf-8",
        "SÃO": "utf-8",
        "\U0001f4da": "utf-8",
    }
    expected |= {
        "NumÃ©ro": "mojibake",
        "itâ€™s": "mojibake",
        "Â\x80": "mojibake",
        "Ã©�": "replacement",
    }
    assert evaluate(expected, encodings.detect_encoding("v")) == expected


def test_mojibake_repair_matches_python_codecs(evaluate):
    rng = random.Random(3)
    boundary_bytes = [
        0x41,
        0x80,
        0x81,
        0x8F,
        0x90,
        0x9F,
        0xA0,
        0xBF,
        0xC0,
        0xC2,
        0xDF,
        0xE0,
        0xED,
        0xEF,
        0xF0,
        0xF4,
        0xF5,
    ]
    sequences = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(1, 4))) for _ in range(4000)
    ]
    sequences += [word.encode() for word in ("é", "“quoted”", "\U0001f4da", "Ã©", "漢")]
    as_latin_1 = [sequence.decode("latin-1") for sequence in sequences]
    as_cp1252 = [
        re.sub(
            "[\x80-\x9f]",
            lambda match: match[0].encode("latin-1").decode("cp1252", "ignore")
            or match[0],
            value,
        )
        for value in as_latin_1
    ]
    expected = {
        value: brute_force.repair_mojibake(value)
        for value in [*as_latin_1, *as_cp1252, "Ã© 漢", "", None]
    }
    assert sum(value is not None for value in expected.values()) > 30
    assert evaluate(expected, encodings.repaired_mojibake("v")) == expected


def test_percent_rounds_half_to_even(evaluate):
    expected = {25: (0.12, None), 27: (0.14, None), 109: (0.54, None), 201: (1.0, None)}
    expressions = ratios.percent("v", lit(20_000), 2), ratios.ratio("v", lit(0))
    assert evaluate(expected, *expressions, data_type="int") == expected
