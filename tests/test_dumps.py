"""Tests for parsing dump lines and loading staged chunks. The corrupt lines are synthetic."""

import itertools
import random
import re
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from shelfmark.schemas import DUMP_LINES_SCHEMA, KEYWORDS_SCHEMA, METADATA_SCHEMA
from shelfmark.sources.dumps import (
    parse_dump_records,
    read_dump,
    read_lines,
    rejected_lines,
)
from shelfmark.sources.stage import load_typed_chunks
from tests import brute_force
from tests.building import (
    MALFORMED_FIELDS,
    make_dump_file,
    dump_line,
    make_df,
    wrap_dump_lines,
    number_lines,
    write_files,
)
from tests.comparing import assert_rows_equal, get_physical_plan, read_table_rows


def parse_dump_lines(spark, lines, schema=KEYWORDS_SCHEMA):
    lines_df = make_df(spark, number_lines({"a.sql": lines}), DUMP_LINES_SCHEMA)
    return SimpleNamespace(
        records=parse_dump_records(lines_df, schema),
        rejects=rejected_lines(lines_df, schema),
    )


def test_parses_nulls_empty_strings_and_escapes_and_rejects_malformed_lines(spark):
    lines = [
        "k1\tRed Widget\t red \t2\t0.03125\t1\t2021-03-04",
        "k2\t\t\\N\t0\t1e-05\t-1\t\\N",
        "k3\ta\\tb\tc\\\\td\\q\\\t1\t5\t1\t0001-01-01",
        "k4\ttoo few fields",
        "k5\ta\ta\t1\tNaN\t\t2021-03-04",
    ]
    result = parse_dump_lines(spark, wrap_dump_lines(lines))
    assert_rows_equal(
        result.records,
        [
            ("k1", "Red Widget", " red ", 2, 0.03125, 1, date(2021, 3, 4)),
            ("k2", "", None, 0, 1e-05, -1, None),
            ("k3", "a\tb", "c\\td\\q\\", 1, 5.0, 1, date(1, 1, 1)),
        ],
    )
    rejects_df = result.rejects.select(
        "line_no", "field_count", "reason", "column_name"
    )
    assert_rows_equal(
        rejects_df, [(7, 2, "field_count", None), (8, 7, "bad_value", "keyword_score")]
    )


def test_escape_sequences_are_decoded_left_to_right(spark):
    schema = StructType.fromDDL("first string, second string")
    fields = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("\\tnN.", repeat=length)
    ]
    lines = [f"{field}\t\\r\\b\\f\\v{field}" for field in fields]
    assert_rows_equal(
        parse_dump_lines(spark, lines, schema).records,
        brute_force.parse_dump(lines, schema)[0],
    )


def test_numbers_and_dates_are_parsed_strictly(spark):
    edge_cases = [
        "-0",
        "007",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1.",
        ".5",
        "1E+3",
        "1e",
        "1d",
        "0x1",
        "Infinity",
    ]
    edge_cases += [
        "1e-999",
        "2024-02-29",
        "2024-2-9",
        "1582-10-10",
        "9999-12-31",
        "2024-02-29 ",
        "2024-02-29T00",
        "\\N",
        "\\n",
    ]
    edge_cases += [
        f"2023-{month:02}-{day:02}"
        for month in range(14)
        for day in (0, 1, 28, 29, 30, 31, 32)
    ]
    valid_fields = ["k", "a", "a", "1", "0.5", "1", "2022-01-01"]
    lines = [
        "\t".join([*valid_fields[:i], raw, *valid_fields[i + 1 :]])
        for raw in MALFORMED_FIELDS + edge_cases
        for i in range(3, 7)
    ]
    expected_records, expected_rejects = brute_force.parse_dump(lines, KEYWORDS_SCHEMA)
    assert_rows_equal(parse_dump_lines(spark, lines).records, expected_records)
    assert_rows_equal(
        parse_dump_lines(spark, lines).rejects.select("line_text"),
        zip(expected_rejects),
    )


def test_dump_round_trips_across_many_input_splits(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 50_000})
    rows = [tuple(row.values()) for row in read_table_rows(awkward_dir, "pub_metadata")]
    random.Random(1).shuffle(rows)
    dump_files = {
        f"slice_{part}.sql": make_dump_file(map(dump_line, rows[part::3]))
        for part in range(3)
    }
    records_df = read_dump(spark, write_files(tmp_path, dump_files), METADATA_SCHEMA)
    assert_rows_equal(records_df, rows)
    plan = get_physical_plan(records_df)
    assert plan.count("split(") == 1 and "Exchange" not in plan and "Python" not in plan
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_physical_plan(records_df, "codegen")
                ),
            )
        )
        < 8000
    )


def test_read_lines_splits_only_on_line_feeds_and_unescapes_file_names(spark, tmp_path):
    name = "a b+c%20é.sql"
    lines_df = read_lines(
        spark, write_files(tmp_path, {name: "one\r \r\ntwo".encode()})
    )
    assert_rows_equal(lines_df, [(name, "one\r \r"), (name, "two")])


def test_staged_columns_are_resolved_by_name(spark, tmp_path):
    row = dict(
        zip(
            KEYWORDS_SCHEMA.names,
            ["k", "A\\tb", "\\N", "2", "0.25", "1", "2022-03-04\n"],
        )
    )
    pq.write_table(
        pa.Table.from_pylist([{"extra": "x", **dict(reversed(row.items()))}]),
        tmp_path / "a.parquet.gz",
    )
    (tmp_path / "notes.txt").write_text("not a chunk")
    assert_rows_equal(
        load_typed_chunks(spark, str(tmp_path), KEYWORDS_SCHEMA),
        [("k", "A\tb", None, 2, 0.25, 1, date(2022, 3, 4))],
    )
