"""Tests for table load and maintenance jobs, including reruns and failure recovery. Corrupt inputs are synthetic."""

import logging
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.operators import cleaning
from shelfmark.plans import (
    deliveries,
    derived_tables,
    keyword_loading,
    metadata_loading,
)
from shelfmark.queries import deliveries as delivery_queries
from shelfmark.queries import tables as table_queries
from shelfmark.schemas import (
    CLEAN_TABLE,
    KEYWORDS_SCHEMA,
    KEYWORD_TABLE,
    METADATA_SCHEMA,
    METADATA_TABLE,
    RECENT_TABLE,
    RECORD_COLUMNS,
    TEXT_COLUMNS,
)
from shelfmark.sources import files
from shelfmark.sources.collection import Collection
from shelfmark.sources.dumps import read_lines
from tests import brute_force
from tests.building import (
    make_dump_file,
    dump_line,
    key,
    make_metadata_line,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, read_table_rows
from tests.stopping import Stopped, fail_before_publish


@contextmanager
def stopped_at(table):
    with fail_before_publish(table), pytest.raises(Stopped):
        yield


@pytest.fixture
def downloads(awkward_dir):
    return {
        row["file_name"]: row["file_bytes"]
        for row in read_table_rows(awkward_dir, "dump_archives")
    }


def parse_downloads(downloads, suffix, schema):
    archives = {
        name: content for name, content in downloads.items() if name.endswith(suffix)
    }
    return {
        name: brute_force.parse_dump(brute_force.read_archive_lines(name, data), schema)
        for name, data in archives.items()
    }


def read_parquet_footers(df):
    return [
        pq.read_metadata(path.removeprefix("file://")) for path in files.input_paths(df)
    ]


def make_keyword_rows(count):
    return [(key(n), "A", "a", 1, n / 8, 1, date(2022, 1, 1)) for n in range(count)]


def test_metadata_build_is_idempotent(spark, downloads, warehouse, tmp_path):
    parsed = parse_downloads(downloads, ".tar.gz", METADATA_SCHEMA).values()
    records = [
        dict(zip(METADATA_SCHEMA.names, record))
        for archive_records, _ in parsed
        for record in archive_records
    ]
    rows_with_year = {
        (
            *(row[name] for name in RECORD_COLUMNS),
            brute_force.extract_year(row["pub_date"]) or 0,
        )
        for row in records
    }
    for _ in range(2):
        recent = metadata_loading.build_metadata(
            spark, write_files(tmp_path / "in", downloads), warehouse.folder, 2023
        )

    assert_rows_equal(
        recent, [row for row in rows_with_year if 2003 <= row[-1] <= 2023]
    )
    assert_rows_equal(
        Collection(spark, warehouse.folder).metadata, [row.values() for row in records]
    )
    assert warehouse[CLEAN_TABLE].read().count() == len(records)
    assert warehouse[METADATA_TABLE].current().layout.lookup_key == "dkey"
    quarantine = warehouse[metadata_loading.QUARANTINE_TABLE].read()
    assert_rows_equal(
        quarantine.select("line_text").dropna(),
        [(line,) for _, rejects in parsed for line in rejects],
    )
    unreadable = quarantine.filter("reason = 'unreadable_archive'").select("file_name")
    assert_rows_equal(
        unreadable, [("cut.tar.gz",), ("page.tar.gz",), ("nothing.tar.gz",)]
    )


@pytest.mark.parametrize(
    "stop", [metadata_loading.LOADED_TABLE, metadata_loading.LEDGER_TABLE]
)
def test_interrupted_load_resumes_without_duplicates(
    spark, downloads, warehouse, tmp_path, stop
):
    def load(*batch_args):
        return metadata_loading.load_new_archives(
            spark,
            write_files(tmp_path / "in", downloads),
            warehouse.folder,
            *batch_args,
        )

    assert load(2, 1) == 2
    with stopped_at(stop):
        load(4)
    assert [load(3), load(3)] == [4, 0]

    parsed = parse_downloads(downloads, ".tar.gz", METADATA_SCHEMA)
    expected = []
    for name, (records, rejects) in parsed.items():
        status = (
            "unreadable"
            if brute_force.extract_archive(name, downloads[name]) is None
            else "loaded"
        )
        expected.append(
            (
                name,
                status,
                len(records),
                len({record[0] for record in records} - {None}),
                len(rejects),
            )
        )
    assert_rows_equal(
        metadata_loading.archive_load_report(spark, warehouse.folder), expected
    )
    metadata_loading.publish_loaded_metadata(spark, warehouse.folder)
    assert_rows_equal(
        warehouse[METADATA_TABLE].read(),
        [record for records, _ in parsed.values() for record in records],
    )


def test_merge_slices_is_idempotent(spark, warehouse, tmp_path):
    line = make_metadata_line(dkey="k", raw_id=-1)
    slices = {
        "a.sql": make_dump_file([line, line]),
        "cut.sql": make_dump_file([line, line])[:-30],
        "none.sql": make_dump_file([]),
    }
    for _ in range(2):
        merged = metadata_loading.merge_slices(
            spark, write_files(tmp_path / "in", slices), warehouse.folder
        )
    assert_rows_equal(merged.select("dkey", "raw_id"), [("k", -1)] * 3)
    quarantine = warehouse[metadata_loading.QUARANTINE_TABLE].read()
    assert_rows_equal(
        quarantine.select("file_name", "reason"), [("cut.sql", "field_count")]
    )


def test_logs_dump_files_that_spark_treats_as_hidden(spark, tmp_path, caplog):
    read_lines(spark, write_files(tmp_path, {"a.sql": b"", "_b.sql": b""}))
    assert "_b.sql" in caplog.text


def test_keyword_build_recovers_after_interruption(
    spark, downloads, warehouse, tmp_path
):
    input_dir = write_files(tmp_path / "in", downloads)
    with stopped_at(KEYWORD_TABLE):
        keyword_loading.build_keywords(
            spark, input_dir, warehouse.folder, chunk_rows=1000
        )
    keywords = keyword_loading.build_keywords(
        spark, input_dir, warehouse.folder, chunk_rows=25
    )

    parsed = parse_downloads(downloads, ".zip", KEYWORDS_SCHEMA).values()
    assert_rows_equal(keywords, [record for records, _ in parsed for record in records])
    assert (
        max(
            footer.num_rows
            for footer in read_parquet_footers(
                warehouse[keyword_loading.CHUNK_TABLE].read()
            )
        )
        == 25
    )
    assert (
        warehouse[keyword_loading.QUARANTINE_TABLE].read().count()
        == sum(len(rejects) for _, rejects in parsed) + 3
    )


def test_conversion_writes_bounded_gzip_chunks_and_reports_bad_files(
    spark, warehouse, tmp_path, caplog
):
    lines = list(map(dump_line, make_keyword_rows(7)))
    dumps = {
        "a.sql": make_dump_file([*lines, "bad\tline"]),
        "bare.sql": lines[0].encode(),
        "none.sql": make_dump_file(["x\ty"]),
    }
    with caplog.at_level(logging.WARNING):
        input_dir = write_files(tmp_path / "in", dumps | {"zero.sql": b""})
        chunks = keyword_loading.dump_to_parquet(
            spark, input_dir, warehouse.folder, chunk_rows=3
        )

    assert_rows_equal(
        chunks,
        [
            *(("a.sql", *row) for row in make_keyword_rows(7)),
            ("bare.sql", *make_keyword_rows(1)[0]),
        ],
    )
    assert sorted(footer.num_rows for footer in read_parquet_footers(chunks)) == [
        1,
        1,
        3,
        3,
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in read_parquet_footers(chunks)
    } == {"GZIP"}
    assert_rows_equal(
        warehouse[keyword_loading.DUMP_REPORT_TABLE].read(),
        [
            ("a.sql", "ok", 7, 1),
            ("bare.sql", "no_copy", 1, 0),
            ("none.sql", "no_records", 0, 1),
            ("zero.sql", "no_copy", 0, 0),
        ],
    )
    assert "none.sql: no_records" in caplog.text


def test_reconverting_dump_overwrites_only_its_own_chunks(spark, warehouse, tmp_path):
    lines = [*map(dump_line, make_keyword_rows(3)), "bad\tline"]
    first_dir = write_files(
        tmp_path / "first",
        dict.fromkeys(["a.sql", "b.sql", "c.sql"], make_dump_file(lines)),
    )
    keyword_loading.dump_to_parquet(spark, first_dir, warehouse.folder, chunk_rows=3)
    second_dir = write_files(
        tmp_path / "second",
        {"b.sql": make_dump_file(lines[:2]), "c.sql": make_dump_file([])},
    )
    with pytest.raises(ValueError, match="first/b.sql"):
        keyword_loading.dump_to_parquet(spark, second_dir, warehouse.folder)
    assert (
        keyword_loading.dump_to_parquet(spark, first_dir, warehouse.folder).count() == 9
    )
    chunks = keyword_loading.dump_to_parquet(
        spark, second_dir, warehouse.folder, chunk_rows=1, supersede=True
    )
    assert_rows_equal(chunks.groupBy("file_name").count(), [("a.sql", 3), ("b.sql", 2)])
    assert sum("b.sql" in path for path in chunks.inputFiles()) == 2
    assert_rows_equal(
        warehouse[keyword_loading.DUMP_QUARANTINE_TABLE].read().select("file_name"),
        [("a.sql",)],
    )
    report = warehouse[keyword_loading.DUMP_REPORT_TABLE].read()
    assert_rows_equal(
        report,
        [("a.sql", "ok", 3, 1), ("b.sql", "ok", 2, 0), ("c.sql", "no_records", 0, 0)],
    )


def test_staged_rows_are_dropped_rejected_or_loaded(spark, warehouse, tmp_path):
    valid_line = dump_line(make_keyword_rows(1)[0])
    lines = [
        "COPY x FROM stdin;\n",
        f"{valid_line}\n",
        valid_line,
        f"{valid_line}\n\n",
        "k\tcut",
    ]
    staged = [
        dict.fromkeys(KEYWORDS_SCHEMA.names)
        | dict(zip(KEYWORDS_SCHEMA.names, line.split("\t")))
        for line in lines
    ]
    (tmp_path / "in").mkdir()
    pq.write_table(
        pa.Table.from_pylist(staged),
        tmp_path / "in" / "c.parquet.gz",
        compression="gzip",
    )
    for _ in range(2):
        keywords = keyword_loading.load_stage(
            spark, str(tmp_path / "in"), warehouse.folder
        )
    assert_rows_equal(keywords, make_keyword_rows(1) * 2)
    quarantine = warehouse[keyword_loading.STAGE_QUARANTINE_TABLE].read().drop("staged")
    assert_rows_equal(
        quarantine,
        [
            ("c.parquet.gz", "bad_value", "insert_date"),
            ("c.parquet.gz", "incomplete", None),
        ],
    )


def test_metadata_upsert_is_atomic_and_idempotent(spark, awkward_dir, warehouse):
    collection = Collection(spark, awkward_dir)
    table_queries.clustered_metadata(spark, awkward_dir, warehouse.folder)
    with stopped_at(METADATA_TABLE):
        deliveries.upsert_metadata(collection.metadata_delivery, warehouse)
    assert_rows_equal(warehouse[METADATA_TABLE].read(), collection.metadata)

    for _ in range(2):
        merged = deliveries.upsert_metadata(collection.metadata_delivery, warehouse)
    assert_matches_sql(
        merged, delivery_queries.METADATA_DELIVERY_UPSERT_SQL, awkward_dir
    )
    lines = [
        row["line_text"] for row in read_table_rows(awkward_dir, "meta_dump_lines")
    ]
    records, rejects = brute_force.parse_dump(lines, METADATA_SCHEMA)
    missing_key_rows = [
        record for record in records if record[0] in brute_force.MISSING_VALUES
    ]
    reasons = [
        row.reason
        for row in warehouse[deliveries.METADATA_QUARANTINE_TABLE].read().collect()
    ]
    assert (len(reasons), reasons.count("missing_key")) == (
        len(rejects) + len(missing_key_rows),
        len(missing_key_rows),
    )


def test_quarantine_keeps_rejects_from_deliveries_with_same_file_name(
    spark, warehouse, tmp_path
):
    for delivery in ("first", "second", "second"):
        input_dir = write_files(
            tmp_path / delivery, {"meta_0.sql": make_dump_file([f"bad\t{delivery}"])}
        )
        deliveries.upsert_metadata(read_lines(spark, input_dir), warehouse)
    quarantine = warehouse[deliveries.METADATA_QUARANTINE_TABLE].read()
    assert_rows_equal(
        quarantine.select("line_text"), [("bad\tfirst",), ("bad\tsecond",)]
    )


def test_delivery_is_appended_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, warehouse
):
    collection = Collection(spark, awkward_dir)
    existing = warehouse[KEYWORD_TABLE].replace(collection.keywords)
    with stopped_at(KEYWORD_TABLE):
        deliveries.append_keywords(collection.keyword_delivery, warehouse)
    appended = deliveries.append_keywords(collection.keyword_delivery, warehouse)
    assert_matches_sql(
        appended, delivery_queries.KEYWORD_DELIVERY_APPEND_SQL, awkward_dir
    )
    assert deliveries.append_keywords(collection.keyword_delivery, warehouse).isEmpty()
    assert_rows_equal(warehouse[KEYWORD_TABLE].read(), existing.union(appended))


@pytest.mark.parametrize("by_year", [True, False])
def test_recent_table_updates_match_full_rebuild_and_are_idempotent(
    spark, awkward_dir, warehouse, by_year
):
    collection = Collection(spark, awkward_dir)
    metadata = collection.metadata
    derived_tables.store_recent(collection, warehouse, 2023, by_year=by_year)
    for expected_changes in ({"removed", "kept", "added"}, {"kept"}):
        derived_tables.add_lowercase_columns(warehouse)
        changes = derived_tables.roll_recent_window(collection, warehouse, 2024)
        assert {row.change for row in changes.collect()} == expected_changes
        assert_rows_equal(
            warehouse[RECENT_TABLE].read(),
            cleaning.lowercase_columns(cleaning.recent_metadata(metadata, 2024)),
        )


def test_union_of_valid_and_flagged_rows_equals_input(spark, awkward_dir, warehouse):
    flagged = table_queries.keyword_validation(spark, awkward_dir, warehouse.folder)
    valid = warehouse[derived_tables.VALID_KEYWORD_TABLE].read()
    assert_rows_equal(
        valid.union(flagged.select(*KEYWORDS_SCHEMA.names)),
        Collection(spark, awkward_dir).keywords,
    )


def test_mojibake_repairs_are_reported_and_applied_to_a_copy(
    spark, data_dir, warehouse
):
    repairs = table_queries.mojibake_repair(spark, data_dir, warehouse.folder)
    rows = read_table_rows(data_dir, "pub_metadata")
    expected = []
    for row in rows:
        for name in TEXT_COLUMNS:
            if (repaired := brute_force.repair_mojibake(row[name])) is not None:
                expected.append((row["dkey"], name, row[name], repaired))
                row[name] = repaired
    assert expected
    assert_rows_equal(repairs, expected)
    assert_rows_equal(
        warehouse[derived_tables.REPAIRED_TABLE].read(), [row.values() for row in rows]
    )
