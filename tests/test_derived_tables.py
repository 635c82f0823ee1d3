"""Tests that reports use the materialised clean and recent tables unless stale, and that the recent table can be exported."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from shelfmark.plans import derived_tables, exports, metadata_loading, reports
from shelfmark.queries import phrases, publications
from shelfmark.schemas import CLEAN_TABLE, METADATA_TABLE, RECENT_TABLE
from shelfmark.sources import files
from shelfmark.sources.collection import Collection, create_entries
from shelfmark.sources.dumps import read_dump
from tests.building import (
    make_dump_file,
    dump_line,
    make_df,
    make_metadata_df,
    make_metadata_line,
    tar_archive,
    write_files,
)
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.stopping import Stopped, fail_before_publish


@pytest.fixture
def built(spark, warehouse, tmp_path):
    """Return a warehouse built as of 2023 with one record per year."""
    lines = [
        make_metadata_line(dkey=year, title="On Moss", author="A", pub_date=year)
        for year in range(2003, 2025)
    ]
    downloads_dir = write_files(
        tmp_path / "in", {"a.tar.gz": tar_archive({"a.sql": make_dump_file(lines)})}
    )
    metadata_loading.build_metadata(spark, downloads_dir, warehouse.folder, 2023)
    return warehouse


def get_input_tables(df):
    return {Path(path.rpartition("/data/")[0]).name for path in df.inputFiles()} - {""}


def test_queries_read_materialised_tables_without_deduplicating_again(spark, built):
    built["watch_list"].replace(
        make_df(spark, [("term", "moss")], "entry_kind string, entry string")
    )
    assert get_input_tables(
        publications.publications_per_year(spark, built.folder)
    ) == {CLEAN_TABLE}
    for query in (publications.author_journal_counts, publications.team_size_by_year):
        result_df = query(spark, built.folder)
        assert get_input_tables(result_df) == {
            RECENT_TABLE
        } and "dkey" not in get_physical_plan(result_df)
    assert "lower(" not in get_physical_plan(
        phrases.recent_metadata_search(spark, built.folder)
    )
    assert get_input_tables(
        publications.team_size_by_year(spark, built.folder, as_of_year=2024)
    ) == {METADATA_TABLE}


def test_reports_are_not_stale_after_upsert(spark, built):
    built[METADATA_TABLE].compact()
    assert derived_tables.refresh_derived(built, 2023) == []
    updated_record = {
        "dkey": "2003",
        "title": "On Ferns",
        "author": "A",
        "pub_date": "2004",
    }
    built[METADATA_TABLE].upsert(make_metadata_df(spark, [updated_record]), "dkey")
    assert publications.publications_per_year(spark, built.folder).first() == (2004, 2)
    with fail_before_publish(RECENT_TABLE), pytest.raises(Stopped):
        derived_tables.refresh_derived(built, 2023)
    assert publications.team_size_by_year(spark, built.folder).orderBy("year").first()[
        :2
    ] == (2004, 2)

    report_df = reports.yearly_report(
        built, create_entries(spark, ["MOSS", "oss"]), 2023
    )
    assert_rows_equal(
        report_df.filter("year IN (2003, 2004, 2024)"),
        [(2004, 2, 2, 1), (2024, 1, 0, 0)],
    )
    assert get_input_tables(report_df) == {CLEAN_TABLE, RECENT_TABLE}
    assert derived_tables.refresh_derived(built, 2023) == []


def test_rollover_after_build_reuses_overlapping_year_partitions(spark, built):
    original_files = set(built[RECENT_TABLE].read().inputFiles())
    derived_tables.roll_recent_window(Collection(spark, built.folder), built, 2024)
    reused_files = original_files & set(built[RECENT_TABLE].read().inputFiles())
    assert sorted(Path(path).parent.name for path in reused_files) == [
        f"year={year}" for year in range(2004, 2024)
    ]
    assert derived_tables.refresh_derived(built, 2024) == []


def test_export_writes_size_limited_copy_dumps_that_round_trip(spark, warehouse):
    schema = StructType.fromDDL("title string, year int")
    rows = [
        (None, None),
        ("", 1),
        ("\\N", 2),
        ("a\tb\nc\r\b\f\v\\té", 3),
        *((f"Title {n}", n) for n in range(60)),
    ]
    for input_rows in (rows[:1], rows):
        lines_df = exports.export_dumps(
            make_df(spark, input_rows, schema), "recent", warehouse, file_bytes=200
        )
    assert_rows_equal(lines_df, zip(map(dump_line, rows)))

    export_paths = [row.path for row in warehouse["recent_export"].read().collect()]
    assert len(export_paths) == len(list(Path(warehouse.folder).rglob("*.txt"))) > 4
    assert_rows_equal(read_dump(spark, export_paths, schema), rows)
    for content in (files.read_text(spark, path) for path in export_paths):
        assert content.startswith(
            'COPY "recent" ("title", "year") FROM stdin;\n'
        ) and content.endswith("\n\\.\n")
        assert len(content.encode()) <= 200
