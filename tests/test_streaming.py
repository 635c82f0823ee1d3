"""Tests that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

import random
from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.plans.upkeep import compact_and_vacuum
from shelfmark.queries.tables import RECENT_METADATA_SQL
from shelfmark.schemas import KEYWORDS_SCHEMA, METADATA_SCHEMA
from shelfmark.streaming import jobs
from shelfmark.streaming.running import Pace, read_arrivals
from tests import brute_force
from tests.building import TABLE_SCHEMAS, make_arrow_table
from tests.comparing import assert_matches_sql, assert_rows_equal, read_table_rows
from tests.stopping import fail_after_publish


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a helper that writes one new file per input table and runs a job on all available input."""

    def write_inputs_and_run(job, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            input_dir = tmp_path / name
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[name]),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            streams.append(
                read_arrivals(spark, input_dir, TABLE_SCHEMAS[name], files_per_batch=1)
            )
        job(*streams, warehouse, Pace(state_partitions=2)).awaitTermination()

    return write_inputs_and_run


@pytest.fixture
def streamed(run, warehouse, awkward_dir):
    """Stream randomly ordered rows in three batches. The second is written but not committed, so it is replayed."""

    def run_with_replay(job, output_table, *input_tables):
        rows_by_table = {
            name: read_table_rows(awkward_dir, name) for name in input_tables
        }
        for rows in rows_by_table.values():
            random.Random(5).shuffle(rows)
        batches = [
            {name: rows[batch_id::3] for name, rows in rows_by_table.items()}
            for batch_id in range(3)
        ]
        run(job, **batches[0])
        with fail_after_publish(output_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run(job, **batches[1])
        run(job, **batches[2])
        return warehouse[output_table].read()

    return run_with_replay


def group_table_rows(data_dir, table, column):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, table):
        groups[row[column]].append(row)
    return groups


def days(rows):
    return [row["insert_date"] for row in rows if row["insert_date"]]


def test_dump_lines_are_ingested_exactly_once(streamed, warehouse, awkward_dir):
    ingested_df = streamed(
        jobs.ingest_dump_lines, jobs.INGESTED_TABLE, "keyword_dump_lines"
    )
    expected, expected_rejects = [], []
    for line in read_table_rows(awkward_dir, "keyword_dump_lines"):
        records, rejects = brute_force.parse_dump([line["line_text"]], KEYWORDS_SCHEMA)
        expected += [
            (line["file_name"], line["line_no"], *record) for record in records
        ]
        expected_rejects += [line.values() for _ in rejects]
    assert_rows_equal(ingested_df, expected)
    assert_rows_equal(
        warehouse[jobs.INGEST_QUARANTINE_TABLE]
        .read()
        .select("file_name", "line_no", "line_text"),
        expected_rejects,
    )


def test_recent_records_are_written_once(spark, streamed, awkward_dir):
    conf_before = spark.conf.getAll
    recent_df = streamed(
        partial(jobs.maintain_recent_metadata, as_of_year=2023),
        jobs.LIVE_RECENT_TABLE,
        "pub_metadata",
    )
    assert_matches_sql(recent_df, RECENT_METADATA_SQL, awkward_dir)
    assert spark.conf.getAll == conf_before


def test_journal_summary(streamed, awkward_dir):
    expected = []
    for journal, rows in group_table_rows(
        awkward_dir, "pub_metadata", "journal"
    ).items():
        years = {brute_force.extract_year(row["pub_date"]) for row in rows} - {None}
        title_count = sum(row["title"] is not None for row in rows)
        expected.append(
            (
                journal,
                title_count,
                min(years, default=None),
                max(years, default=None),
                max(days(rows), default=None),
            )
        )
    assert_rows_equal(
        streamed(
            jobs.maintain_journal_summary, jobs.JOURNAL_SUMMARY_TABLE, "pub_metadata"
        ),
        expected,
    )


def test_keyword_quality_per_day(streamed, awkward_dir):
    expected = []
    for day, rows in group_table_rows(
        awkward_dir, "pub_keywords", "insert_date"
    ).items():
        scores = [
            row["keyword_score"]
            for row in rows
            if row["keyword_score"] not in (None, -1)
        ]
        invalid_keys = sum(len(row["dkey"] or "") != 32 for row in rows)
        missing_phrases = sum(
            row["keywords"] in brute_force.MISSING_VALUES for row in rows
        )
        expected.append(
            (
                day,
                len(rows),
                invalid_keys,
                missing_phrases,
                len(rows) - len(scores),
                sum(scores) / len(scores),
            )
        )
    assert_rows_equal(
        streamed(
            jobs.monitor_keyword_quality, jobs.DAILY_QUALITY_TABLE, "pub_keywords"
        ),
        expected,
    )


def test_matched_documents(streamed, awkward_dir):
    grouped_tables = [
        group_table_rows(awkward_dir, table, "dkey")
        for table in ("pub_metadata", "pub_keywords")
    ]
    expected = []
    for dkey in (set(grouped_tables[0]) & set(grouped_tables[1])) - set(
        brute_force.MISSING_VALUES
    ):
        metadata_date, keywords_date = (
            min(days(rows_by_key[dkey]), default=None) for rows_by_key in grouped_tables
        )
        expected.append(
            (
                dkey,
                metadata_date,
                keywords_date,
                (
                    (keywords_date - metadata_date).days
                    if metadata_date and keywords_date
                    else None
                ),
            )
        )
    assert_rows_equal(
        streamed(
            jobs.match_documents,
            jobs.COMPLETE_DOCUMENT_TABLE,
            "pub_metadata",
            "pub_keywords",
        ),
        expected,
    )


def test_long_running_stream_writes_incrementally_with_bounded_storage(
    spark, warehouse, tmp_path
):
    (input_dir := tmp_path / "arrivals").mkdir()
    for batch_id in range(50):
        rows = [
            {"journal": "busy", "title": ""},
            {"journal": str(batch_id), "title": ""},
        ]
        pq.write_table(
            make_arrow_table(rows, METADATA_SCHEMA), input_dir / f"{batch_id}.parquet"
        )
    stream = read_arrivals(spark, input_dir, METADATA_SCHEMA, files_per_batch=1)
    jobs.maintain_journal_summary(
        stream, warehouse, Pace(state_partitions=1, compact_every=12)
    ).awaitTermination()

    table = warehouse[jobs.JOURNAL_SUMMARY_TABLE]
    table_dir = Path(warehouse.folder, jobs.JOURNAL_SUMMARY_TABLE)

    def count_stored_rows(pattern):
        return sum(pq.read_metadata(path).num_rows for path in table_dir.glob(pattern))

    assert count_stored_rows(f"data/{table.current().paths[-1]}/*.parquet") == 2
    assert len(list(table_dir.glob("versions/*.json"))) <= 14
    compact_and_vacuum(table)
    assert (
        count_stored_rows("*/*/*.parquet") == 51
        and len(list(table_dir.glob("versions/*.json"))) == 1
    )
    assert_rows_equal(
        table.read().select("journal", "publications"),
        [("busy", 50), *((str(n), 1) for n in range(50))],
    )


def test_document_matching_keeps_state_across_restarts_and_applies_late_data(
    run, warehouse, large_scale
):
    def make_rows(day):
        return [{"dkey": "k", "insert_date": date(2022, 1, day)}]

    output_table = warehouse[jobs.COMPLETE_DOCUMENT_TABLE]
    run(jobs.match_documents, pub_metadata=[], pub_keywords=make_rows(20))
    assert_rows_equal(output_table.read(), [])
    run(jobs.match_documents, pub_metadata=make_rows(10), pub_keywords=[])
    assert_rows_equal(output_table.read().select("lag_days"), [(10,)])
    run(jobs.match_documents, pub_metadata=make_rows(15), pub_keywords=make_rows(3))
    assert_rows_equal(output_table.read().select("lag_days"), [(-7,)])
