import pytest

from shelfmark.cli import main
from shelfmark.queries.catalog import QUERIES
from shelfmark.sources.tables import Table
from tests.building import (
    make_dump_file,
    dump_line,
    make_metadata_line,
    tar_archive,
    write_collection,
    write_files,
)
from tests.comparing import assert_rows_equal


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )


def test_end_to_end_from_downloads_to_query_results(spark, tmp_path, capsys):
    records = [
        make_metadata_line(dkey=dkey, title="First", pub_date="2003") for dkey in "ab"
    ]
    downloads_dir = write_files(
        tmp_path / "downloads",
        {"slice.tar.gz": tar_archive({"slice.sql": make_dump_file(records)})},
    )
    update_dump = make_dump_file(
        [make_metadata_line(dkey="a", title="Second", pub_date="2024")]
    )
    output_dir = str(tmp_path / "collection")

    main(["build-metadata", downloads_dir, output_dir, "--as-of-year", "2023"])
    main(
        [
            "upsert-metadata",
            write_files(tmp_path / "delivery", {"update.sql": update_dump}),
            output_dir,
        ]
    )
    main(["roll-over", output_dir, "--as-of-year", "2024"])
    main(["query", "publications_per_year", output_dir, "--output-folder", output_dir])
    assert_rows_equal(
        Table(spark, f"{output_dir}/results", "publications_per_year").read(),
        [(2003, 1), (2024, 1)],
    )
    assert_rows_equal(
        Table(spark, output_dir, "metadata_recent").read().select("title"),
        [("Second",)],
    )

    capsys.readouterr()
    main(["lookup", output_dir, "a"])
    assert "Second" in capsys.readouterr().out
    main(["refresh", output_dir, "--as-of-year", "2024"])
    assert capsys.readouterr().out == "Rebuilt: metadata_clean, metadata_recent\n"
    main(["compact", output_dir, "pub_metadata"])
    assert not Table(spark, output_dir, "pub_metadata").current().upserts
    main(["export", output_dir, "metadata_recent"])
    assert capsys.readouterr().out.endswith(".txt\n")


def test_dump_files_are_ingested_incrementally(spark, tmp_path):
    output_dir = str(tmp_path / "live")
    for name in ("a.sql", "b.sql"):
        dump = make_dump_file(
            [dump_line(["k", "A\rb", None, 1, 0.5, 1, None]), "bad\tline"]
        )
        main(
            [
                "stream",
                "dump-files",
                write_files(tmp_path / "arrivals", {name: dump}),
                output_dir,
            ]
        )
    records_df = Table(spark, output_dir, "ingested_records").read()
    assert_rows_equal(
        records_df.select("file_name", "keywords"),
        [("a.sql", "A\rb"), ("b.sql", "A\rb")],
    )
    assert Table(spark, output_dir, "ingest_quarantine").read().count() == 2


@pytest.mark.parametrize(
    "query, column, year",
    [
        ("keyword_year_trends", "year", 2030),
        ("author_profiles", "last_year", 2030),
        ("journal_year_gaps", "last_year", 2029),
        ("missing_year_estimate", "label", 2030),
    ],
)
def test_as_of_year_extends_valid_year_range(spark, tmp_path, query, column, year):
    metadata = [
        {"dkey": date, "pub_date": date, "author": "A", "journal": "J"}
        for date in ("2020", "2030")
    ]
    tables = {
        "pub_metadata": metadata,
        "pub_keywords": [{"dkey": "2030", "keywords_lc": "moss"}],
    }
    collection_dir = write_collection(tmp_path / "collection", tables)
    main(
        [
            "--show",
            "0",
            "query",
            query,
            collection_dir,
            "--output-folder",
            collection_dir,
            "--as-of-year",
            "2030",
        ]
    )
    assert year in [
        row[column]
        for row in Table(spark, f"{collection_dir}/results", query).read().collect()
    ]


def test_query_rejects_unsupported_option(spark, empty_dir):
    with pytest.raises(SystemExit, match="takes no --as-of-year"):
        main(["query", "score_range", empty_dir, "--as-of-year", "2030"])
