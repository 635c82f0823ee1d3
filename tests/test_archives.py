"""Tests for archive extraction. The corrupt and malicious archives are synthetic."""

import base64
import gzip
import hashlib
import random
import zipfile

import pytest

from shelfmark.plans.downloads import UNPACKED_FOLDER, unpack_archives
from shelfmark.sources import unpacking
from shelfmark.sources.archives import UnpackedLines, list_archives
from tests.building import tar_archive, write_files, zip_archive
from tests.comparing import assert_rows_equal

MEMBERS = {"dumps/a.sql": b"one\ttwo\n" * 200, "notes.txt": b"no line feed"}
PLAIN_TAR = tar_archive(MEMBERS, "w")
SECOND_HEADER_OFFSET = PLAIN_TAR.index(b"notes.txt")

CORRUPT_ARCHIVES = {
    "empty.zip": b"",
    "empty.tar.gz": b"",
    "page.zip": b"<html>Try again later</html>",
    "page.tar.gz": b"<html>Try again later</html>",
    "cut.zip": zip_archive(MEMBERS)[:-30],
    "checksum.zip": zip_archive(MEMBERS, zipfile.ZIP_STORED).replace(
        b"no line feed", b"no lime feed"
    ),
    "trailer_cut.tar.gz": tar_archive(MEMBERS)[:-3],
    "checksum.tar.gz": tar_archive(MEMBERS)[:-8] + bytes(8),
    "member_cut.tar.gz": gzip.compress(PLAIN_TAR[:1000]),
    "header_cut.tar.gz": gzip.compress(PLAIN_TAR[: SECOND_HEADER_OFFSET + 100]),
    "header_garbled.tar.gz": gzip.compress(
        PLAIN_TAR.replace(b"notes.txt", b"nodes.txt")
    ),
    "not_gzip.tar.gz": PLAIN_TAR,
    "unknown.tgz": tar_archive(MEMBERS),
}


@pytest.mark.parametrize("name", CORRUPT_ARCHIVES)
def test_any_corruption_makes_archive_unreadable(tmp_path, name):
    uri = f"file:{write_files(tmp_path, CORRUPT_ARCHIVES)}/{name}"
    members, error = unpacking.inspect_archive(uri)
    assert members == [] and error
    with pytest.raises(unpacking.DAMAGE):
        list(unpacking.iter_member_lines(uri, ".sql"))


@pytest.mark.parametrize(
    "name, pack", [("a.tar.gz", tar_archive), ("a.zip", zip_archive)]
)
def test_archive_is_read_once(tmp_path, monkeypatch, name, pack):
    content = pack(
        {
            "a.sql": base64.encodebytes(
                random.Random(1).randbytes(3 * unpacking.BLOCK_BYTES)
            )
        }
    )
    read_sizes = []
    readinto = unpacking._StorageFileReader.readinto
    monkeypatch.setattr(
        unpacking._StorageFileReader,
        "readinto",
        lambda *args: read_sizes.append(readinto(*args)) or read_sizes[-1],
    )
    assert list(
        unpacking.iter_member_lines(
            f"file:{write_files(tmp_path, {name: content})}/{name}", ".sql"
        )
    )
    assert sum(read_sizes) < 1.1 * len(content)


def test_each_zip_member_is_assigned_to_exactly_one_split(tmp_path):
    input_dir = write_files(
        tmp_path, {"a.zip": zip_archive({f"{n}.sql": b"line" for n in range(5)})}
    )
    splits = [
        unpacking.iter_member_lines(f"file:{input_dir}/a.zip", ".sql", split_index, 2)
        for split_index in range(2)
    ]
    assert [[name for name, *_ in split] for split in splits] == [
        ["0.sql", "2.sql", "4.sql"],
        ["1.sql", "3.sql"],
    ]


def test_hidden_and_nested_archives_are_loaded(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    names = ["one.zip", "_two.zip", ".three.zip", "sub/one.zip"]
    input_dir = write_files(
        tmp_path, {name: zip_archive({"a.sql": name.encode()}) for name in names}
    )
    lines_df = UnpackedLines(spark, list_archives(spark, input_dir, ".zip")).rows
    assert_rows_equal(lines_df.select("file_name", "line_text"), zip(names, names))


def test_storage_error_is_not_reported_as_corruption(tmp_path):
    with pytest.raises(unpacking.StorageError):
        unpacking.inspect_archive(f"file:{tmp_path}/gone.zip")


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_line_splitting_is_independent_of_block_boundaries(size):
    content = "é\n\n漢\r\nlast".encode()
    blocks = (content[start : start + size] for start in range(0, len(content), size))
    lines = [
        line for batch in unpacking.split_lines(blocks) for line in batch.to_pylist()
    ]
    assert lines == ["é", "", "漢\r", "last"]


def test_lines_are_numbered_per_dump_and_corrupt_archives_are_excluded(spark, tmp_path):
    valid_archive = zip_archive({"a.sql": b"1\n2\n", "skip.txt": b"x\n", "b.sql": b"3"})
    input_dir = write_files(
        tmp_path,
        {
            "sound.zip": valid_archive,
            "late.tar.gz": CORRUPT_ARCHIVES["trailer_cut.tar.gz"],
        },
    )
    lines = UnpackedLines(spark, list_archives(spark, input_dir))
    expected = [
        ("sound.zip", "a.sql", 1, "1"),
        ("sound.zip", "a.sql", 2, "2"),
        ("sound.zip", "b.sql", 1, "3"),
    ]
    assert_rows_equal(lines.rows.drop("error"), expected)
    assert lines.broken == ["late.tar.gz"]


def test_unpack_lists_members_and_skips_already_extracted_files(spark, tmp_path):
    valid_archives = {
        "a b%.tar.gz": tar_archive({"dumps": None, **MEMBERS}),
        "b.zip": zip_archive({"dumps/": b"", **MEMBERS}),
    }
    input_dir = write_files(tmp_path / "in", valid_archives | CORRUPT_ARCHIVES)
    output_dir = tmp_path / "out"
    members_df = unpack_archives(spark, input_dir, str(output_dir)).drop(
        "written", "error"
    )

    expected = [(name, None, False, None, None, None) for name in CORRUPT_ARCHIVES]
    for name in valid_archives:
        for member, content in MEMBERS.items():
            expected.append(
                (
                    name,
                    member,
                    True,
                    len(content),
                    content.count(b"\n"),
                    hashlib.md5(content).hexdigest(),
                )
            )
            assert (
                output_dir / UNPACKED_FOLDER / name / member
            ).read_bytes() == content
    assert_rows_equal(members_df, expected)
    assert {path.name for path in (output_dir / UNPACKED_FOLDER).iterdir()} == set(
        valid_archives
    )

    truncated_file = output_dir / UNPACKED_FOLDER / "b.zip" / "dumps/a.sql"
    truncated_file.write_bytes(b"one")
    rerun_df = unpack_archives(spark, input_dir, str(output_dir))
    assert_rows_equal(
        rerun_df.filter("written").select("file_name", "member_name"),
        [("b.zip", "dumps/a.sql")],
    )
    assert_rows_equal(rerun_df.drop("written", "error"), expected)
    assert truncated_file.read_bytes() == MEMBERS["dumps/a.sql"]


def test_unpack_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    names = [
        "../../up.sql",
        "/top.sql",
        "top.sql",
        "./top.sql",
        "top.sql/below.sql",
        "x" * 400,
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"a.tar.gz": tar_archive({name: name.encode() for name in names})},
    )
    assert_rows_equal(
        unpack_archives(spark, input_dir, str(tmp_path / "out")).select("member_name"),
        zip(names),
    )
    unpacked_paths = (tmp_path / "out" / UNPACKED_FOLDER / "a.tar.gz").rglob("*")
    assert sorted(
        path.read_text() for path in unpacked_paths if path.is_file()
    ) == sorted(names)
