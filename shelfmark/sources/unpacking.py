"""Executor-side helpers for reading, validating and extracting a single archive.

Archives are streamed from storage in blocks, so their size is not bound by memory or by the 2 GB limit of Spark's
binary file source. This module is shipped to executors with the tasks and imports nothing else from the package.
"""

import gzip
import hashlib
import io
import lzma
import re
import struct
import tarfile
import uuid
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath
from typing import IO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs

TAR_SUFFIX = ".tar.gz"
ZIP_SUFFIX = ".zip"

BLOCK_BYTES = 4 << 20

_MAX_PATH_BYTES = 255
_RENAMED = "renamed-members"
_DRAFT = re.compile(r"\.[0-9a-f]{32}\.draft")

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs", "abfs")

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
DAMAGE = (
    OSError,
    EOFError,
    ValueError,
    OverflowError,
    RuntimeError,
    struct.error,
    zlib.error,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
)


class StorageError(Exception):
    """A file system failure. Fails the task so it is retried, instead of reporting a valid archive as corrupt."""


class Member(NamedTuple):
    name: str
    size_bytes: int
    line_feeds: int
    md5: str


def filesystem_for(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, unescaped URI."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


class _StorageFileReader(io.RawIOBase):
    """A seekable reader that wraps file system failures in ``StorageError``."""

    def __init__(self, uri: str):
        try:
            filesystem, path = filesystem_for(uri)
            self._file = filesystem.open_input_file(path)
            self._size = self._file.size()
        except (OSError, ValueError) as error:
            raise StorageError(uri) from error
        self._uri = uri
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("The file is too short.")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = max(0, min(len(buffer), self._size - self._position))
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read
                else b""
            )
        except OSError as error:
            raise StorageError(self._uri) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on truncated or invalid headers, which ``tarfile`` would otherwise treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return tarfile.TarInfo.fromtarfile(archive)
        except (tarfile.TruncatedHeaderError, tarfile.InvalidHeaderError) as error:
            raise tarfile.ReadError(str(error)) from error


def _blocks(content: IO[bytes]) -> Iterator[bytes]:
    return iter(lambda: content.read(BLOCK_BYTES), b"")


def members(
    uri: str, share: int = 0, shares: int = 1
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield ``(name, blocks)`` for each regular file. Consume the blocks before advancing to the next file.

    Zip members can be read independently, so parallel callers can each read shard ``share`` out of ``shares``.
    """
    with io.BufferedReader(_StorageFileReader(uri), BLOCK_BYTES) as stream:
        if uri.endswith(ZIP_SUFFIX):
            with zipfile.ZipFile(stream) as archive:
                for info in archive.infolist()[share::shares]:
                    if not info.is_dir():
                        with archive.open(info) as content:
                            yield info.filename, _blocks(content)
        elif uri.endswith(TAR_SUFFIX):
            with gzip.GzipFile(fileobj=stream) as decompressed:
                with tarfile.TarFile(
                    fileobj=decompressed, tarinfo=_StrictTarInfo, errors="replace"
                ) as archive:
                    for info in archive:
                        if info.isfile():
                            yield info.name, _blocks(archive.extractfile(info))
                # Read to the end to verify the gzip checksum, which follows the last member.
                decompressed.seek(0, io.SEEK_END)
        else:
            raise ValueError("Not a known kind of archive.")


def format_archive_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def inspect_archive(uri: str) -> tuple[list[Member], str | None]:
    """Validate an archive by reading it in full. Returns ``(members, None)``, or ``([], error)`` if it is invalid."""
    archive_members = []
    try:
        for name, blocks in members(uri):
            size, line_feeds, digest = 0, 0, hashlib.md5(usedforsecurity=False)
            for block in blocks:
                size += len(block)
                line_feeds += block.count(b"\n")
                digest.update(block)
            archive_members.append(Member(name, size, line_feeds, digest.hexdigest()))
    except DAMAGE as error:
        return [], format_archive_error(error)
    return archive_members, None


def iter_member_lines(
    uri: str, suffix: str, share: int = 0, shares: int = 1
) -> Iterator[tuple[str, int, pa.Array]]:
    """Yield ``(member name, first line number, lines)`` batches for members whose names end with ``suffix``.

    The archive is fully decompressed in a single pass, so lines may be yielded before a corruption error is raised.
    """
    for name, blocks in members(uri, share, shares):
        line_number = 1
        for lines in split_lines(block for block in blocks if name.endswith(suffix)):
            yield name, line_number, lines
            line_number += len(lines)


def split_lines(blocks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield arrays of decoded lines without their line feeds, roughly one array per block."""
    partial_line = b""
    for block in blocks:
        complete_lines, line_feed, partial_line = (partial_line + block).rpartition(
            b"\n"
        )
        if line_feed:
            yield pc.split_pattern(
                pa.array([complete_lines.decode(errors="replace")]), "\n"
            ).flatten()
    if partial_line:
        yield pa.array([partial_line.decode(errors="replace")])


def is_temp_file(name: str) -> bool:
    """Return whether ``name`` is a temporary file from an incomplete ``write_file_atomically`` call."""
    return bool(_DRAFT.fullmatch(name))


def write_file_atomically(
    filesystem: pyarrow.fs.FileSystem, path: str, blocks: Iterable[bytes]
) -> None:
    """Write a file atomically, even if another attempt of the same task runs concurrently."""
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    write_path = (
        path
        if filesystem.type_name in _OBJECT_STORES
        else f"{folder}/.{uuid.uuid4().hex}.draft"
    )
    with filesystem.open_output_stream(write_path, compression=None) as sink:
        for block in blocks:
            sink.write(block)
    if write_path != path:
        filesystem.move(write_path, path)


def _resolve_member_paths(names: list[str]) -> list[str]:
    """Return each member's relative output path, falling back to a numbered file if its own path is unsafe.

    A path is unsafe if it escapes the output directory, is too long, or collides with another member's path or parent.
    """
    paths = [PurePosixPath(name) for name in names]
    path_counts = Counter(prefix for path in paths for prefix in (path, *path.parents))

    def is_safe_path(path: PurePosixPath) -> bool:
        is_within_root = (
            bool(path.parts) and not path.is_absolute() and ".." not in path.parts
        )
        is_available = path_counts[path] == 1 and not path.is_relative_to(_RENAMED)
        return (
            is_within_root
            and is_available
            and len(str(path).encode()) <= _MAX_PATH_BYTES
        )

    return [
        str(path) if is_safe_path(path) else f"{_RENAMED}/{index}"
        for index, path in enumerate(paths, 1)
    ]


def unpack(uri: str, expected: list[Member], folder_uri: str) -> list[bool]:
    """Extract members whose output file is missing or has the wrong size. Returns whether each was written."""
    filesystem, folder = filesystem_for(folder_uri)
    paths = [
        f"{folder}/{member_path}"
        for member_path in _resolve_member_paths([member.name for member in expected])
    ]
    extract_mask = [
        info.size != member.size_bytes
        for info, member in zip(filesystem.get_file_info(paths), expected)
    ]
    if any(extract_mask):
        for (_, blocks), path, should_extract in zip(members(uri), paths, extract_mask):
            if should_extract:
                write_file_atomically(filesystem, path, blocks)
    return extract_mask
