"""Brute-force reference implementations for logic that can't be expressed in SQL."""

import gzip
import io
import math
import re
import tarfile
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import StructType

MISSING_VALUES = (None, "", "N/A", "blank", "-1")

_ESCAPE_SEQUENCES = {
    "\\": "\\",
    "t": "\t",
    "n": "\n",
    "r": "\r",
    "b": "\b",
    "f": "\f",
    "v": "\v",
}


def parse_field(raw: str, data_type: str) -> object:
    """Parse a raw dump field as ``data_type``. Raises ValueError if it is invalid."""
    if raw == r"\N":
        return None
    if data_type == "string":
        return re.sub(r"\\([\\tnrbfv])", lambda match: _ESCAPE_SEQUENCES[match[1]], raw)
    if data_type == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
        return date.fromisoformat(raw)
    if (
        data_type == "double"
        and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", raw)
        and math.isfinite(float(raw))
    ):
        return float(raw)
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if re.fullmatch(r"-?[0-9]+", raw) and -limit <= int(raw) < limit:
        return int(raw)
    raise ValueError(raw)


def parse_dump(
    lines: Iterable[str], schema: StructType
) -> tuple[list[tuple], list[str]]:
    """Parse dump lines and return the valid records and the rejected lines."""
    data_types = [column.dataType.simpleString() for column in schema]
    records, rejected_lines = [], []
    for line in lines:
        if "\t" in line:
            try:
                records.append(
                    tuple(
                        parse_field(*field)
                        for field in zip(line.split("\t"), data_types, strict=True)
                    )
                )
            except ValueError:
                rejected_lines.append(line)
    return records, rejected_lines


def extract_archive(name: str, content: bytes) -> dict[str, bytes] | None:
    """Return the contents of an archive's regular files by name, or None if it is unreadable."""
    try:
        if name.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            return {
                info.filename: archive.read(info)
                for info in archive.infolist()
                if not info.is_dir()
            }
        if name.endswith(".tar.gz"):
            archive = tarfile.open(
                fileobj=io.BytesIO(gzip.decompress(content)), mode="r:"
            )
            return {
                info.name: archive.extractfile(info).read()
                for info in archive
                if info.isfile()
            }
    except (OSError, EOFError, tarfile.TarError, zipfile.BadZipFile):
        pass
    return None


def read_archive_lines(name: str, content: bytes) -> list[str]:
    dumps = [
        dump
        for member, dump in (extract_archive(name, content) or {}).items()
        if member.endswith(".sql")
    ]
    return [
        line for dump in dumps for line in dump.decode(errors="replace").split("\n")
    ]


def extract_year(pub_date: str | None) -> int | None:
    return int(pub_date[:4]) if re.match("[0-9]{4}", pub_date or "") else None


def parse_author_names(authors: str | None) -> set[str]:
    return {name.strip(" ") for name in (authors or "").split(";")} - {
        *MISSING_VALUES,
        "...",
        "&NA",
    }


def authors_by_document(metadata: Iterable[dict]) -> dict[str, set[str]]:
    """Map each document key to its set of author names."""
    authors = defaultdict(set)
    for row in metadata:
        if row["dkey"] not in MISSING_VALUES:
            authors[row["dkey"]] |= parse_author_names(row["author"])
    return authors


def components(groups: Iterable[set[str]]) -> list[tuple[str, str, int]]:
    """Find connected components and return ``(node, smallest node in component, component size)`` for each node."""
    component_by_node: dict[str, set[str]] = {}
    for group in groups:
        merged = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def repair_mojibake(text: str | None) -> str | None:
    """Repair UTF-8 text that was incorrectly decoded as Windows-1252. Returns None if no repair applies."""
    if text is None or text.isascii():
        return None
    try:
        raw_bytes = [
            char.encode("latin-1" if "\x80" <= char <= "\x9f" else "cp1252")
            for char in text
        ]
        return b"".join(raw_bytes).decode()
    except UnicodeError:
        return None


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
