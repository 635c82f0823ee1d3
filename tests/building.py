"""Test data builders. All names, titles and malformed texts are synthetic."""

import hashlib
import io
import random
import tarfile
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark import schemas

TABLE_SCHEMAS = {
    "pub_metadata": schemas.METADATA_SCHEMA,
    "pub_keywords": schemas.KEYWORDS_SCHEMA,
    "meta_dump_lines": schemas.DUMP_LINES_SCHEMA,
    "keyword_dump_lines": schemas.DUMP_LINES_SCHEMA,
    "dump_archives": schemas.DUMP_ARCHIVES_SCHEMA,
    "keyword_stage": schemas.KEYWORD_STAGE_SCHEMA,
    "source_labels": schemas.SOURCE_LABELS_SCHEMA,
    "watch_list": schemas.WATCH_LIST_SCHEMA,
    "journal_aliases": schemas.JOURNAL_ALIASES_SCHEMA,
    "external_journals": schemas.EXTERNAL_JOURNALS_SCHEMA,
    "external_authors": schemas.EXTERNAL_AUTHORS_SCHEMA,
}


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are set to null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_metadata_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.METADATA_SCHEMA)


def make_keywords_df(spark: SparkSession, rows: Iterable[Mapping | tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.KEYWORDS_SCHEMA)


def write_collection(output_dir: Path, tables: Mapping[str, list]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_files(output_dir: Path, contents: Mapping[str, bytes]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, content in contents.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def key(number: int) -> str:
    return hashlib.md5(str(number).encode()).hexdigest()


def dump_line(values: Iterable[object]) -> str:
    escapes = str.maketrans(
        {
            "\\": r"\\",
            "\t": r"\t",
            "\n": r"\n",
            "\r": r"\r",
            "\b": r"\b",
            "\f": r"\f",
            "\v": r"\v",
        }
    )
    return "\t".join(
        r"\N" if value is None else str(value).translate(escapes) for value in values
    )


def make_metadata_line(**values: object) -> str:
    return dump_line(values.get(name) for name in schemas.METADATA_SCHEMA.names)


def wrap_dump_lines(lines: Iterable[str]) -> list[str]:
    return [
        "-- a dump",
        "DROP TABLE everything;",
        "COPY slice FROM stdin;",
        *lines,
        "\\.",
        "",
        "-- the end",
    ]


def make_dump_file(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in wrap_dump_lines(lines)).encode()


def number_lines(files: Mapping[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def tar_archive(members: Mapping[str, bytes | None], mode: str = "w:gz") -> bytes:
    """Build an in-memory tar archive. Members whose content is None become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as archive:
        for name, content in members.items():
            info = tarfile.TarInfo(name)
            info.type, info.size = (
                (tarfile.DIRTYPE, 0)
                if content is None
                else (tarfile.REGTYPE, len(content))
            )
            archive.addfile(info, io.BytesIO(content or b""))
    return buffer.getvalue()


def zip_archive(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


MISSING_VALUES = [None, "", "N/A", "blank", "-1"]
MISSING_VALUE_LOOKALIKES = ["n/a", "Blank", " "]
DATES = [
    *(
        "2003",
        "2010",
        "2015-3",
        "2016-11",
        "2018-3-7",
        "2019-11-27",
        "2020-2-29",
        "2021-02-29",
        "2021-11-7",
        "2023",
    ),
    *(
        "2002",
        "2024-1",
        "2015-13",
        "2015-00-10",
        "2019-Spring",
        "20191127",
        "0000-01-01",
        "0001-01-01",
        "1599",
        "1600",
    ),
    *(
        "9999",
        " 2010 ",
        "2010\n",
        "\t2010",
        "/s2010",
        "~2001-3-7",
        "c. ~2001-3-77",
        "May 2001",
        "２０１０",
        "201",
        "200x",
    ),
]
JOURNALS = [
    *(
        "Atlas",
        "ATLAS",
        "Atlas.",
        "Atlas. Series B",
        "Revue Numérique",
        "Revue Numérique",
        "Revue NumÃ©rique",
    ),
    *(
        "Große Hefte",
        "???",
        "!!!",
        "Ab",
        "\U0001d4d0 Letters",
        "Ａ Letters",
        "Other\tReview",
        "Lost � Notes",
    ),
]
TITLES = [
    *(
        "Plain title",
        "Book || Chapter",
        "50% of x_y.*",
        "ΟΔΟΣ İSTANBUL",
        "Itâ€™s",
        "tab\tand\nbreak",
    ),
    *("back\\slash\\t", "\\N", "\U0001f4da" * 30, "Ã\x83Â©", "long " * 3000 + "needle"),
]
AUTHORS = [
    *(
        "Ada Quill",
        " Ada Quill",
        "Dr Ada Quill ",
        "A. Quill",
        " A. Quillon",
        "Quill, A.",
        "Ben Rook",
        "Solo",
    ),
    *(
        "Ada Quill and Ben Rook",
        "\tBen Rook",
        "ZoÃ« Marsh",
        "\U0001d4d0nn",
        "Ａnn",
        "",
        " ",
        "...",
        "&NA",
        "blank",
    ),
]
MALFORMED_FIELDS = [
    "",
    "1.5",
    "+1",
    " 1",
    "NaN",
    "1e999",
    "2022",
    "2022-02-30",
    "0000-01-01",
    "9" * 20,
    "٣",
    "1\r",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate small tables with nulls, duplicates and unusual text, skewed so one document has a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice
    insert_dates = [
        None,
        date(1, 1, 1),
        *(date(2022, month, 1) for month in range(1, 6)),
    ]

    def random_key() -> str | None:
        if rng.random() < 0.33:
            return key(0)
        return (
            choice([*MISSING_VALUES, " ", key(1).upper(), key(2)[:30]])
            if rng.random() < 0.1
            else key(choice(range(120)))
        )

    def random_text(values: list[str]) -> str | None:
        return (
            choice(MISSING_VALUES + MISSING_VALUE_LOOKALIKES)
            if rng.random() < 0.25
            else choice(values)
        )

    def make_metadata_row() -> dict:
        row = {
            "dkey": random_key(),
            "raw_id": choice([None, -1, 0, 2**40]),
            "meta_key": random_text(["m1"]),
        }
        for prefix in ("", "doc_", "meta_"):
            authors = [
                choice([choice(AUTHORS), f"Writer {choice(range(90))}"])
                for _ in range(choice([1, 1, 1, 2, 4]))
            ]
            doi = f"{choice(['10.1/x', ' DOI:10.1/X', 'doi:doi:10.1/x', *['none'] * 5])}{choice(range(150))}"
            row |= {
                f"{prefix}doi": random_text([doi]),
                f"{prefix}title": random_text(TITLES),
            }
            row |= {
                f"{prefix}pub_date": random_text(DATES),
                f"{prefix}author": random_text([";".join(authors)]),
            }
        row |= {
            "doi_flag": random_text(["doc"]),
            "isbn": random_text(["9780000000002"]),
            "journal": random_text(JOURNALS),
        }
        return row | {
            "doc_size": choice([None, -1, 0, 999]),
            "insert_date": choice(insert_dates),
            "multi_row_flag": random_text(["multi-row"]),
        }

    def make_keyword_row() -> tuple:
        phrase = choice(
            [
                f"Phrase {choice(range(60))}",
                f"phrase {choice(range(12))}",
                choice(TITLES[:-1]),
            ]
        )
        score = choice([None, -1.0, 0.0, *(step / 16 for step in range(1, 9))])
        counts = [choice([None, -1, 0, 1, 2]) for _ in range(2)]
        return (
            random_key(),
            random_text([phrase]),
            random_text([phrase.lower()]),
            counts[0],
            score,
            counts[1],
            choice(insert_dates),
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 4)

    def maybe_corrupt(line: str) -> str:
        fields = line.split("\t")
        fields[choice([1, 3, 4, -1, -2, -3])] = choice(MALFORMED_FIELDS)
        return choice(
            [line] * 4 + ["\t".join(fields)] * 2 + [line + "\t", line[: len(line) // 2]]
        )

    def split_into_dump_files(lines: list[str]) -> dict[str, list[str]]:
        lines = [maybe_corrupt(line) for line in add_duplicates(lines)]
        return {
            "whole.sql": wrap_dump_lines(lines[30:]),
            "cut off+1 [a]%20.sql": wrap_dump_lines(lines[:15])[:-3],
            "_no/copy.sql": ["\\.", *lines[15:30]],
            "hollow.sql": ["\\.", *wrap_dump_lines([]), "COPY again", "\\."],
        }

    def make_archives(build_archive, suffix: str, lines: list[str]) -> list[tuple]:
        first_dump = make_dump_file(lines[:40])
        second_dump = make_dump_file(lines[30:])
        return [
            (
                f"one{suffix}",
                build_archive(
                    {
                        "dumps/a.sql": first_dump,
                        "notes.txt": second_dump,
                        "b.sql": second_dump[:-40],
                    }
                ),
            ),
            (f"two words{suffix}", build_archive({"a.sql": first_dump})),
            (f"hollow{suffix}", build_archive({"notes.txt": b""})),
            (f"cut{suffix}", build_archive({"a.sql": first_dump})[:-5]),
            (f"page{suffix}", b"<html>Try again later</html>"),
            (f"nothing{suffix}", b""),
        ]

    metadata = add_duplicates([make_metadata_row() for _ in range(360)])
    metadata += [row | {"raw_id": 5} for row in metadata[:20]]
    keywords = add_duplicates([make_keyword_row() for _ in range(1500)])
    incoming_rows = [
        *(row for row in metadata if row["dkey"] in (key(3), key(4))),
        *(make_metadata_row() for _ in range(60)),
    ]
    incoming_rows += [
        make_metadata_row() | {"dkey": key(number)} for number in range(200, 210)
    ]
    metadata_files = split_into_dump_files(
        [make_metadata_line(**row) for row in incoming_rows]
    )
    keyword_files = split_into_dump_files(
        [
            dump_line(row)
            for row in keywords[:60] + [make_keyword_row() for _ in range(100)]
        ]
    )
    return {
        "pub_metadata": metadata,
        "pub_keywords": keywords,
        "meta_dump_lines": number_lines(metadata_files),
        "keyword_dump_lines": number_lines(keyword_files),
        "dump_archives": [
            *make_archives(tar_archive, ".tar.gz", metadata_files["whole.sql"]),
            *make_archives(zip_archive, ".zip", keyword_files["whole.sql"]),
            (".other.tgz", tar_archive({"a.sql": b"x"})),
        ],
        "keyword_stage": [
            (name, *f"{line}\n".split("\t"))
            for name, _, line in number_lines(keyword_files)
        ],
        "source_labels": [
            (key(number), choice(["article", "chapter"])) for number in range(0, 140, 2)
        ],
        "watch_list": [
            *(
                ("journal", name)
                for name in (
                    "ATLAS",
                    "ATLAS",
                    "ATLAS. SERIES",
                    "NUMÉRIQUE",
                    "GROSSE",
                    "Atlas",
                    "%",
                )
            ),
            *(
                ("author", name)
                for name in ("Ada Quill", "Ada Quill", "Quill", "Ben Rook")
            ),
            *(("author", name) for name in ("Solo;Solo", "Cy Absent", "")),
            *(
                ("term", term)
                for term in (
                    "PHRASE 3",
                    "phrase 3",
                    "50%",
                    "x_y.*",
                    "ΟΔΟΣ",
                    "NEEDLE",
                    "quill",
                    "e\na",
                )
            ),
            *(
                ("dkey", value)
                for value in (key(0), key(0), key(5), key(1).upper(), "", "absent")
            ),
        ],
        "journal_aliases": [
            ("Atlas. Series B", "Atlas."),
            ("Atlas.", "Atlas"),
            ("ATLAS", "ATLAS"),
        ],
        "external_journals": [
            ("Atlas", 40),
            ("Atlas", None),
            ("Revue Numerique ", 0),
            ("A", 2),
            ("Nowhere Weekly", 7),
        ],
        "external_authors": [
            ("Ada Quill", 12),
            ("Ada Quill", 0),
            ("Ben Rook ", 3),
            ("Cy Absent", None),
        ],
    }
