"""Export a table as dump files that a relational database can import."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit, replace

from shelfmark.functions.dump_fields import ESCAPES, NULL_MARKER
from shelfmark.plans.warehouse import Warehouse
from shelfmark.sources import files
from shelfmark.sources.dumps import COPY_PREFIX, END_MARKER, read_lines

DUMP_BYTES = 64 << 20

# Maps each manifest table path to the latest export folder written by this run.
_exported_in_this_run: dict[str, str] = {}


def _format_dump_field(column: str) -> Column:
    text = col(f"`{column}`").cast("string")
    for escape_code, character in {"\\": "\\", "t": "\t", **ESCAPES}.items():
        text = replace(text, lit(character), lit(f"\\{escape_code}"))
    return coalesce(text, lit(NULL_MARKER))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _build_file_contents(df: DataFrame, name: str, file_bytes: int) -> DataFrame:
    """Return one row per dump file, containing its full text without the trailing newline."""
    header = f"{COPY_PREFIX} {_quote_identifier(name)} ({', '.join(map(_quote_identifier, df.columns))}) FROM stdin;".encode()
    footer = END_MARKER.encode()
    max_payload_bytes = file_bytes - len(header) - len(footer) - 2

    def build_file_batch(lines: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {"content": pa.array([b"\n".join([header, *lines, footer])], pa.binary())}
        )

    def pack_into_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, payload_bytes = [], 0
        for line in (line for batch in batches for line in batch["line"].to_pylist()):
            if lines and payload_bytes + len(line) + 1 > max_payload_bytes:
                yield build_file_batch(lines)
                lines, payload_bytes = [], 0
            lines.append(line)
            payload_bytes += len(line) + 1
        if lines:
            yield build_file_batch(lines)

    encoded = df.select(
        concat_ws("\t", *map(_format_dump_field, df.columns))
        .cast("binary")
        .alias("line")
    )
    return encoded.mapInArrow(pack_into_files, "content binary").select(
        col("content").cast("string")
    )


def export_dumps(
    df: DataFrame, name: str, warehouse: Warehouse, file_bytes: int = DUMP_BYTES
) -> DataFrame:
    """Write ``df`` as dump files for the table ``name``, and return the data lines read back from them.

    Each file has a ``COPY`` header, records and an end marker, and exceeds ``file_bytes`` only if a single record does.
    Once the row count is verified, the manifest table ``<name>_export`` is overwritten to list the new files.
    The previous export's files are deleted only if this run wrote them.
    """
    if len(df.columns) < 2:
        raise ValueError(
            "Records of a single column have no tab and can't be told from the dump's SQL."
        )
    spark = warehouse.spark
    manifest = warehouse[f"{name}_export"]
    observation = Observation()
    folder = f"{manifest.path}/dumps/{uuid.uuid4().hex}"
    contents = _build_file_contents(
        df.observe(observation, count("*").alias("rows")), name, file_bytes
    )
    contents.write.option("maxRecordsPerFile", 1).text(folder, lineSep="\n")

    lines = read_lines(spark, files.escape_glob(folder)).filter(
        col("line_text").contains("\t")
    )
    if (written_count := lines.count()) != observation.get["rows"]:
        raise RuntimeError(
            f"{folder} holds {written_count} records instead of {observation.get['rows']}."
        )
    manifest.replace(
        lines.groupBy(concat(lit(f"{folder}/"), "file_name"))
        .count()
        .toDF("path", "records")
    )
    if previous_folder := _exported_in_this_run.get(manifest.path):
        files.delete(spark, previous_folder)
    _exported_in_this_run[manifest.path] = folder
    return lines.select("line_text")
